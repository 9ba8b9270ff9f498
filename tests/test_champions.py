"""Tests for model promotion and rollback in the registry."""

import pytest

from holdfast.errors import DataError, IntegrityError, ProtocolError
from holdfast.sources.folders import Folder
from holdfast.sources.registry import CHALLENGER, CHAMPION, PREVIOUS, ModelRegistry


@pytest.fixture
def registry(spark, tmp_path):
    model_registry = ModelRegistry(Folder(spark, str(tmp_path)))
    model_registry.save("first", {"base": 1}, {}, CHAMPION, "logistic", ["a", "b"])
    return model_registry


def test_promotion_is_idempotent(registry):
    registry.save("second", {"base": 2}, {}, CHALLENGER, "logistic", ["b", "a"])
    registry.promote(CHALLENGER)
    registry.promote(CHALLENGER)
    assert (registry.entry(CHAMPION)["name"], registry.entry(PREVIOUS)["name"]) == (
        "second",
        "first",
    )
    registry.roll_back()
    assert [event["event"] for event in registry.history()] == [
        "promotion",
        "promotion",
        "rollback",
    ]


@pytest.mark.parametrize(
    ("family", "variables"), [("forest", ["a", "b"]), ("logistic", ["a"])]
)
def test_family_or_feature_change_must_be_declared_and_blocks_rollback(
    registry, family, variables
):
    registry.save("other", {"base": 2}, {}, CHALLENGER, family, variables)
    with pytest.raises(ProtocolError):
        registry.promote(CHALLENGER)
    registry.promote(CHALLENGER, declared_change=True)
    with pytest.raises(ProtocolError):
        registry.roll_back()


def test_rollback_rejects_missing_or_modified_model(registry):
    with pytest.raises(DataError):
        registry.roll_back()
    registry.save("second", {"base": 2}, {}, CHAMPION, "logistic", ["a", "b"])
    registry.folder.write_json(registry.entry(PREVIOUS)["file"], {"base": 9})
    with pytest.raises(IntegrityError):
        registry.roll_back()
