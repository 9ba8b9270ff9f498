"""Test snapshot round trips and verification against the manifest."""

import json

import pytest

from holdfast.errors import IntegrityError
from holdfast.plans.snapshots import (
    load_snapshot,
    snapshot_materialise,
    verify_snapshots,
)
from tests.support import (
    assert_same_rows,
    collect_by_key,
    to_pandas,
    read_json,
    run_reference_sql,
)


@pytest.fixture(scope="module")
def manifest(tmp_path_factory):
    path = tmp_path_factory.mktemp("snapshots") / "manifest.json"
    path.write_text('{"sources": {"data_version": "v0"}}')
    return path


@pytest.fixture(scope="module")
def report(spark, odd_tables, manifest):
    return collect_by_key(
        snapshot_materialise(
            spark, odd_tables, output=str(manifest.parent), manifest=str(manifest)
        ),
        "dataset",
    )


def test_snapshot_round_trip_preserves_data(spark, odd_tables, manifest, report):
    gold = run_reference_sql("training_set_build", odd_tables)
    assert_same_rows(to_pandas(load_snapshot(spark, str(manifest), "gold")), gold)
    assert {
        name: (row["column_count"], row["verified"]) for name, row in report.items()
    } == {
        "silver": (39, True),
        **dict.fromkeys(("gold", "train", "test"), (20, True)),
    }
    assert report["train"]["row_count"] + report["test"]["row_count"] == len(gold)
    assert report["test"]["churners"] == round(gold.churn.sum() / 5)
    assert read_json(manifest)["sources"] == {"data_version": "v0"}


@pytest.mark.usefixtures("report")
def test_snapshot_manifest_mismatch_raises_integrity_error(spark, manifest, tmp_path):
    load_snapshot(spark, str(manifest), "gold").replace(4.0, 5.0, "csat").write.parquet(
        str(tmp_path / "edited")
    )
    manifest_data = read_json(manifest)
    edited_manifest = tmp_path / "manifest.json"
    manifest_data["snapshots"]["gold"]["paths"] = [str(tmp_path / "edited")]
    edited_manifest.write_text(json.dumps(manifest_data))
    with pytest.raises(IntegrityError):
        load_snapshot(spark, str(edited_manifest), "gold")
    assert [
        row.dataset
        for row in verify_snapshots(spark, str(edited_manifest)).collect()
        if row.verified
    ] == ["silver"]
