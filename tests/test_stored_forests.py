"""Tests for saving and scoring large forests one sub-forest at a time, using synthetic accounts."""

import shutil

import pytest

from holdfast.errors import IntegrityError
from holdfast.learning import ensembles
from holdfast.learning.blocks import UNLABELLED, Sample
from holdfast.learning.saved import fit_and_save, load_model
from holdfast.learning.study import Fold, Study
from holdfast.learning.tree_learners import Forest
from holdfast.sources.folders import Folder
from tests.support import assert_same_rows, to_pandas

FOREST = Forest(5, 2, balanced=False, regression=True, variables=("usage",))
REGRESSION_SAMPLE = Sample(target="worth")


@pytest.fixture(autouse=True)
def small_groves(monkeypatch):
    monkeypatch.setattr(ensembles, "GROVE_LEAVES", 8)


@pytest.fixture(scope="module")
def study(spark):
    columns = (
        "string(id) AS client_id",
        "id % 37 AS usage",
        "id % 37 + pmod(hash(id), 30) AS worth",
    )
    return Study(spark.range(400).selectExpr(*columns), FOREST.variables)


@pytest.fixture
def registry(spark, study, tmp_path):
    folder = Folder(spark, str(tmp_path))
    fit_and_save(folder, "worth", study, FOREST, REGRESSION_SAMPLE, {})
    return folder


def test_forest_saved_as_subforests_matches_study_scores(study, registry):
    model = load_model(registry, "worth")
    assert [
        learner.model_type.load(path).getNumTrees for learner, path in model.groves
    ] == [2, 2, 1]
    expected = to_pandas(
        study.scores(
            [(FOREST, Fold(REGRESSION_SAMPLE, REGRESSION_SAMPLE))],
            ["client_id", "usage"],
        )
    )
    assert_same_rows(
        to_pandas(
            model.score(study.table, [(0, REGRESSION_SAMPLE)], ["client_id", "usage"])
        ),
        expected,
        tolerance=0,
    )

    null_id_duplicates_df = study.table.union(study.table).selectExpr(
        "string(NULL) AS client_id", "usage"
    )
    scores = to_pandas(
        model.score(null_id_duplicates_df, [(0, UNLABELLED)], ["client_id"])
    )
    assert sorted(scores.proba) == sorted([*expected.proba] * 2)
    assert model.score(study.table.limit(0), [(0, UNLABELLED)]).count() == 0


def test_load_model_rejects_modified_subforest(registry, tmp_path):
    part_file = max(tmp_path.glob("trees-*/data/*.parquet"))
    shutil.copy(
        max(part_file.parent.glob("*.parquet"), key=lambda p: p.stat().st_size),
        part_file.with_stem("again"),
    )
    with pytest.raises(IntegrityError):
        load_model(registry, "worth")
