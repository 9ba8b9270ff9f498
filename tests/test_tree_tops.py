"""Tests for deriving shallow forests by truncating a deeper one, using synthetic accounts."""

import pytest
from pyspark.ml import Estimator

from holdfast.learning import ensembles
from holdfast.learning.blocks import Sample
from holdfast.learning.study import Fold, Study
from holdfast.learning.tree_learners import Boosted, Forest
from holdfast.session import map_concurrently, get_checkpoint_dir
from holdfast.sources.folders import Folder
from tests.support import assert_same_rows, to_pandas

FEATURES = ("usage", "seats", "tickets", "tenure")
FOLD = Fold(Sample("id >= 200"), Sample("id < 200"))


@pytest.fixture(scope="module")
def study(spark):
    feature_exprs = [f"pmod(hash(id, '{name}'), 37) AS {name}" for name in FEATURES]
    accounts_df = spark.range(800).selectExpr(
        "string(id) AS client_id", "id", *feature_exprs
    )
    return Study(
        accounts_df.selectExpr(
            "*", "int(usage + seats + pmod(hash(id), 40) > 60) AS churn"
        ),
        FEATURES,
    )


@pytest.fixture
def depths_grown(monkeypatch):
    original_fit, depths = Estimator.fit, []

    def record_and_fit(estimator, df):
        depths.append(estimator.getMaxDepth())
        return original_fit(estimator, df)

    monkeypatch.setattr(Estimator, "fit", record_and_fit)
    return depths


def test_fits_only_deepest_forest_and_scores_match_separate_fits(
    spark, study, depths_grown, monkeypatch
):
    monkeypatch.setattr(ensembles, "GROVE_LEAVES", 32)
    trials = [
        (Forest(num_trees, depth, 20, variables=FEATURES), FOLD)
        for depth in (4, None)
        for num_trees in (1, 3)
    ]
    actual = to_pandas(study.scores(trials, ["id"]))
    assert depths_grown == [30, 30]
    assert not [
        name
        for name in (Folder(spark, get_checkpoint_dir(spark)) / "holdfast").names()
        if "tree-tops" in name
    ]

    shallow, deep = map_concurrently(
        lambda group: to_pandas(study.scores(group, ["id"])), [trials[:2], trials[2:]]
    )
    assert sorted(shallow.proba) != sorted(deep.proba)
    assert_same_rows(actual[actual.request < 2], shallow, tolerance=0)
    assert_same_rows(
        actual[actual.request >= 2], deep.assign(request=deep.request + 2), tolerance=0
    )


@pytest.mark.parametrize("regression", [False, True])
def test_truncated_forest_nodes_match_forest_fitted_at_same_depth(
    study, depths_grown, regression
):
    def get_nodes(member):
        return member.model.toDebugString.splitlines()[1:]

    fits = [
        (Forest(4, depth, 1, regression=regression, variables=FEATURES), FOLD.learning)
        for depth in (4, 7)
    ]
    shallow, deep = study.fit(fits).members
    assert depths_grown == [7]
    assert (
        get_nodes(shallow)
        == get_nodes(study.fit(fits[:1]).members[0])
        != get_nodes(deep)
    )


def test_boosted_trees_and_differently_sampled_forests_are_fitted_per_depth(
    study, depths_grown, monkeypatch
):
    monkeypatch.setattr(ensembles, "GROVE_LEAVES", 4)
    study.fit(
        [
            (cls(2, depth, variables=FEATURES), FOLD.learning)
            for cls in (Forest, Boosted)
            for depth in (1, 2)
        ]
    )
    assert sorted(depths_grown) == [1, 1, 2, 2, 2]
