"""Tests for parallelism and partitioning when fitting and scoring tree ensembles, using synthetic accounts."""

from threading import Barrier

import pytest
from pyspark.ml import Estimator, Transformer

from holdfast.learning import ensembles
from holdfast.learning.blocks import Sample
from holdfast.learning.encoding import Encoding, Fit
from holdfast.learning.study import Fold, Study
from holdfast.learning.tree_learners import Boosted, Forest
from tests.support import assert_same_rows, to_pandas

USAGE_FEATURES = ("usage",)
FOLD = Fold(Sample("id >= 200"), Sample("id < 200"))


@pytest.fixture(scope="module")
def study(spark):
    columns = (
        "string(id) AS client_id",
        "id",
        "id % 37 AS usage",
        "int(id % 37 + pmod(hash(id), 30) > 40) AS churn",
    )
    return Study(spark.range(800).selectExpr(*columns), USAGE_FEATURES)


def record_input_sizes(monkeypatch, cls, method_name):
    """Patch a Spark ML method and return a list that records (partition count, row count) for each input DataFrame."""
    original_method = getattr(cls, method_name)
    input_sizes = []

    def record_and_call(instance, df):
        input_sizes.append((df.rdd.getNumPartitions(), df.count()))
        return original_method(instance, df)

    monkeypatch.setattr(cls, method_name, record_and_call)
    return input_sizes


@pytest.mark.parametrize(
    ("fits", "most_rows", "tasks"), [(1, 600, 4), (4, 600, 1), (2, 200, 3)]
)
def test_concurrent_fits_share_cores_with_bounded_partition_size(
    spark, study, monkeypatch, fits, most_rows, tasks
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    monkeypatch.setattr(ensembles, "TASK_ROWS", 10)
    monkeypatch.setattr(ensembles, "MOST_TASK_ROWS", most_rows)
    input_sizes = record_input_sizes(monkeypatch, Estimator, "fit")
    study.scores(
        [
            (Boosted(1, 1, variables=USAGE_FEATURES, seed=seed), FOLD)
            for seed in range(fits)
        ]
    )
    assert input_sizes == [(tasks, 600)] * fits


def test_fit_parallelism_saturates_cores_unless_limited_by_driver_memory(
    spark, monkeypatch
):
    def get_parallelism(learner, num_rows):
        return ensembles.get_fit_parallelism(
            spark, [Fit(learner, Sample(), Encoding(num_rows, 0, {}, {}))] * 36
        )

    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 12)
    monkeypatch.setattr(
        ensembles,
        "LEAF_BYTES",
        spark._jvm.Runtime.getRuntime().maxMemory() // 2_000_000,
    )
    assert [
        get_parallelism(Boosted(), num_rows) for num_rows in (0, 200_000, 3_000_000)
    ] == [18, 18, 3]
    assert get_parallelism(Forest(8), 200_000) == 6


def test_subforests_fit_concurrently_and_match_sequential_scores(study, monkeypatch):
    def fit_after_barrier(estimator, df):
        barrier.wait()
        return original_fit(estimator, df)

    trials = [(Forest(6, 2, variables=USAGE_FEATURES), FOLD)]
    original_fit = Estimator.fit
    barrier = Barrier(3, timeout=20)
    monkeypatch.setattr(ensembles, "GROVE_LEAVES", 8)
    with monkeypatch.context() as patch:
        patch.setattr(Estimator, "fit", fit_after_barrier)
        concurrent_scores = to_pandas(study.scores(trials, ["id"]))
    monkeypatch.setattr(ensembles, "MOST_FITS", 1)
    assert_same_rows(
        concurrent_scores, to_pandas(study.scores(trials, ["id"])), tolerance=0
    )


def test_subforest_scores_all_requests_in_one_pass_with_few_partitions(
    study, monkeypatch
):
    monkeypatch.setattr(ensembles, "GROVE_LEAVES", 8)
    input_sizes = record_input_sizes(monkeypatch, Transformer, "transform")
    forest = Forest(4, 2, variables=USAGE_FEATURES)
    scores = to_pandas(
        study.scores(
            [(forest, FOLD), (forest, Fold(FOLD.learning, FOLD.learning))],
            ["id", "usage"],
        )
    )
    assert input_sizes == [(2, 800)] * 2
    assert scores.groupby("request").id.agg(sorted).to_dict() == {
        0: list(range(200)),
        1: list(range(200, 800)),
    }
    assert (scores.groupby("usage").proba.nunique() == 1).all()


def test_multiple_models_are_scored_in_separate_stages(study, capsys):
    fitted = study.fit(
        [
            (Forest(num_trees, 2, variables=USAGE_FEATURES), FOLD.learning)
            for num_trees in range(1, 7)
        ]
    )
    scores_df = fitted.score(
        study.table, [(model_index, FOLD.held_out) for model_index in range(6)], ["id"]
    )
    scores_df.explain()
    assert "UDF" not in capsys.readouterr().out
    all_scores = to_pandas(scores_df)
    for model_index in range(6):
        single_model_df = fitted.score(
            study.table, [(model_index, FOLD.held_out)], ["id"]
        ).drop("request")
        assert_same_rows(
            all_scores[all_scores.request == model_index],
            to_pandas(single_model_df),
            tolerance=0,
        )


@pytest.mark.parametrize("regression", [False, True])
def test_large_retained_forests_fit_as_subforests_and_score_in_separate_stages(
    study, monkeypatch, capsys, regression
):
    monkeypatch.setattr(ensembles, "GROVE_LEAVES", 8)
    forests = [
        Forest(3, 2, regression=regression, variables=USAGE_FEATURES, seed=seed)
        for seed in (1, 2)
    ]
    expected = to_pandas(study.scores([(forest, FOLD) for forest in forests], ["id"]))
    input_sizes = record_input_sizes(monkeypatch, Estimator, "fit")
    fitted = study.fit([(forest, FOLD.learning) for forest in forests])
    assert input_sizes == [(1, 600)] * 4
    assert [member.model.getNumTrees for member in fitted.members] == [3, 3]
    scores_df = fitted.score(
        study.table, [(model_index, FOLD.held_out) for model_index in range(2)], ["id"]
    )
    scores_df.explain()
    assert "UDF" not in capsys.readouterr().out
    assert_same_rows(to_pandas(scores_df), expected, tolerance=1e-12)
