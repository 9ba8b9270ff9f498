"""Test exact metrics, approximate metrics and bootstrap intervals against brute-force references."""

import numpy as np
import pandas as pd
import pytest

from holdfast.operators import bootstrap, metrics
from holdfast.operators.frames import create_local_df
from tests.support import average_precision, collect_by_key, to_pandas, roc_auc

pytestmark = pytest.mark.usefixtures("many_partitions")


def scored(size, decimals, seed=0):
    rng = np.random.default_rng(seed)
    proba = rng.beta(1, 3, size).round(decimals)
    ids = [f"{i:05d}" for i in rng.permutation(size)]
    return pd.DataFrame(
        {
            "client_id": ids,
            "churn": (rng.random(size) < proba).astype(int),
            "proba": proba,
        }
    )


def compute_reference_metrics(pdf):
    top_decile = pdf.sort_values(["proba", "client_id"], ascending=[False, True]).head(
        -(-len(pdf) // 10)
    )
    error = pdf.churn - pdf.proba
    return {
        "average_precision": average_precision(pdf.churn, pdf.proba),
        "roc_auc": roc_auc(pdf.churn, pdf.proba),
        "top_recall": top_decile.churn.sum() / pdf.churn.sum(),
        "top_precision": top_decile.churn.mean(),
        "brier": (error**2).mean(),
        "calibration_error": np.abs(
            np.bincount(np.digitize(pdf.proba, metrics.DECILE_LEVELS), error)
        ).sum()
        / len(pdf),
    }


def assert_matches_bootstrap_interval(actual, resampled):
    low, high = np.quantile(resampled, bootstrap.CI_QUANTILES)
    assert (actual["low"], actual["high"]) == pytest.approx(
        (low, high), abs=(high - low) / 4
    )


PREDICTIONS_BY_MODEL = {
    "distinct": scored(1501, 12),
    "tied": scored(803, 1),
    "constant": scored(57, 3).assign(proba=0.3),
}


def create_predictions_df(spark, groups):
    return spark.createDataFrame(
        pd.concat(pdf.assign(model=name) for name, pdf in groups.items())
    )


def test_protocol_metrics_per_group(spark):
    actual = collect_by_key(
        metrics.compute_protocol_metrics(
            create_predictions_df(spark, PREDICTIONS_BY_MODEL), ["model"]
        ),
        "model",
    )
    for name, pdf in PREDICTIONS_BY_MODEL.items():
        assert {
            metric: actual[name][metric] for metric in metrics.METRICS
        } == pytest.approx(compute_reference_metrics(pdf))


@pytest.mark.parametrize("label", [0, 1])
def test_ranking_metrics_are_null_for_single_class(spark, label):
    actual = metrics.compute_ranking_metrics(
        spark.createDataFrame(scored(20, 2).assign(churn=label))
    ).first()
    assert tuple(actual) == (20, 20 * label, None, None)


def test_estimates_stay_within_error_bound_even_when_scores_share_one_bin(spark):
    groups = PREDICTIONS_BY_MODEL | {
        "crowded": PREDICTIONS_BY_MODEL["distinct"].assign(
            proba=lambda pdf: 0.5 + pdf.proba * 1e-9
        )
    }
    actual = collect_by_key(
        metrics.estimate_ranking_metrics(
            create_predictions_df(spark, groups), ["model"]
        ),
        "model",
    )
    for name, pdf in groups.items():
        assert actual[name]["average_precision"] == pytest.approx(
            average_precision(pdf.churn, pdf.proba), abs=0.005
        )
        assert actual[name]["roc_auc"] == pytest.approx(
            roc_auc(pdf.churn, pdf.proba), abs=0.005
        )


def test_resamples_preserve_row_count(spark):
    df = spark.createDataFrame(scored(3 * bootstrap.BLOCK_ROWS + 5, 3))
    counts, repartitioned_counts = (
        np.stack(
            to_pandas(bootstrap.with_resample_counts(input_df, 40))
            .sort_values("client_id")
            .copies
        )
        for input_df in (df, df.repartition(3))
    )
    assert (counts.sum(axis=0) == len(counts)).all()
    assert (counts == 0).mean() == pytest.approx(np.exp(-1), abs=0.01)
    assert (counts == repartitioned_counts).all()


def test_intervals_match_reference_bootstrap(spark):
    pdf = scored(2100, 4)
    rng = np.random.default_rng(5)
    resamples = [pdf.iloc[rng.integers(len(pdf), size=len(pdf))] for _ in range(250)]
    reference = pd.DataFrame(
        compute_reference_metrics(resample) | {"total": resample.proba.sum()}
        for resample in resamples
    )
    df = spark.createDataFrame(pdf)
    actual = collect_by_key(
        bootstrap.compute_confidence_intervals(bootstrap.bootstrap_metrics(df)),
        "variable",
    )
    actual |= collect_by_key(
        bootstrap.compute_confidence_intervals(
            bootstrap.bootstrap_sums(df, {"total": "proba"})
        ),
        "variable",
    )
    for name, resampled in reference.items():
        assert_matches_bootstrap_interval(actual[name], resampled)


def test_intervals_from_counts_match_resampled_rows(spark):
    rng = np.random.default_rng(2)
    treatment_rates, control_rates = (
        rng.choice(np.arange(size) < churners, (4000, size)).mean(axis=1)
        for churners, size in ((60, 300), (30, 100))
    )
    counts_df = create_local_df(
        spark,
        [("usable", 60, 300, 30, 100), ("empty", 0, 0, 0, 9)],
        "name string, a int, b int, c int, d int",
    )
    proportions, effects = (
        collect_by_key(
            counts_df.withColumn("bounds", interval).select("name", "bounds.*"), "name"
        )
        for interval in (
            bootstrap.proportion_interval("a", "b"),
            bootstrap.efficacy_interval(*"abcd"),
        )
    )
    assert_matches_bootstrap_interval(proportions["usable"], treatment_rates)
    assert_matches_bootstrap_interval(
        effects["usable"], 1 - treatment_rates / control_rates
    )
    assert (
        proportions["empty"]
        == effects["empty"]
        == {"name": "empty", "low": None, "high": None}
    )
