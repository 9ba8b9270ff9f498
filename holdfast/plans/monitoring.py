"""Monitoring of monthly batches for drift, missing values and volume anomalies."""

from pyspark.sql import DataFrame, SparkSession

from holdfast import policy
from holdfast.functions.sql import stack_rows
from holdfast.operators import alerts, cleaning, drift
from holdfast.operators.enrichment import INPUTS_AND_RECEIVED
from holdfast.operators.frames import aggregate
from holdfast.plans.portfolio import Portfolio
from holdfast.schema import INPUTS, MONTH
from holdfast.session import map_concurrently, materialise, run_concurrently
from holdfast.sources.folders import Folder, resolve_output_folder


def reference_profile_build(
    spark: SparkSession,
    data_dir: str,
    *,
    registry: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Build a reference profile of the labelled accounts' binned features and risk scores, and save it as JSON."""
    folder = resolve_output_folder(spark, output, "reference_profile_build")
    return drift.ReferenceProfile.load(
        spark, Portfolio(spark, data_dir, registry).learn_profile().save(folder)
    ).bins


def monthly_monitoring_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    profile: str | None = None,
    registry: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run drift, missing-value and volume checks on each batch against the stored reference profile.

    Training data is not read if given a ``profile`` path or a ``registry`` containing the champion's profile.
    Also writes per-variable metrics and an alert table with the action and owner of each triggered rule.
    """
    portfolio = Portfolio(spark, data_dir, registry)
    folder = resolve_output_folder(spark, output, "monthly_monitoring_alerts")
    reference_profile = load_or_create_profile(portfolio, folder, profile)
    scored_df = portfolio.risk_model().with_risk(portfolio.batch_inputs(), drift.SCORE)
    counts_df = materialise(drift.bin_counts(scored_df, reference_profile.edges))
    drift_metrics_df = folder.write_report(
        "evidence", drift.evidence(counts_df, reference_profile)
    )
    check_results_df = folder.write_report(
        "verdicts", alerts.monthly_verdicts(drift_metrics_df)
    )
    folder.write_report("alerts", alerts.monthly_alerts(check_results_df))
    return check_results_df


def triggered_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    profile: str | None = None,
    registry: str | None = None,
) -> DataFrame:
    """Return the monitoring rules triggered by each batch, with their action and owner."""
    return alerts.monthly_alerts(
        monthly_monitoring_alerts(spark, data_dir, profile=profile, registry=registry)
    )


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between each batch and the labelled accounts using PSI and the exact KS test."""
    portfolio = Portfolio(spark, data_dir)
    feature_dfs = (
        portfolio.labelled_inputs().select(*INPUTS_AND_RECEIVED),
        portfolio.batch_inputs().select(MONTH, *INPUTS_AND_RECEIVED),
    )
    reference_df, batches_df = map_concurrently(materialise, feature_dfs)

    def compute_drift_metrics() -> DataFrame:
        profile = drift.ReferenceProfile.learn(reference_df)
        return drift.evidence(
            materialise(drift.bin_counts(batches_df, profile.edges)), profile
        )

    drift_metrics_df, ks_df = run_concurrently(
        compute_drift_metrics,
        lambda: drift.compute_ks_statistics(reference_df, batches_df),
    )
    psi_df = drift_metrics_df.selectExpr(
        MONTH, "variable", "psi", f"nvl(psi > {policy.PSI_ALERT}, false) AS alert"
    )
    return psi_df.join(ks_df, [MONTH, "variable"], "left")


def approx_drift_report(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Estimate drift in numeric features using only quantile sketches, and save the reference sketch."""
    portfolio = Portfolio(spark, data_dir)
    folder = resolve_output_folder(spark, output, "approx_drift_report")
    reference_sketch_df = folder.write_report(
        "reference_sketch", drift.build_quantile_sketch(portfolio.labelled_inputs())
    )
    return drift.estimate_ks_statistics(
        reference_sketch_df, drift.build_quantile_sketch(portfolio.batch_inputs())
    )


def missing_share_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag features whose null rate in a batch is more than twice their null rate in training."""
    portfolio = Portfolio(spark, data_dir)
    null_share_exprs = {name: f"count_if({name} IS NULL) / count(*)" for name in INPUTS}
    monthly_df = aggregate(
        cleaning.accounts(portfolio.batches), [MONTH], **null_share_exprs
    )
    null_shares_df = monthly_df.selectExpr(
        MONTH, stack_rows({name: name for name in INPUTS}, "variable", "batch_share")
    )
    alerts_df = drift.with_missing_alert(
        null_shares_df, drift.compute_null_shares(portfolio.labelled())
    )
    return alerts_df.select(
        MONTH, "variable", "reference_share", "batch_share", "limit_share", "alert"
    )


def load_or_create_profile(
    portfolio: Portfolio, folder: Folder, path: str | None = None
) -> drift.ReferenceProfile:
    """Load the profile at ``path``, or the champion's. If neither is available, build one and save it in ``folder``."""
    return portfolio.profile(path=path) or portfolio.profile(
        path=portfolio.learn_profile().save(folder)
    )
