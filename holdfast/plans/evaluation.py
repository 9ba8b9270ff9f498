"""Model evaluation from stored test scores: ranking, calibration, revenue and fairness metrics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from holdfast import policy
from holdfast.functions import economics
from holdfast.functions.sql import bin_index, literal, stack_rows
from holdfast.operators import bootstrap, contacts, metrics
from holdfast.operators.frames import (
    aggregate,
    collect_small,
    with_sql_columns,
    create_local_df,
)
from holdfast.operators.quantiles import compute_quantiles, get_quantile_levels
from holdfast.plans.portfolio import Portfolio
from holdfast.schema import LABEL, NOT_PROVIDED, SEGMENT_COLUMNS
from holdfast.session import materialise, run_concurrently
from holdfast.sources.folders import resolve_output_folder

_SEGMENT_EXPRS = {
    name: f"coalesce({name}, {literal(NOT_PROVIDED)})" for name in SEGMENT_COLUMNS
}
_LIST_OPERATING_POINTS = ("business", "protocol")
_VALIDATED_METRICS = ("average_precision", "roc_auc", "calibration_error")
_REVENUE_EXPRS = {"exposed": f"{LABEL} * nvl(mrr_eur, 0D)"} | {
    f"{name}_{point}": f"{LABEL} * int({point}) * nvl(mrr_eur, 0D) * {factor}"
    for point in _LIST_OPERATING_POINTS
    for name, factor in (("covered", "1D"), ("preserved", economics.EFFICACY))
}


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact values of the evaluation protocol's six ranking and calibration metrics."""
    return metrics.compute_protocol_metrics(_scores(spark, data_dir))


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate average precision and ROC-AUC to within 0.005, overall and per segment, without a global sort."""
    segments_expr = stack_rows(
        {"all": "'all'", **_SEGMENT_EXPRS}, "variable", "segment"
    )
    scores_df = _scores(spark, data_dir).selectExpr(segments_expr, LABEL, "proba")
    return metrics.estimate_ranking_metrics(scores_df, ["variable", "segment"])


def pr_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision-recall and ROC curves, with one point per distinct score."""
    return metrics.aggregate_by_score(_scores(spark, data_dir)).selectExpr(
        "proba AS threshold",
        "hits_through AS tp",
        "n_through - hits_through AS fp",
        "hits_through / n_through AS precision",
        "try_divide(hits_through, hits_total) AS recall",
        "try_divide(n_through - hits_through, n_total - hits_total) AS false_positive_rate",
    )


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed churn in ten equal-width and ten equal-frequency bins."""
    return compute_calibration_bins(_scores(spark, data_dir))


def operating_point_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, precision and recall for a 0.5 threshold, the top decile and the business rule."""
    return _compute_confusion_matrices(
        _with_operating_point_flags(_scores(spark, data_dir))
    )


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly revenue exposed to churn, and how much each contact list covers and would preserve."""
    point_exprs = {
        point: (
            f"count_if({point})",
            f"nvl(sum({_REVENUE_EXPRS[f'covered_{point}']}), 0D)",
        )
        for point in _LIST_OPERATING_POINTS
    }
    totals_df = _with_operating_point_flags(_scores(spark, data_dir)).selectExpr(
        "nvl(sum(mrr_eur), 0D) AS total",
        f"nvl(sum({_REVENUE_EXPRS['exposed']}), 0D) AS exposed",
        stack_rows(point_exprs, "operating_point", "flagged", "covered"),
    )
    return totals_df.selectExpr(
        "operating_point",
        "flagged",
        "total",
        "exposed",
        "covered",
        f"covered * {economics.EFFICACY} AS preserved",
        "try_divide(exposed, total) AS exposed_share",
        "try_divide(covered, exposed) AS covered_share",
    )


def segment_fairness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check recall parity across sectors, countries and company sizes."""
    return _compute_fairness_metrics(
        contacts.with_protocol_flag(_scores(spark, data_dir))
    )


def validation_report(
    spark: SparkSession,
    data_dir: str,
    *,
    scores: str | None = None,
    portfolio_size: int | None = None,
    cross_validated: Mapping[str, float] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Report ranking, calibration and revenue metrics with 95% bootstrap confidence intervals.

    ``scores`` may point to another table or a CSV file. The JSON report also includes the confusion
    matrices, the fairness table, revenue extrapolated to ``portfolio_size`` accounts, and whether each
    ``cross_validated`` value (keyed by metric name) falls within its confidence interval.
    """
    scores_df = Portfolio(spark, data_dir, scored_accounts=scores).table(
        "scored_accounts"
    )
    flagged_df = materialise(_with_operating_point_flags(scores_df))
    folder = resolve_output_folder(spark, output, "validation_report")
    (
        (protocol_metrics,),
        (revenue_totals,),
        metric_intervals,
        revenue_intervals,
        confusion,
        fairness,
    ) = run_concurrently(
        lambda: collect_small(metrics.compute_protocol_metrics(scores_df)),
        lambda: collect_small(
            aggregate(
                flagged_df,
                [],
                **{
                    name: f"nvl(sum({sql}), 0D)" for name, sql in _REVENUE_EXPRS.items()
                },
            )
        ),
        lambda: collect_small(
            bootstrap.compute_confidence_intervals(
                bootstrap.bootstrap_metrics(scores_df)
            )
        ),
        lambda: collect_small(
            bootstrap.compute_confidence_intervals(
                bootstrap.bootstrap_sums(flagged_df, _REVENUE_EXPRS)
            )
        ),
        lambda: collect_small(_compute_confusion_matrices(flagged_df)),
        lambda: folder.write_rows("fairness", _compute_fairness_metrics(flagged_df))[0],
    )
    intervals = {
        row["variable"]: (row["low"], row["high"])
        for row in metric_intervals + revenue_intervals
    }
    observed = {
        name: protocol_metrics[name] for name in _VALIDATED_METRICS
    } | revenue_totals
    rows = [
        (name, value, *intervals.get(name, (None, None)))
        for name, value in observed.items()
    ]

    context = {
        "accounts": protocol_metrics["accounts"],
        "confusion": confusion,
        "fairness": fairness,
    }
    if portfolio_size and protocol_metrics["accounts"]:
        extrapolated = {
            name: amount * portfolio_size / protocol_metrics["accounts"]
            for name, amount in revenue_totals.items()
        }
        context["portfolio"] = {
            "extrapolation": True,
            "accounts": portfolio_size,
            **extrapolated,
        }
    context["cross_validation"] = {
        name: {
            "figure": cv_value,
            "inside_test_interval": name in intervals
            and intervals[name][0] <= float(cv_value) <= intervals[name][1],
        }
        for name, cv_value in (cross_validated or {}).items()
    }
    report_df = create_local_df(
        spark, rows, "measure string, observed double, low double, high double"
    )
    return folder.write_report("validation", report_df, **context)


def compute_calibration_bins(scores_df: DataFrame) -> DataFrame:
    """Compute the account count, mean score and churn rate per binning ``strategy`` and non-empty bin."""
    deciles = compute_quantiles(
        scores_df, ["proba"], get_quantile_levels(10)[1:-1]
    ).get("proba", [])
    bin_exprs = {
        "uniform": bin_index("proba", metrics.DECILE_LEVELS),
        "quantile": bin_index("proba", deciles),
    }
    binned_df = scores_df.selectExpr(
        stack_rows(bin_exprs, "strategy", "bin"), "proba", LABEL
    )
    return aggregate(
        binned_df,
        ["strategy", "bin"],
        accounts="count(*)",
        mean_proba="avg(proba)",
        churn_rate=f"avg({LABEL})",
    )


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return Portfolio(spark, data_dir).table("scored_accounts")


def _with_operating_point_flags(scores_df: DataFrame) -> DataFrame:
    return contacts.with_business_flag(contacts.with_protocol_flag(scores_df))


def _compute_confusion_matrices(flagged_df: DataFrame) -> DataFrame:
    count_exprs = {
        name: [
            f"count_if({negation} {flag} AND {LABEL} = {label})"
            for negation in ("", "NOT")
            for label in (1, 0)
        ]
        for name, flag in (
            ("half", "proba >= 0.5"),
            ("protocol", "protocol"),
            ("business", "business"),
        )
    }
    confusion_df = with_sql_columns(
        flagged_df.selectExpr(
            stack_rows(count_exprs, "operating_point", "tp", "fp", "fn", "tn")
        ),
        precision="tp / greatest(tp + fp, 1)",
        recall="tp / greatest(tp + fn, 1)",
    )
    return with_sql_columns(
        confusion_df,
        recall_half_width="1.96D * sqrt(try_divide(recall * (1 - recall), tp + fn))",
    )


def _compute_fairness_metrics(flagged_df: DataFrame) -> DataFrame:
    segments_df = flagged_df.selectExpr(
        stack_rows(_SEGMENT_EXPRS, "variable", "segment"), LABEL, "protocol"
    )
    counts_df = materialise(
        aggregate(
            segments_df,
            ["variable", "segment"],
            accounts="count(*)",
            churners=f"sum({LABEL})",
            flagged="count_if(protocol)",
            found=f"count_if(protocol AND {LABEL} = 1)",
        )
    )
    overall_recall = literal(
        counts_df.selectExpr("sum(found) / greatest(sum(churners), 1)").first()[0]
    )
    rates_df = counts_df.withColumn(
        "bounds", bootstrap.proportion_interval("found", "churners")
    ).selectExpr(
        *counts_df.columns[:-1],
        "churners / accounts AS churn_rate",
        "found / greatest(churners, 1) AS recall",
        "found / greatest(flagged, 1) AS precision",
        "bounds.*",
        f"accounts >= {policy.MIN_SEGMENT_ACCOUNTS} AND churners >= {policy.MIN_SEGMENT_CHURNERS} AS conclusive",
    )
    is_fair = f"recall >= {literal(policy.FAIR_RECALL_RATIO)} * {overall_recall} OR {overall_recall} BETWEEN low AND high"
    return with_sql_columns(rates_df, fair=f"IF(conclusive, {is_fair}, NULL)")
