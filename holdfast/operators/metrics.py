"""Ranking and calibration metrics for rows with a binary ``churn`` label and a ``proba`` score.

Metrics are computed per group, so one job evaluates every fold of every model in a study. Rows are
first aggregated by distinct score, then running totals are computed over range partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.sql import bin_index
from holdfast.operators.frames import (
    aggregate,
    broadcast_if_small,
    with_sql_columns,
    null_safe_join,
)
from holdfast.operators.ordering import ranked, with_running_totals
from holdfast.schema import ID, LABEL
from holdfast.session import materialise

METRICS = (
    "average_precision",
    "roc_auc",
    "top_recall",
    "top_precision",
    "brier",
    "calibration_error",
)
DECILE_LEVELS = tuple(step / 10 for step in range(1, 10))

_HAS_BOTH_CLASSES = "sum(hits) BETWEEN 1 AND sum(n) - 1"
_PAIR_COUNT_EXPR = "(double(sum(hits)) * sum(n - hits))"
_RANKING_AGGREGATES = {
    "accounts": "coalesce(sum(n), 0)",
    "churners": "coalesce(sum(hits), 0)",
    "average_precision": f"IF({_HAS_BOTH_CLASSES}, sum(hits * (hits_through / n_through)) / sum(hits), NULL)",
    "roc_auc": f"IF({_HAS_BOTH_CLASSES}, sum((n - hits) * (hits_through - hits / 2)) / {_PAIR_COUNT_EXPR}, NULL)",
}


def aggregate_by_score(scores_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count rows (``n``) and churners (``hits``) per group and score, with running totals by descending score."""
    counts_df = aggregate(
        scores_df, [*keys, "proba"], n="count(*)", hits=f"sum(int({LABEL}))"
    )
    return with_running_totals(counts_df, [F.desc("proba")], ["n", "hits"], keys)


def compute_ranking_metrics(
    scores_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute counts, step-wise average precision and ROC-AUC per group. Both metrics are null if a class is absent."""
    return aggregate(aggregate_by_score(scores_df, keys), keys, **_RANKING_AGGREGATES)


def compute_protocol_metrics(
    scores_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute counts and all ``METRICS`` per group. ``top_*`` metrics use the top 10%, rounded up, with ties broken by ID."""
    counts_df = with_sql_columns(
        aggregate_by_score(scores_df, keys),
        bin=bin_index("proba", DECILE_LEVELS, or_equal=True),
        room="(n_total + 9) div 10 - (n_through - n)",
    )
    tied_at_cutoff = "room BETWEEN 1 AND n - 1 AND hits > 0"
    bin_errors_expr = " + ".join(
        f"abs(sum(IF(bin = {index}, hits - n * proba, 0D)))" for index in range(10)
    )
    summary_df = aggregate(
        counts_df,
        keys,
        **_RANKING_AGGREGATES,
        brier="sum(hits * (1 - proba) * (1 - proba) + (n - hits) * proba * proba) / sum(n)",
        calibration_error=f"({bin_errors_expr}) / sum(n)",
        top_hits="sum(IF(room >= n, hits, 0))",
        tied_at=f"max(IF({tied_at_cutoff}, proba, NULL))",
        tied_room=f"max(IF({tied_at_cutoff}, room, NULL))",
    )
    resolved_df = _resolve_top_ties(materialise(summary_df), scores_df, keys)
    metrics_df = with_sql_columns(
        resolved_df,
        top_recall="coalesce(top_hits, 0) / greatest(churners, 1)",
        top_precision="try_divide(top_hits, (accounts + 9) div 10)",
    )
    return metrics_df.select(*keys, "accounts", "churners", *METRICS)


def _resolve_top_ties(
    summary_df: DataFrame, scores_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Rank only the rows tied at the top-decile cutoff by ID, and add the churners within the cutoff to ``top_hits``."""
    cutoffs_df = summary_df.filter("tied_at IS NOT NULL").select(
        *keys, "tied_at", "tied_room"
    )
    if cutoffs_df.isEmpty():
        return summary_df
    join_keys = [*keys, "tied_at"]
    tied_df = null_safe_join(
        scores_df.selectExpr(*keys, ID, LABEL, "proba AS tied_at"),
        broadcast_if_small(cutoffs_df),
        join_keys,
    )
    tied_hits_df = aggregate(
        ranked(tied_df, [ID], keys).filter("rang <= tied_room"),
        join_keys,
        tied_hits=f"sum(int({LABEL}))",
    )
    return with_sql_columns(
        null_safe_join(summary_df, tied_hits_df, join_keys, "left"),
        top_hits="top_hits + coalesce(tied_hits, 0)",
    )


def estimate_ranking_metrics(
    scores_df: DataFrame,
    keys: Sequence[str],
    tolerance: float = 0.005,
    num_bins: int = 1 << 16,
) -> DataFrame:
    """Approximate ``compute_ranking_metrics`` within ``tolerance``, using per-group histograms to avoid a large sort.

    Only the order within each bin is unknown. The best and worst orderings bound both metrics, and the
    midpoint is returned. The rare groups whose bounds are too wide fall back to the exact computation.
    """
    histogram_df = aggregate(
        with_sql_columns(
            scores_df, bin=f"floor(least(greatest(proba, 0D), 1D) * {num_bins})"
        ),
        [*keys, "bin"],
        n="count(*)",
        hits=f"sum(int({LABEL}))",
        mixed="min(proba) < max(proba)",
    )
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("bin"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_df = histogram_df.withColumns(
        {
            f"{name}_through": F.sum(name).over(cumulative_window)
            for name in ("n", "hits")
        }
    )
    max_precision = "IF(mixed, hits_through / greatest(n_through - n + hits, 1), hits_through / n_through)"
    min_precision = "IF(mixed, (hits_through - hits + 1) / (n_through - hits + 1), hits_through / n_through)"
    midpoint_exprs = {
        "average_precision": f"IF({_HAS_BOTH_CLASSES}, sum(hits * ({max_precision} + {min_precision})) / 2 / sum(hits), NULL)"
    }
    error_bound = (
        f"greatest(try_divide(sum(hits * ({max_precision} - {min_precision})), sum(hits)),"
        f" try_divide(sum(IF(mixed, double(hits) * (n - hits), 0D)), {_PAIR_COUNT_EXPR}), 0D) / 2"
    )
    estimates_df = materialise(
        aggregate(
            cumulative_df,
            keys,
            **(_RANKING_AGGREGATES | midpoint_exprs),
            sure=f"{error_bound} < {tolerance}",
        )
    )
    accepted_df = estimates_df.filter("sure").drop("sure")
    fallback_keys_df = estimates_df.filter("NOT sure").select(*keys)
    if fallback_keys_df.isEmpty():
        return accepted_df
    return accepted_df.unionByName(
        compute_ranking_metrics(
            null_safe_join(scores_df, broadcast_if_small(fallback_keys_df), keys), keys
        )
    )
