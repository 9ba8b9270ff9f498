"""Exact bootstrap resampling (n out of n, with replacement) without duplicating rows.

Rows are numbered and partitioned into fixed-size blocks. The number of draws before any position in
each resample is derived from seeded binomial splits that every task can recompute independently, so
blocks stay consistent without coordination. Each task then distributes its draws over its own block
and returns only partial sums.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast import policy
from holdfast.operators.frames import aggregate, with_sql_columns, group_round_robin
from holdfast.operators.metrics import DECILE_LEVELS, aggregate_by_score
from holdfast.operators.ordering import ranked
from holdfast.operators.passes import numbers
from holdfast.operators.quantiles import unpivot_numeric
from holdfast.schema import ID

BLOCK_ROWS = 1024
CI_QUANTILES = (0.025, 0.975)


def count_draws_before(
    position: int, total_rows: int, draws: np.ndarray, seed: Sequence[int]
) -> np.ndarray:
    """Count how many of each resample's ``draws`` over ``total_rows`` rows fall in the first ``position`` rows."""
    low = 0
    high = total_rows
    draws_before = np.zeros_like(draws)
    draws_in_range = draws
    while low < position < high:
        middle = (low + high) // 2
        left_draws = np.random.default_rng([*seed, 1, low, high]).binomial(
            draws_in_range, (middle - low) / (high - low)
        )
        if position < middle:
            high, draws_in_range = middle, left_draws
        else:
            low = middle
            draws_before = draws_before + left_draws
            draws_in_range = draws_in_range - left_draws
    return draws_before + draws_in_range if position >= high else draws_before


def count_block_draws(
    weights: np.ndarray,
    start: int,
    total_rows: int,
    draws: np.ndarray,
    seed: Sequence[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Count each resample's draws before a block and in each of its buckets. ``weights`` gives the rows per bucket."""
    num_buckets = len(weights)
    num_rows = int(weights.sum())
    draws_before = count_draws_before(start, total_rows, draws, seed)
    block_draws = (
        count_draws_before(start + num_rows, total_rows, draws, seed) - draws_before
    )
    rng = np.random.default_rng([*seed, 2, start])
    if num_rows > 4 * num_buckets:
        return draws_before, rng.multinomial(block_draws, weights / num_rows)
    sampled_buckets = np.repeat(np.arange(num_buckets), weights)[
        rng.integers(max(num_rows, 1), size=block_draws.sum())
    ]
    flat_idx = (
        np.repeat(np.arange(len(block_draws)) * num_buckets, block_draws)
        + sampled_buckets
    )
    return draws_before, np.bincount(
        flat_idx, minlength=len(block_draws) * num_buckets
    ).reshape(len(block_draws), num_buckets)


def with_resample_counts(
    df: DataFrame, num_resamples: int, seed: int = policy.SEED
) -> DataFrame:
    """Add ``copies``, an array of the number of times the account occurs in each resample."""

    def count_occurrences(block: pa.Table) -> pa.Table:
        block, counts = _count_row_draws(block, num_resamples, seed)
        return pa.table(
            {ID: block[ID], "copies": pa.array(list(counts.T), pa.list_(pa.int64()))}
        )

    blocks = _partition_into_blocks(ranked(df.select(ID), [ID], size="size"))
    return df.join(
        blocks.applyInArrow(count_occurrences, f"{ID} string, copies array<bigint>"), ID
    )


def bootstrap_sums(
    df: DataFrame,
    value_exprs: Mapping[str, str],
    num_resamples: int = policy.BOOTSTRAP_RESAMPLES,
    seed: int = policy.SEED,
) -> DataFrame:
    """Return one row per ``resample`` of the accounts, with the sum of each named, non-null SQL expression."""

    def compute_partial_sums(block: pa.Table) -> pa.Table:
        block, counts = _count_row_draws(block, num_resamples, seed)
        totals = numbers(block, list(value_exprs)) @ counts.T.astype(float)
        return pa.table(
            {
                "resample": np.arange(num_resamples),
                **dict(zip(value_exprs, totals, strict=True)),
            }
        )

    values_df = df.selectExpr(
        ID, *(f"double({sql}) AS {name}" for name, sql in value_exprs.items())
    )
    schema = ", ".join(["resample bigint", *(f"{name} double" for name in value_exprs)])
    partial_sums_df = _partition_into_blocks(
        ranked(values_df, [ID], size="size")
    ).applyInArrow(compute_partial_sums, schema)
    return aggregate(
        partial_sums_df, ["resample"], **{name: f"sum({name})" for name in value_exprs}
    )


def bootstrap_metrics(
    scores_df: DataFrame,
    num_resamples: int = policy.BOOTSTRAP_RESAMPLES,
    seed: int = policy.SEED,
) -> DataFrame:
    """Return the six protocol metrics for each ``resample`` that contains both classes.

    The scores are sorted once for all resamples. Tied scores that straddle the top-decile cutoff
    are counted proportionally.
    """
    gap_columns = [f"gap{decile}" for decile in range(10)]
    sum_columns = [
        "n",
        "hits",
        "precision",
        "wins",
        "top_hits",
        "squares",
        *gap_columns,
    ]

    def compute_partial_sums(block: pa.Table) -> pa.Table:
        block = block.sort_by("n_through")
        first_row = block.slice(0, 1).to_pylist()[0]
        total_rows = first_row["n_total"]
        total_pos = first_row["hits_total"]
        pos_offset = first_row["hits_through"] - first_row["hits"]
        proba = block["proba"].to_numpy()
        pos_per_score = block["hits"].to_numpy()
        pos_draws = np.random.default_rng(seed).binomial(
            total_rows, total_pos / total_rows, num_resamples
        )
        pos_before, positives = count_block_draws(
            pos_per_score, pos_offset, total_pos, pos_draws, [seed, 1]
        )
        neg_offset = first_row["n_through"] - first_row["n"] - pos_offset
        neg_per_score = block["n"].to_numpy() - pos_per_score
        neg_before, negatives = count_block_draws(
            neg_per_score,
            neg_offset,
            total_rows - total_pos,
            total_rows - pos_draws,
            [seed, 2],
        )

        positives = positives.astype(float)
        negatives = negatives.astype(float)
        counts = positives + negatives
        cum_positives = pos_before[:, None] + positives.cumsum(axis=1)
        cum_counts = (pos_before + neg_before)[:, None] + counts.cumsum(axis=1)
        top_decile_fraction = np.clip(
            (total_rows + 9) // 10 - (cum_counts - counts), 0, counts
        ) / np.maximum(counts, 1)
        one_hot_bins = np.eye(10)[np.searchsorted(DECILE_LEVELS, proba, side="right")]
        sums = [
            counts.sum(axis=1),
            positives.sum(axis=1),
            np.vecdot(positives, cum_positives / np.maximum(cum_counts, 1)),
            np.vecdot(negatives, cum_positives - positives / 2),
            np.vecdot(positives, top_decile_fraction),
            positives @ (1 - proba) ** 2 + negatives @ proba**2,
            *((positives - counts * proba) @ one_hot_bins).T.copy(),
        ]
        return pa.table(
            {
                "resample": np.arange(num_resamples),
                **dict(zip(sum_columns, sums, strict=True)),
            }
        )

    blocks_df = with_sql_columns(
        aggregate_by_score(scores_df), block=f"(n_through - n) div {BLOCK_ROWS}"
    )
    schema = ", ".join(["resample bigint", *(f"{name} double" for name in sum_columns)])
    partial_sums_df = group_round_robin(blocks_df, "block").applyInArrow(
        compute_partial_sums, schema
    )
    totals_df = aggregate(
        partial_sums_df, ["resample"], **{name: f"sum({name})" for name in sum_columns}
    )
    return totals_df.where("hits > 0 AND hits < n").selectExpr(
        "resample",
        "precision / hits AS average_precision",
        "wins / (hits * (n - hits)) AS roc_auc",
        "top_hits / hits AS top_recall",
        "top_hits / ceil(n / 10) AS top_precision",
        "squares / n AS brier",
        f"({' + '.join(f'abs({gap})' for gap in gap_columns)}) / n AS calibration_error",
    )


def compute_confidence_intervals(resamples_df: DataFrame) -> DataFrame:
    """Given one row per resample, return the 95% interval (``low``, ``high``) of each column, named in ``variable``."""
    values_df = unpivot_numeric(
        resamples_df, [name for name in resamples_df.columns if name != "resample"]
    )
    low, high = CI_QUANTILES
    return aggregate(
        values_df,
        ["variable"],
        low=f"percentile(value, {low})",
        high=f"percentile(value, {high})",
    )


def proportion_interval(
    successes_col: str, trials_col: str, seed: int = policy.SEED
) -> Column:
    """Return the confidence interval (``low``, ``high``) of a proportion.

    Resampling a group is a single binomial draw, so only the counts are needed.
    """

    def resample(rng: np.random.Generator, successes: int, trials: int) -> np.ndarray:
        return _resample_proportions(rng, successes, trials) if trials else np.empty(0)

    return _bootstrap_interval_from_counts(resample, seed, successes_col, trials_col)


def efficacy_interval(
    treated_churned_col: str,
    treated_size_col: str,
    control_churned_col: str,
    control_size_col: str,
    seed: int = policy.SEED,
) -> Column:
    """Return the confidence interval (``low``, ``high``) of the relative churn reduction versus a control group.

    The treated and control groups are resampled separately.
    """

    def resample(rng: np.random.Generator, *counts: int) -> np.ndarray:
        if not (counts[1] and counts[2]):
            return np.empty(0)
        treated_rates = _resample_proportions(rng, *counts[:2])
        control_rates = _resample_proportions(rng, *counts[2:])
        return 1 - treated_rates[control_rates > 0] / control_rates[control_rates > 0]

    return _bootstrap_interval_from_counts(
        resample,
        seed,
        treated_churned_col,
        treated_size_col,
        control_churned_col,
        control_size_col,
    )


def _resample_proportions(
    rng: np.random.Generator, successes: int, trials: int
) -> np.ndarray:
    return rng.binomial(trials, successes / trials, policy.BOOTSTRAP_RESAMPLES) / trials


def _bootstrap_interval_from_counts(resample_fn, seed: int, *columns: str) -> Column:
    def compute_bounds(counts: np.ndarray) -> Sequence[float]:
        values = resample_fn(np.random.default_rng([seed, *counts]), *counts)
        return np.quantile(values, CI_QUANTILES) if len(values) else (np.nan, np.nan)

    @F.pandas_udf("low double, high double")
    def interval_udf(counts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(compute_bounds, counts), columns=["low", "high"], dtype=float
        )

    return interval_udf(F.array(*columns))


def _partition_into_blocks(ranked_df: DataFrame):
    return group_round_robin(
        with_sql_columns(ranked_df, block=f"(rang - 1) div {BLOCK_ROWS}"), "block"
    )


def _count_row_draws(
    block: pa.Table, num_resamples: int, seed: int
) -> tuple[pa.Table, np.ndarray]:
    block = block.sort_by("rang")
    start = block["rang"][0].as_py() - 1
    total_rows = block["size"][0].as_py()
    _, counts = count_block_draws(
        np.ones(block.num_rows, int),
        start,
        total_rows,
        np.full(num_resamples, total_rows),
        [seed, 3],
    )
    return block, counts
