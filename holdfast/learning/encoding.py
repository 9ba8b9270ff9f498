"""Imputation, standardisation and one-hot encoding, fitted only on each model's own training rows."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.functions.sql import array_of, literal, is_in, stack_rows
from holdfast.learning.blocks import (
    SWAPPED_PREFIX,
    Block,
    CategoryLookup,
    Sample,
    KernelView,
)
from holdfast.operators.fingerprints import content_fingerprint
from holdfast.operators.frames import aggregate, collect_small, with_sql_columns
from holdfast.operators.passes import tree_sum_by_key
from holdfast.operators.quantiles import MEDIAN, compute_cumulative_counts, quantile
from holdfast.schema import NULL_CATEGORY, RARE_CATEGORY
from holdfast.session import materialise, run_concurrently
from holdfast.sources.folders import Folder, resolve_output_folder

RARE_CATEGORY_THRESHOLD = 0.01
# Above this approximate cardinality, a variable's rare categories are stored in a lookup table, not in its encoding.
LISTED_CATEGORIES = 1000


@dataclass(frozen=True)
class Encoding:
    """Preprocessing parameters fitted on one sample.

    ``numeric`` holds each variable's fill value (the median), then its mean and standard deviation after imputation.
    ``shares`` holds the relative frequency of every observed category; those below 1% share one indicator.
    For high-cardinality (``crowded``) variables, rare categories are collapsed into one entry. The lookup table
    ``seen_table``, where this sample has index ``seen_as``, then distinguishes rare categories from unseen ones.
    """

    rows: float
    target_sum: float
    numeric: dict[str, Sequence[float]]
    shares: dict[str, dict[str, float]]
    crowded: Sequence[str] = ()
    seen_table: str | None = None
    seen_as: int = 0

    @property
    def variables(self) -> list[str]:
        """The numeric variable names, followed by the categorical ones."""
        return [*self.numeric, *self.shares]

    @cached_property
    def indicators(self) -> dict[str, dict[str, str]]:
        """The category-to-indicator mapping of each categorical variable."""
        return {
            name: {
                category: (
                    category if share >= RARE_CATEGORY_THRESHOLD else RARE_CATEGORY
                )
                for category, share in shares.items()
            }
            for name, shares in self.shares.items()
        }

    @cached_property
    def columns(self) -> dict[tuple[str, str | None], int]:
        """The design matrix index of each numeric variable and each category indicator."""
        features = [(name, None) for name in self.numeric]
        features += [
            (name, indicator)
            for name, mapping in self.indicators.items()
            for indicator in sorted(set(mapping.values()))
        ]
        return {feature: index for index, feature in enumerate(features)}

    @property
    def owners(self) -> list[int]:
        """The index in ``variables`` of each encoded feature's source variable."""
        return [self.variables.index(name) for name, _ in self.columns]

    @property
    def swap_outputs(self) -> list[str]:
        """The score column names: one per variable swapped with the donor row's value, then the baseline score."""
        return [*(SWAPPED_PREFIX + name for name in self.variables), "proba"]

    def lookups(self, prefix: str = "") -> list[CategoryLookup]:
        """Return the category lookups that must be joined to a DataFrame before it is encoded."""
        return [
            CategoryLookup(self.seen_table, name, prefix + name)
            for name in self.crowded
            if name in self.shares
        ]

    def inputs(self, prefix: str = "") -> list[str | CategoryLookup]:
        """Return the columns and lookups that ``matrix`` reads."""
        return [*(prefix + name for name in self.variables), *self.lookups(prefix)]

    def kept_in(self, folder: Folder) -> "Encoding":
        """Return the encoding to save in ``folder``, copying its category lookup table there if it has one."""
        if not self.lookups():
            return replace(self, crowded=(), seen_table=None, seen_as=0)
        return replace(self, seen_table=copy_category_table(self.seen_table, folder))

    def only(self, variables: Sequence[str]) -> "Encoding":
        """Return the encoding restricted to the given variables."""
        numeric = {
            name: stats for name, stats in self.numeric.items() if name in variables
        }
        return replace(
            self,
            numeric=numeric,
            shares={
                name: shares
                for name, shares in self.shares.items()
                if name in variables
            },
        )

    def balanced_weights(self) -> tuple[float, float]:
        """Return the (non-churner, churner) class weights that give both classes the same total weight."""
        return self.rows / max(2 * (self.rows - self.target_sum), 1), self.rows / max(
            2 * self.target_sum, 1
        )

    def matrix(
        self, block: Block, row_indices: np.ndarray, prefix: str = ""
    ) -> np.ndarray:
        """Build the transposed design matrix of the selected rows: one row per feature, then an intercept row of ones.

        Each variable is read from the column named ``prefix + name``.
        """
        design = np.zeros((len(self.columns) + 1, len(row_indices)))
        for feature_row, (name, (fill, mean, stddev)) in zip(
            design, self.numeric.items(), strict=False
        ):
            values = block.numbers(prefix + name)[row_indices]
            feature_row[:] = (np.where(np.isnan(values), fill, values) - mean) / stddev
        for name in self.shares:
            # Unseen categories map to index -1, the intercept row, so they set no indicator.
            design[
                self._lines_set(block, name, prefix)[row_indices],
                np.arange(len(row_indices)),
            ] = 1
        design[-1] = 1
        return design

    def terms(
        self,
        block: Block,
        row_indices: np.ndarray,
        coefficients: Sequence[float],
        prefix: str = "",
    ) -> Iterator[np.ndarray]:
        """Yield the contribution of each of the ``variables`` to ``coefficients @ matrix``, without building the matrix."""
        weights = np.append(coefficients[:-1], 0.0)
        for weight, (name, (fill, mean, stddev)) in zip(
            weights, self.numeric.items(), strict=False
        ):
            values = block.numbers(prefix + name)[row_indices]
            values[np.isnan(values)] = fill
            yield (values - mean) * (weight / stddev)
        for name in self.shares:
            yield weights[self._lines_set(block, name, prefix)[row_indices]]

    def _lines_set(self, block: Block, name: str, prefix: str) -> np.ndarray:
        """Return the feature index of each row's category indicator, or -1 for an unseen category."""
        categories, codes = block.categories(prefix + name)
        mapping = self.indicators[name]
        indices = np.array(
            [
                self.columns.get((name, mapping.get(category)), -1)
                for category in categories
            ],
            int,
        )[codes]
        if name in self.crowded:
            is_seen = block.seen_in(
                CategoryLookup(self.seen_table, name, prefix + name), self.seen_as
            )
            indices[is_seen & (indices < 0)] = self.columns.get(
                (name, RARE_CATEGORY), -1
            )
        return indices

    def expression(self, variable: str) -> str:
        """Return SQL for a numeric variable's standardised value, or for a categorical variable's indicator name."""
        if variable in self.numeric:
            fill, mean, stddev = map(literal, self.numeric[variable])
            return f"((coalesce(double({variable}), {fill}) - {mean}) / {stddev})"
        key = f"coalesce({variable}, {literal(NULL_CATEGORY)})"
        mapping = self.indicators[variable]
        is_rare = is_in(
            key,
            (category for category, name in mapping.items() if name == RARE_CATEGORY),
        )
        seen_conditions = [
            f"array_contains({lookup.name}, {self.seen_as})"
            for lookup in self.lookups()
            if lookup.variable == variable
        ]
        cases = [
            (is_rare, literal(RARE_CATEGORY)),
            (is_in(key, mapping), key),
            *((sql, literal(RARE_CATEGORY)) for sql in seen_conditions),
        ]
        return f"CASE {' '.join(f'WHEN {condition} THEN {name}' for condition, name in cases)} END"

    def row_expression(self) -> str:
        """Return SQL for a row's encoded feature array, excluding the intercept.

        The SQL lambdas exclude it from whole-stage codegen, which would generate a method too large for the JVM to compile.
        """
        arrays = [f"array({', '.join(map(self.expression, self.numeric))})"]
        for variable in self.shares:
            names = [indicator for name, indicator in self.columns if name == variable]
            repeated_expr = f"array_repeat({self.expression(variable)}, {len(names)})"
            arrays.append(
                f"zip_with({array_of(names)}, {repeated_expr}, (name, chosen) -> double(name <=> chosen))"
            )
        return f"concat({', '.join(arrays)})"


class Fit(NamedTuple):
    """A model to fit: its hyperparameters, its training sample, and the encoding fitted on that sample."""

    learner: Any
    sample: Sample
    encoding: Encoding


def copy_category_table(source_path: str, folder: Folder) -> str:
    """Copy a category lookup table into ``folder``, named by its content fingerprint, and return the new path."""
    categories_df = folder.spark.read.parquet(source_path)
    target_path = folder.locate(f"categories-{content_fingerprint(categories_df)[:12]}")
    categories_df.write.mode("ignore").parquet(target_path)
    return target_path


def build_view(fits: Sequence[Fit], keep: Sequence[str] = ()) -> KernelView:
    """Build a view of all the columns that the given fits read."""
    return KernelView(
        (name for fit in fits for name in fit.encoding.inputs()),
        (fit.sample for fit in fits),
        keep,
    )


def fit_encodings(
    df: DataFrame, variables: Sequence[str], samples: Sequence[Sample]
) -> list[Encoding]:
    """Fit one encoding per sample of a materialised DataFrame, sharing a few passes across all samples."""
    dtypes = dict(df.dtypes)
    categorical = [name for name in variables if dtypes[name] == "string"]
    median_bounds, high_cardinality = _profile_variables(
        df, [name for name in variables if name not in categorical], categorical
    )
    view = KernelView(variables, samples)
    view_df = view.of(df)

    def compute_partial_sums(batch: pa.RecordBatch) -> Iterator[tuple]:
        block = view.block(batch)
        sample_weights = np.array([block.times(sample) for sample in samples], float)
        target_sums = [
            weights @ block.targets(sample)
            for weights, sample in zip(sample_weights, samples, strict=True)
        ]
        yield (), np.array([sample_weights.sum(axis=1), target_sums])
        for name, (_, centre, _) in median_bounds.items():
            not_null = ~np.isnan(block.numbers(name))
            centred = np.where(not_null, block.numbers(name) - centre, 0)
            yield (name,), np.array([not_null, centred, centred**2]) @ sample_weights.T
        for name in (name for name in categorical if name not in high_cardinality):
            categories, codes = block.categories(name)
            counts = np.array(
                [
                    np.bincount(codes, weights, len(categories))
                    for weights in sample_weights
                ]
            )
            yield from (
                ((name, category), count)
                for category, count in zip(categories, counts.T, strict=True)
            )

    totals, medians = run_concurrently(
        lambda: tree_sum_by_key(view_df, compute_partial_sums),
        lambda: _compute_exact_medians(view_df, view, samples, median_bounds),
    )
    if not all(map(math.isfinite, medians.values())):
        medians = _compute_exact_medians(
            view_df,
            view,
            samples,
            dict.fromkeys(median_bounds, (-math.inf, 0, math.inf)),
        )
    lookup_path = None
    if high_cardinality:
        lookup_path = resolve_output_folder(df.sparkSession, None, "categories").path
        totals |= _count_frequent_categories(
            view_df, view, samples, high_cardinality, totals[()][0], lookup_path
        )
    category_keys = sorted(key for key in totals if len(key) == 2)

    def build_encoding(sample_index: int) -> Encoding:
        row_count, target_sum = (
            totals[()][:, sample_index].tolist() if totals else (0.0, 0.0)
        )
        numeric = {}
        shares = {name: {} for name in categorical}
        for name, (_, centre, _) in median_bounds.items():
            fill = medians.get((sample_index, name))
            numeric[name] = (
                (0.0, 0.0, 1.0)
                if fill is None
                else _compute_scaling_stats(
                    row_count, fill, centre, *totals[name,][:, sample_index].tolist()
                )
            )
        for name, category in category_keys:
            if count := float(totals[name, category][sample_index]):
                shares[name][category] = count / row_count
        return Encoding(
            row_count,
            target_sum,
            numeric,
            shares,
            high_cardinality,
            lookup_path,
            sample_index,
        )

    return [build_encoding(sample_index) for sample_index in range(len(samples))]


def _count_frequent_categories(
    df: DataFrame,
    view: KernelView,
    samples: Sequence[Sample],
    variables: Sequence[str],
    sample_sizes: np.ndarray,
    lookup_path: str,
) -> dict[tuple[str, str], np.ndarray]:
    """Count each sample's frequent categories (at most 100 per variable), with one combined count for the rare ones.

    Also write a lookup table to ``lookup_path`` that lists the samples in which each category occurs.
    """
    weights_expr = (
        f"array({', '.join(f'_times[{view.rows[sample.rows]}]' for sample in samples)})"
    )
    unpivot_expr = stack_rows(
        {name: f"nvl({name}, {literal(NULL_CATEGORY)})" for name in variables},
        "variable",
        "category",
    )
    exploded_df = df.selectExpr(unpivot_expr, "_times").selectExpr(
        "*", f"posexplode({weights_expr}) AS (sample, times)"
    )
    counts_df = materialise(
        aggregate(
            exploded_df.filter("times > 0"),
            ["variable", "category", "sample"],
            n="sum(times)",
        )
    )
    aggregate(
        counts_df, ["variable", "category"], samples="sort_array(collect_list(sample))"
    ).write.parquet(lookup_path)
    is_frequent = f"n / {array_of(sample_sizes.tolist())}[sample] >= {literal(RARE_CATEGORY_THRESHOLD)}"
    collapsed_df = with_sql_columns(
        counts_df, category=f"IF({is_frequent}, category, {literal(RARE_CATEGORY)})"
    )
    totals: dict[tuple[str, str], np.ndarray] = {}
    max_rows = (round(1 / RARE_CATEGORY_THRESHOLD) + 1) * len(variables) * len(samples)
    for row in collect_small(
        aggregate(collapsed_df, ["variable", "category", "sample"], n="sum(n)"),
        max_rows,
    ):
        totals.setdefault((row["variable"], row["category"]), np.zeros(len(samples)))[
            row["sample"]
        ] = row["n"]
    return totals


def _compute_scaling_stats(
    row_count: float,
    fill: float,
    centre: float,
    non_null_count: float,
    total: float,
    sum_squares: float,
) -> tuple:
    """Return an imputed column's fill value, mean and standard deviation, from non-null sums centred on ``centre``."""
    mean = (total + (row_count - non_null_count) * (fill - centre)) / row_count
    mean_square = (
        sum_squares + (row_count - non_null_count) * (fill - centre) ** 2
    ) / row_count
    variance = mean_square - mean**2
    return (
        (fill, centre + mean, math.sqrt(variance))
        if variance > 1e-12 * mean_square
        else (fill, fill, 1.0)
    )


def _profile_variables(
    df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
) -> tuple[dict, list[str]]:
    """Estimate each numeric variable's median, between two bounds expected to contain every sample's median.

    The same pass identifies the high-cardinality categorical variables.
    """
    row_count = df.count()
    accuracy = min(10_000, 20 + math.isqrt(row_count))
    margin = min(0.5, 5 / math.sqrt(row_count + 1) + 2 / accuracy)
    percentiles = f"array({0.5 - margin}D, 0.5D, {0.5 + margin}D)"
    stats = aggregate(
        df,
        [],
        **{
            name: f"percentile_approx(double({name}), {percentiles}, {accuracy})"
            for name in numeric
        },
        **{
            name: f"hll_sketch_estimate(hll_sketch_agg({name}))" for name in categorical
        },
    ).first()
    high_cardinality = [name for name in categorical if stats[name] > LISTED_CATEGORIES]
    return {name: stats[name] or [0.0, 0.0, 0.0] for name in numeric}, high_cardinality


def _compute_exact_medians(
    df: DataFrame, view: KernelView, samples: Sequence[Sample], median_bounds: dict
) -> dict[tuple[int, str], float]:
    """Compute the exact median for each sample and variable.

    Only the count of out-of-bounds values matters, so they are collapsed to -inf or +inf before the
    shuffle. A non-finite result means that the true median lies outside the bounds.
    """
    names = list(median_bounds)

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in map(view.block, batches):
            sample_weights = np.array(
                [block.times(sample) for sample in samples], float
            )
            for variable_index, (name, (low, _, high)) in enumerate(
                median_bounds.items()
            ):
                values = block.numbers(name)
                collapsed = np.select(
                    [values < low, values > high], [-np.inf, np.inf], values
                )
                distinct, codes = np.unique(collapsed, return_inverse=True)
                weights = np.array(
                    [np.bincount(codes, row) for row in sample_weights]
                ) * ~np.isnan(distinct)
                sample_indices, value_indices = np.nonzero(weights)
                columns = [
                    sample_indices.copy(),
                    np.full(len(sample_indices), variable_index),
                    distinct[value_indices],
                    weights[sample_indices, value_indices].astype(int),
                ]
                yield pa.record_batch(
                    columns, ["sample", "variable", "value", "weight"]
                )

    group_keys = ["sample", "variable"]
    weighted_df = df.mapInArrow(
        count_values, "sample bigint, variable bigint, value double, weight bigint"
    )
    medians_df = aggregate(
        compute_cumulative_counts(weighted_df, group_keys, "weight"),
        group_keys,
        median=quantile(MEDIAN),
    )
    return {
        (row["sample"], names[row["variable"]]): row["median"]
        for row in collect_small(medians_df)
    }
