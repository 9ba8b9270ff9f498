"""Exact distributed quantiles for groups of any size.

Spark's built-in ``percentile`` holds all distinct values of a group in one task. Here the values stay
distributed, and cumulative counts locate the two values on either side of each quantile position.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from holdfast.functions.sql import array_of, bin_index_by_variable, stack_rows
from holdfast.operators.frames import aggregate, collect_small, with_sql_columns
from holdfast.operators.ordering import with_running_totals

MEDIAN = Fraction(1, 2)


def get_quantile_levels(num_buckets: int) -> list[Fraction]:
    """Return the evenly spaced quantile levels 0, 1/num_buckets, ..., 1."""
    return [Fraction(step, num_buckets) for step in range(num_buckets + 1)]


def unpivot_numeric(
    df: DataFrame,
    variables: Sequence[str] | Mapping[str, str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot numeric variables into ``variable`` and ``value``, dropping nulls and retaining the ``keep`` columns.

    ``variables`` is a sequence of column names or a mapping of names to SQL expressions.
    """
    expressions = (
        variables
        if isinstance(variables, Mapping)
        else {name: name for name in variables}
    )
    cast_exprs = {name: f"double({sql})" for name, sql in expressions.items()}
    return df.selectExpr(*keep, stack_rows(cast_exprs, "variable", "value")).filter(
        "value IS NOT NULL"
    )


def compute_cumulative_counts(
    values_df: DataFrame, keys: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Compute the count ``n``, running count ``n_through`` and group total ``n_total`` per group and ``value``."""
    counts_df = aggregate(values_df, [*keys, "value"], n=f"sum({weight})")
    return with_running_totals(counts_df, ["value"], ["n"], keys)


def quantile(level: Fraction) -> str:
    """Return a SQL aggregate for the quantile at ``level`` over ``compute_cumulative_counts`` output.

    Interpolates linearly at position ``level * (n - 1)``. The position is computed with integer arithmetic,
    so a level that falls on a value returns exactly that value.
    """
    scaled_position = f"((n_total - 1) * {level.numerator})"
    lower = (
        f"min(IF(n_through > {scaled_position} div {level.denominator}, value, NULL))"
    )
    upper = f"min(IF(n_through > ({scaled_position} + {level.denominator - 1}) div {level.denominator}, value, NULL))"
    fraction = f"(max({scaled_position} % {level.denominator}) / {level.denominator})"
    return f"({lower} + ({upper} - {lower}) * {fraction})"


def compute_quantiles(
    df: DataFrame,
    variables: Sequence[str] | Mapping[str, str],
    levels: Sequence[Fraction],
) -> dict[str, list[float]]:
    """Compute the quantiles of each variable, ignoring nulls. Variables with no non-null values are omitted."""
    cumulative_df = compute_cumulative_counts(
        unpivot_numeric(df, variables), ["variable"]
    )
    quantiles_df = aggregate(
        cumulative_df,
        ["variable"],
        quantiles=f"array({', '.join(map(quantile, levels))})",
    )
    return {row["variable"]: row["quantiles"] for row in collect_small(quantiles_df)}


def compute_medians(
    df: DataFrame, variables: Sequence[str] | Mapping[str, str]
) -> dict[str, float | None]:
    """Compute each variable's median, or None if it has no values. Even counts average the two middle values."""
    quantiles = compute_quantiles(df, variables, [MEDIAN])
    return {
        name: quantiles[name][0] if name in quantiles else None for name in variables
    }


def assign_quantile_buckets(
    df: DataFrame, variables: Sequence[str], num_buckets: int, keep: Sequence[str]
) -> DataFrame:
    """Return one row per non-null value with its ``variable``, 1-based ``bucket``, bucket edges and ``keep`` columns.

    Buckets are right-closed intervals between distinct quantiles. Constant variables produce no rows.
    """
    quantiles = compute_quantiles(df, variables, get_quantile_levels(num_buckets))
    edges = [sorted(set(quantiles.get(name, [0.0]))) for name in variables]
    values_expr = ", ".join(f"double({name})" for name in variables)
    exploded_df = df.selectExpr(
        *keep, f"posexplode(array({values_expr})) AS (_place, _number)"
    )
    bucketed_df = with_sql_columns(
        exploded_df,
        bucket=f"{bin_index_by_variable('_number', '_place', [variable_edges[1:-1] for variable_edges in edges])} + 1",
    )
    edges_expr = f"array({', '.join(map(array_of, edges))})[_place]"
    return bucketed_df.filter(
        f"_number IS NOT NULL AND size({edges_expr}) > 1"
    ).selectExpr(
        f"{array_of(variables)}[_place] AS variable",
        "bucket",
        f"{edges_expr}[bucket - 1] AS lower_edge",
        f"{edges_expr}[bucket] AS upper_edge",
        *keep,
    )
