"""Drift detection for model inputs, relative to the training population.

Accounts are first aggregated to counts per variable and bin. Bin shares, PSI and missing-value alerts are
all derived from those counts and from a reference profile, which contains no account-level data.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast import policy
from holdfast.functions.sql import (
    array_of,
    literal,
    is_in,
    bin_index_by_variable,
    stack_rows,
)
from holdfast.operators.cleaning import get_delivery_keys
from holdfast.operators.enrichment import get_received_column
from holdfast.operators.frames import (
    aggregate,
    collect_small,
    materialize_df,
    with_sql_columns,
    distinct_values,
    create_local_df,
)
from holdfast.operators.ordering import with_running_totals
from holdfast.operators.quantiles import (
    compute_quantiles,
    get_quantile_levels,
    unpivot_numeric,
)
from holdfast.operators.scoring import RiskModel
from holdfast.schema import (
    CATEGORY_INPUTS,
    INPUTS,
    MONTH,
    NULL_CATEGORY,
    NUMERIC_INPUTS,
)
from holdfast.sources.folders import Folder, read_json_document

SCORE = "score"
MIN_BIN_SHARE = 1e-6
SKETCH_POINTS = 400
_BIN_EDGES_SCHEMA = "variable string, bin string, lower_edge double, upper_edge double"
_BINS_SCHEMA = f"{_BIN_EDGES_SCHEMA}, share double, missing_share double"


@dataclass(frozen=True)
class ReferenceProfile:
    """Binned distribution of the training population. Numeric variables use left-closed decile bins.

    ``variables`` lists the variables with at least one bin. ``bins`` has one row per variable and bin, at any cardinality.
    """

    model_version: str | None
    accounts: int
    key_variables: list[str]
    variables: list[str]
    edges: dict[str, list[float]]
    missing_shares: dict[str, float]
    bins: DataFrame

    @classmethod
    def learn(
        cls, inputs_df: DataFrame, model: RiskModel | None = None
    ) -> "ReferenceProfile":
        """Build a profile from materialized, imputed inputs. If a model is given, also profile its risk ``score``."""
        df = model.with_risk(inputs_df, SCORE) if model else inputs_df
        numeric_columns = [*NUMERIC_INPUTS, SCORE] if model else NUMERIC_INPUTS
        deciles = {
            name: sorted(set(values))
            for name, values in compute_quantiles(
                df, numeric_columns, get_quantile_levels(10)
            ).items()
        }
        edges = {
            name: deciles[name][1:-1]
            for name in numeric_columns
            if len(deciles.get(name, [])) > 1
        }

        counts_df = materialize_df(bin_counts(df, edges))
        sum_exprs = {
            "total": "sum(accounts)",
            "binned": "sum(IF(bin IS NULL, 0, accounts))",
        }
        totals_df = materialize_df(
            aggregate(
                counts_df,
                ["variable"],
                **sum_exprs,
                missing_share="sum(missing) / sum(accounts)",
            )
        )
        totals = sorted(collect_small(totals_df), key=lambda row: row["variable"])
        edge_rows = [
            (name, str(index), *bounds)
            for name, cut_points in edges.items()
            for index, bounds in enumerate(pairwise([None, *cut_points, None]))
        ]
        edges_df = create_local_df(inputs_df.sparkSession, edge_rows, _BIN_EDGES_SCHEMA)
        bins_df = aggregate(
            counts_df.filter("bin IS NOT NULL")
            .unionByName(edges_df, allowMissingColumns=True)
            .join(totals_df, "variable"),
            ["variable", "bin"],
            lower_edge="max(lower_edge)",
            upper_edge="max(upper_edge)",
            share="nvl(sum(accounts), 0) / max(binned)",
            missing_share="max(missing_share)",
        )
        return cls(
            model_version=model.version_modele if model else None,
            accounts=max((row["total"] for row in totals), default=0),
            key_variables=list(policy.KEY_VARIABLES),
            variables=[row["variable"] for row in totals if row["binned"]],
            edges=edges,
            missing_shares={row["variable"]: row["missing_share"] for row in totals},
            bins=materialize_df(bins_df.orderBy("variable", "bin")),
        )

    @classmethod
    def empty(cls, spark: SparkSession) -> "ReferenceProfile":
        """Return an empty profile, against which no drift is ever reported."""
        return cls(
            None,
            0,
            list(policy.KEY_VARIABLES),
            [],
            {},
            {},
            create_local_df(spark, [], _BINS_SCHEMA),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ReferenceProfile":
        """Read a profile written by ``save``."""
        document, (folder, _) = read_json_document(spark, path), Folder.of_file(
            spark, path
        )
        return cls(
            **document | {"bins": folder.read_rows(document["bins"], _BINS_SCHEMA)}
        )

    def save(self, folder: Folder, name: str = "reference_profile.json") -> str:
        """Write the profile as JSON and return its path."""
        bins, _ = folder.write_rows(name.removesuffix(".json"), self.bins)
        folder.write_json(name, vars(self) | {"bins": bins})
        return folder.locate(name)


def bin_counts(inputs_df: DataFrame, edges: Mapping[str, Sequence[float]]) -> DataFrame:
    """Count ``accounts``, and values ``missing`` before imputation, per delivery, variable and bin.

    Null numeric values and numeric variables without edges go to a null bin. ``score`` is included as a
    variable if present. Rows are grouped by variable index, which is mapped to a name after aggregation.
    """
    keys = get_delivery_keys(inputs_df)
    numeric_columns = [
        name for name in (*NUMERIC_INPUTS, SCORE) if name in inputs_df.columns
    ]
    variables = [*CATEGORY_INPUTS, *numeric_columns]
    padding = ["NULL"] * len(CATEGORY_INPUTS)
    numeric_exprs = [
        *padding,
        *(f"double({name if name in edges else 'NULL'})" for name in numeric_columns),
    ]
    arrays_df = inputs_df.selectExpr(
        *keys,
        f"array({', '.join(f'nvl({name}, {literal(NULL_CATEGORY)})' for name in CATEGORY_INPUTS)}) AS categories",
        f"array({', '.join(numeric_exprs)}) AS numbers",
        f"array({', '.join(f'isnull({get_received_column(name)})' for name in variables)}) AS gaps",
    )
    exploded_df = arrays_df.selectExpr("*", "posexplode_outer(gaps) AS (place, absent)")
    values_df = with_sql_columns(
        exploded_df, category="get(categories, place)", value="get(numbers, place)"
    )
    bin_expr = bin_index_by_variable(
        "value", "place", [edges.get(name, []) for name in variables], or_equal=True
    )
    counts_df = aggregate(
        with_sql_columns(values_df, number=bin_expr),
        [*keys, "place", "category", "number"],
        accounts="count(*)",
        missing="count_if(absent)",
    )
    labeled_df = with_sql_columns(
        counts_df,
        variable=f"{array_of(variables)}[place]",
        bin="nvl(category, string(number))",
    )
    return labeled_df.select(*keys, "variable", "bin", "accounts", "missing")


def compute_bin_shares(counts_df: DataFrame, profile: ReferenceProfile) -> DataFrame:
    """Compute ``share`` and ``reference_share`` for each bin in the materialized ``bin_counts`` or the profile."""
    keys = [*get_delivery_keys(counts_df), "variable"]
    totals_df = aggregate(
        counts_df.filter(is_in("variable", profile.variables)),
        keys,
        total="sum(IF(bin IS NULL, 0, accounts))",
    )
    expected_df = totals_df.join(profile.bins, "variable").selectExpr(
        *keys, "bin", "total", "0L AS accounts", "share AS reference_share"
    )
    observed_df = (
        counts_df.filter("bin IS NOT NULL")
        .join(totals_df, keys)
        .selectExpr(*keys, "bin", "total", "accounts", "0D")
    )
    return aggregate(
        expected_df.union(observed_df),
        [*keys, "bin"],
        accounts="sum(accounts)",
        share="try_divide(sum(accounts), max(total))",
        reference_share="sum(reference_share)",
    )


def compute_psi(shares_df: DataFrame) -> DataFrame:
    """Compute the population stability index ``psi`` per delivery and variable from ``compute_bin_shares`` output."""
    current, reference = (
        f"greatest({column}, {literal(MIN_BIN_SHARE)})"
        for column in ("share", "reference_share")
    )
    psi_term = f"IF(share IS NULL, NULL, ({current} - {reference}) * ln({current} / {reference}))"
    return aggregate(
        shares_df, [*get_delivery_keys(shares_df), "variable"], psi=f"sum({psi_term})"
    )


def compute_null_shares(accounts_df: DataFrame) -> dict[str, float | None]:
    """Return the share of nulls in each model input, for accounts as received (before imputation)."""
    share_exprs = {
        name: f"try_divide(count_if({name} IS NULL), count(*))" for name in INPUTS
    }
    return aggregate(accounts_df, [], **share_exprs).first().asDict()


def with_missing_alert(
    df: DataFrame, reference_shares: Mapping[str, float | None]
) -> DataFrame:
    """Add an ``alert`` flag for variables whose ``batch_share`` of nulls exceeds twice the training share."""
    map_entries = ", ".join(
        f"'{name}', double({literal(reference_shares.get(name))})" for name in INPUTS
    )
    with_reference_df = with_sql_columns(
        df, reference_share=f"map({map_entries})[variable]"
    )
    with_limit_df = with_sql_columns(
        with_reference_df,
        limit_share=f"{literal(policy.MISSING_ALERT_FACTOR)} * reference_share",
    )
    return with_sql_columns(
        with_limit_df, alert="coalesce(batch_share > limit_share, false)"
    )


def evidence(counts_df: DataFrame, profile: ReferenceProfile) -> DataFrame:
    """Compute account count, PSI and missing-value ``alert`` per delivery and variable from materialized ``bin_counts``."""
    keys = [*get_delivery_keys(counts_df), "variable"]
    totals_df = aggregate(
        counts_df,
        keys,
        accounts="sum(accounts)",
        batch_share="sum(missing) / sum(accounts)",
    )
    metrics_df = totals_df.join(
        compute_psi(compute_bin_shares(counts_df, profile)), keys, "left"
    )
    return with_missing_alert(metrics_df, profile.missing_shares)


def compute_ks_statistics(reference_df: DataFrame, batches_df: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov ``ks`` and its asymptotic p-value ``ks_p`` per batch and numeric input.

    Batches and the reference are pivoted into count columns, so the distinct values are sorted only once.
    """
    months = {
        f"batch{index}": month
        for index, month in enumerate(distinct_values(batches_df, MONTH))
    }
    if not months:
        return create_local_df(
            batches_df.sparkSession,
            [],
            f"{MONTH} date, variable string, ks double, ks_p double",
        )
    combined_df = unpivot_numeric(batches_df, NUMERIC_INPUTS, [MONTH]).unionByName(
        unpivot_numeric(reference_df, NUMERIC_INPUTS), allowMissingColumns=True
    )
    count_exprs = {
        column: f"count_if({MONTH} = DATE '{month}')"
        for column, month in months.items()
    }
    count_exprs["known"] = f"count_if({MONTH} IS NULL)"
    cumulative_df = with_running_totals(
        aggregate(combined_df, ["variable", "value"], **count_exprs),
        ["value"],
        list(count_exprs),
        ["variable"],
    )
    ks_exprs = (
        f"struct(DATE '{month}' AS {MONTH},"
        f" max(abs(try_divide({column}_through, {column}_total) - try_divide(known_through, known_total))) AS ks,"
        f" max(try_divide(double({column}_total) * known_total, {column}_total + known_total)) AS size)"
        for column, month in months.items()
    )
    ks_df = aggregate(
        cumulative_df, ["variable"], gaps=f"array({', '.join(ks_exprs)})"
    ).selectExpr("variable", "inline(gaps)")
    # For ks * sqrt(size) < 0.2, the p-value is within 1e-12 of 1 and the series would converge slowly.
    p_value_expr = "aggregate(sequence(1, 30), 0D, (tail, k) -> tail - 2 * pow(-1, k) * exp(-2 * k * k * ks * ks * size))"
    return ks_df.selectExpr(
        MONTH,
        "variable",
        "ks",
        f"round(IF(ks * sqrt(size) < 0.2, 1D, {p_value_expr}), 4) AS ks_p",
    )


def build_quantile_sketch(inputs_df: DataFrame) -> DataFrame:
    """Compute the non-null count ``n`` and evenly spaced approximate quantiles per delivery and numeric input."""
    keys = get_delivery_keys(inputs_df)
    levels_expr = f"array({', '.join(literal((point + 0.5) / SKETCH_POINTS) for point in range(SKETCH_POINTS))})"
    values_df = inputs_df.selectExpr(
        *keys,
        stack_rows(
            {name: f"double({name})" for name in NUMERIC_INPUTS}, "variable", "value"
        ),
    )
    return aggregate(
        values_df,
        [*keys, "variable"],
        n="count(value)",
        points=f"percentile_approx(value, {levels_expr}, 2000)",
    )


def estimate_ks_statistics(reference_df: DataFrame, batches_df: DataFrame) -> DataFrame:
    """Estimate the Kolmogorov-Smirnov statistic from two ``build_quantile_sketch`` results.

    Each sketch approximates its CDF to within half a step plus its rank error, even with ties,
    so the estimate is within 0.004 of the exact statistic.
    """
    keys = [MONTH, "variable", "reference_n", "batch_n"]
    joined_df = batches_df.selectExpr(MONTH, "variable", "n AS batch_n", "points").join(
        reference_df.selectExpr("variable", "n AS reference_n", "points AS known"),
        "variable",
        "left",
    )
    steps_expr = (
        "concat(transform(points, value -> named_struct('value', value, 'step', 1)),"
        " transform(known, value -> named_struct('value', value, 'step', -1)))"
    )
    steps_df = joined_df.fillna({"reference_n": 0}).selectExpr(
        *keys, f"inline_outer({steps_expr})"
    )
    cdf_diff_df = steps_df.withColumn(
        "lead", F.sum("step").over(Window.partitionBy(*keys).orderBy("value"))
    )
    return aggregate(cdf_diff_df, keys, ks=f"max(abs(lead)) / {SKETCH_POINTS}")
