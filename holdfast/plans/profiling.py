"""Column profiling for the export: missing values, cardinality, distributions and class balance."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions import cells
from holdfast.functions.sql import literal, stack_rows
from holdfast.operators import cleaning, enrichment
from holdfast.operators.frames import (
    aggregate,
    broadcast_if_small,
    with_sql_columns,
    create_local_df,
)
from holdfast.operators.quantiles import (
    MEDIAN,
    compute_medians,
    compute_cumulative_counts,
    unpivot_numeric,
    quantile,
)
from holdfast.plans.portfolio import Portfolio
from holdfast.schema import (
    CATEGORY_COLUMNS,
    CATEGORY_INPUTS,
    EXPECTED_FORMATS,
    EXPORT_COLUMNS,
    ID,
    COLUMN_KINDS,
    LABEL,
    MONTH,
    NUMERIC_COLUMNS,
    NUMERIC_INPUTS,
    VALID_RANGES,
    COLUMN_ROLES,
    SENSITIVITY,
    VALUE,
)
from holdfast.session import materialise
from holdfast.sources.folders import resolve_output_folder

MIN_MISSING_TO_COMPARE = 30
RARE_CATEGORY_ACCOUNTS = 50

# Maps each frequently null column to the column whose value of 0 would explain the null.
PLAUSIBLE_CAUSES = {
    "delai_reponse_support_h": "tickets_support_90j",
    "csat": "tickets_support_90j",
    "taux_adoption_pct": "utilisateurs_actifs",
    "heures_usage_30j": "connexions_30j",
}


def column_inventory(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Report missing values, cardinality and completeness status for each column of the raw export.

    An absent column counts as entirely missing. Also writes a schema view that adds each column's role,
    expected format and sensitivity.
    """
    raw_df = cleaning.add_missing_columns(
        Portfolio(spark, data_dir).export, EXPORT_COLUMNS
    )
    unpivoted_df = raw_df.selectExpr(
        stack_rows({name: name for name in EXPORT_COLUMNS}, "column_name", "cell")
    )
    counts_df = with_sql_columns(
        aggregate(unpivoted_df, unpivoted_df.columns, n="count(*)"),
        filled=cells.present("cell"),
    )
    stats_df = aggregate(
        counts_df,
        ["column_name"],
        missing="sum(IF(filled, 0, n))",
        missing_pct="100D * sum(IF(filled, 0, n)) / sum(n)",
        distinct_values="count_if(filled)",
        example="min(IF(filled, cell, NULL))",
    )
    schema_view_df = with_sql_columns(
        _build_column_metadata(spark)
        .join(stats_df, "column_name", "left")
        .fillna(0, ["missing", "distinct_values"]),
        verdict="CASE WHEN missing_pct > 50 THEN 'critical' WHEN missing_pct > 10 THEN 'watch'"
        " WHEN missing_pct > 0 THEN 'imputable' ELSE 'complete' END",
        complete_enough="missing_pct <= 30",
    )
    report_df = resolve_output_folder(spark, output, "column_inventory").write_report(
        "schema_view", schema_view_df
    )
    return report_df.select(*stats_df.columns, "verdict", "complete_enough")


def field_dictionary(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build the scoring service's data dictionary: ranges, categories, missing rates and imputation values.

    Also writes the dictionary with each field's role, allowed range and sensitivity.
    """
    portfolio = Portfolio(spark, data_dir)
    source_columns = {
        name: enrichment.get_received_column(name) for name in (*NUMERIC_INPUTS, VALUE)
    }
    numeric_columns = list(dict.fromkeys([*source_columns, *source_columns.values()]))
    accounts_df = materialise(
        portfolio.labelled_inputs().select(*CATEGORY_INPUTS, *numeric_columns)
    )
    median_exprs = {
        name: f"double({literal(median)})"
        for name, median in compute_medians(accounts_df, numeric_columns).items()
    }

    field_exprs = {
        name: (
            f"double({source})",
            median_exprs[source],
            "double(NULL)" if name == VALUE else median_exprs[name],
        )
        for name, source in source_columns.items()
    }
    numeric_df = aggregate(
        accounts_df.selectExpr(
            stack_rows(field_exprs, "field_name", "value", "median", "fill")
        ),
        ["field_name"],
        category="''",
        accounts="count(value)",
        missing_share="count_if(value IS NULL) / count(*)",
        min_value="min(value)",
        median_value="max(median)",
        max_value="max(value)",
        fill_value="max(fill)",
    )
    counts_df = _count_categories(accounts_df, portfolio.export, CATEGORY_INPUTS)
    missing_df = aggregate(
        counts_df,
        ["variable"],
        missing_share="sum(IF(label IS NULL, accounts, 0)) / sum(accounts)",
    )
    labels_df = counts_df.filter("label IS NOT NULL").join(missing_df, "variable")
    categorical_df = labels_df.selectExpr(
        "variable AS field_name", "label AS category", "accounts", "missing_share"
    )

    metadata_df = _build_column_metadata(spark).withColumnRenamed(
        "column_name", "field_name"
    )
    dictionary_df = numeric_df.unionByName(
        categorical_df, allowMissingColumns=True
    ).join(metadata_df, "field_name")
    report_df = resolve_output_folder(spark, output, "field_dictionary").write_report(
        "dictionary", dictionary_df
    )
    return report_df.select(numeric_df.columns)


def export_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the cleaned export in one row: account count, incomplete and skewed columns, and class balance."""
    presence_exprs = (
        f"IF({name} IS NULL, NULL, true) AS {name}"
        for name in EXPORT_COLUMNS
        if name not in NUMERIC_COLUMNS
    )
    accounts_df = materialise(
        Portfolio(spark, data_dir)
        .accounts()
        .selectExpr(*NUMERIC_COLUMNS, *presence_exprs)
    )
    medians = compute_medians(accounts_df, NUMERIC_COLUMNS)
    skew_exprs = [
        f"int(abs(avg({name}) / {literal(median)}) > 2)"
        for name, median in medians.items()
        if median
    ]
    non_null_counts_sql = ", ".join(
        f"struct(count({name}) AS filled, '{name}' AS name)" for name in EXPORT_COLUMNS
    )
    totals_df = aggregate(
        accounts_df,
        [],
        accounts="count(*)",
        columns=f"array({non_null_counts_sql})",
        skewed_columns=" + ".join(["0", *skew_exprs]),
        churners=f"count_if({LABEL} = 1)",
        stayers=f"count_if({LABEL} = 0)",
    )
    return with_sql_columns(
        totals_df,
        incomplete="filter(columns, entry -> entry.filled < accounts)",
        trivial_accuracy="try_divide(greatest(churners, stayers), churners + stayers)",
    ).selectExpr(
        "accounts",
        "size(incomplete) AS incomplete_columns",
        "array_min(incomplete).name AS most_missing_column",
        "skewed_columns",
        "churners",
        "stayers",
        "try_divide(churners, churners + stayers) AS churn_rate",
        "stayers / greatest(churners, 1) AS stayers_per_churner",
        "trivial_accuracy",
        "CASE WHEN trivial_accuracy > 0.90 THEN 'severe' WHEN trivial_accuracy > 0.65 THEN 'moderate'"
        " WHEN trivial_accuracy IS NOT NULL THEN 'balanced' END AS imbalance",
    )


def numeric_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, Tukey fences and outlier statistics for each numeric column.

    The fences are informational only: very large accounts are real customers, so no outliers are removed.
    """
    counts_df = compute_cumulative_counts(
        unpivot_numeric(Portfolio(spark, data_dir).accounts(), NUMERIC_COLUMNS),
        ["variable"],
    )
    summary_df = aggregate(
        counts_df,
        ["variable"],
        min_value="min(value)",
        q1=quantile(Fraction(1, 4)),
        median_value=quantile(MEDIAN),
        q3=quantile(Fraction(3, 4)),
        max_value="max(value)",
        mean_value="sum(n * value) / sum(n)",
    )
    fences_df = with_sql_columns(
        summary_df,
        lower_fence="q1 - 1.5D * (q3 - q1)",
        upper_fence="q3 + 1.5D * (q3 - q1)",
    )
    stats_df = aggregate(
        counts_df.select("variable", "value", "n").join(
            broadcast_if_small(fences_df), "variable"
        ),
        fences_df.columns,
        n="sum(n)",
        m2="sum(n * pow(value - mean_value, 2)) / sum(n)",
        m3="sum(n * pow(value - mean_value, 3)) / sum(n)",
        below="sum(IF(value < lower_fence, n, 0))",
        above="sum(IF(value > upper_fence, n, 0))",
        above_total_share="try_divide(sum(IF(value > upper_fence, n * value, 0)), sum(n * value))",
    )
    adjusted_skewness = "try_divide(m3, pow(m2, 1.5)) * sqrt(n * (n - 1D)) / (n - 2)"
    return stats_df.selectExpr(
        "variable",
        "n",
        *summary_df.columns[1:],
        "try_divide(mean_value, median_value) AS mean_to_median",
        f"CASE WHEN n < 3 THEN NULL WHEN min_value = max_value THEN 0D ELSE {adjusted_skewness} END AS skewness",
        "lower_fence",
        "upper_fence",
        "below",
        "above",
        "above_total_share",
    )


def missingness_mechanism(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for informative missingness by comparing churn rates for null and non-null values in each column."""
    null_count_exprs = {
        name: (f"count_if({name} IS NULL)", f"count_if({name} IS NULL AND {LABEL} = 1)")
        for name in EXPORT_COLUMNS
    }
    totals_df = (
        Portfolio(spark, data_dir)
        .labelled()
        .selectExpr(
            "count(*) AS accounts",
            f"sum({LABEL}) AS churners",
            stack_rows(null_count_exprs, "column_name", "missing", "missing_churners"),
        )
    )
    rates_df = totals_df.filter(f"missing >= {MIN_MISSING_TO_COMPARE}").selectExpr(
        "column_name",
        "missing",
        "try_divide(churners - missing_churners, accounts - missing) AS rate_present",
        "missing_churners / missing AS rate_absent",
        "churners / accounts AS rate_overall",
    )
    return with_sql_columns(rates_df, gap_points="100 * (rate_absent - rate_present)")


def structural_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether nulls coincide with a plausible cause, such as no support response time without a ticket."""
    cause_exprs = {
        name: (
            literal(cause),
            f"count_if({name} IS NULL)",
            f"try_divide(count_if({name} IS NULL AND {cause} = 0), count_if({name} IS NULL))",
            f"try_divide(count_if({cause} = 0), count(*))",
        )
        for name, cause in PLAUSIBLE_CAUSES.items()
    }
    accounts_df = Portfolio(spark, data_dir).accounts()
    shares_df = accounts_df.selectExpr(
        stack_rows(
            cause_exprs, "column_name", "cause", "missing", "cause_share", "base_share"
        )
    )
    return with_sql_columns(
        shares_df.filter("missing > 0"), structural="cause_share > 1.5D * base_share"
    )


def category_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure imbalance and count rare categories in each categorical column."""
    portfolio = Portfolio(spark, data_dir)
    return aggregate(
        _count_categories(
            portfolio.accounts(), portfolio.export, CATEGORY_COLUMNS
        ).filter("label IS NOT NULL"),
        ["variable"],
        categories="count(*)",
        most_frequent="min(struct(-accounts, label)).label",
        most_frequent_count="max(accounts)",
        rarest="min(struct(accounts, label)).label",
        rarest_count="min(accounts)",
        ratio="max(accounts) / min(accounts)",
        rare_categories=f"count_if(accounts < {RARE_CATEGORY_ACCOUNTS})",
    )


def plan_determined_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag columns that are functionally dependent on the plan (one value per plan) and therefore redundant."""
    portfolio = Portfolio(spark, data_dir)
    silver_df = enrichment.with_plan_columns(
        portfolio.accounts(), portfolio.plan_attributes
    ).filter("plan IS NOT NULL")
    string_exprs = {
        name: f"string({name})"
        for name in silver_df.columns
        if name not in (ID, "plan")
    }
    values_df = silver_df.selectExpr(
        "plan", stack_rows(string_exprs, "column_name", "value")
    ).distinct()
    plan_counts_df = aggregate(
        values_df, ["column_name", "plan"], values="count(value)"
    ).drop("plan")
    zero_counts_df = create_local_df(
        spark, [(name, 0) for name in string_exprs], "column_name string, values bigint"
    )
    return aggregate(
        plan_counts_df.union(zero_counts_df),
        ["column_name"],
        max_values_per_plan="max(values)",
        determined="max(values) = 1",
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each incoming batch's numeric columns in a single scan, shuffling only sketches.

    Counts, minima and maxima are exact; distinct counts are within about 1%, and quantile ranks within 0.1%.
    """
    parsed_df = cleaning.parse_cells(Portfolio(spark, data_dir).batches)
    numeric_exprs = {
        name: f"double({name})"
        for name in cleaning.get_delivered_columns(parsed_df, NUMERIC_COLUMNS)
    }
    profile_df = aggregate(
        parsed_df.selectExpr(MONTH, stack_rows(numeric_exprs, "variable", "value")),
        [MONTH, "variable"],
        n="count(value)",
        nulls="count_if(value IS NULL)",
        min_value="min(value)",
        max_value="max(value)",
        distinct_values="hll_sketch_estimate(hll_sketch_agg(IF(value IS NULL, NULL, xxhash64(value)), 14))",
        quantiles="percentile_approx(value, array(0.25, 0.5, 0.75, 0.95), 1000)",
    )
    percentile_exprs = {
        f"p{percentile}": f"quantiles[{index}]"
        for index, percentile in enumerate((25, 50, 75, 95))
    }
    return with_sql_columns(profile_df, **percentile_exprs).drop("quantiles")


def _count_categories(
    accounts_df: DataFrame, raw_df: DataFrame, columns: tuple[str, ...]
) -> DataFrame:
    """Count accounts per variable and label. Labels are joined after aggregation to avoid an account-level join."""
    unpivoted_df = accounts_df.selectExpr(
        stack_rows({name: name for name in columns}, "variable", "category")
    )
    labels_df = cleaning.vocabulary(cleaning.spellings(raw_df, columns))
    return aggregate(unpivoted_df, unpivoted_df.columns, accounts="count(*)").join(
        labels_df, unpivoted_df.columns, "left"
    )


def _build_column_metadata(spark: SparkSession) -> DataFrame:
    rows = [
        (
            name,
            COLUMN_ROLES[name],
            EXPECTED_FORMATS[COLUMN_KINDS[name]],
            *VALID_RANGES.get(name, (None, None)),
            SENSITIVITY[name],
        )
        for name in EXPORT_COLUMNS
    ]
    schema = "column_name string, role string, expected_form string, allowed_min int, allowed_max int, sensitivity string"
    return create_local_df(spark, rows, schema)
