"""Exploratory analysis of churn drivers, feature correlations and value concentration."""

import math
from collections.abc import Sequence
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast import policy
from holdfast.functions.hashing import draw
from holdfast.functions.sql import literal, is_in, stack_rows
from holdfast.operators import cleaning, enrichment
from holdfast.operators.correlation import CrossProducts, pairwise_correlations, pearson
from holdfast.operators.frames import aggregate, with_sql_columns, create_local_df
from holdfast.operators.ordering import with_running_totals
from holdfast.operators.quantiles import (
    MEDIAN,
    compute_medians,
    compute_cumulative_counts,
    assign_quantile_buckets,
    unpivot_numeric,
    quantile,
)
from holdfast.plans.portfolio import Portfolio
from holdfast.schema import (
    CATEGORY_COLUMNS,
    ID,
    INPUTS,
    LABEL,
    NUMERIC_COLUMNS,
    NUMERIC_INPUTS,
    REVENUE,
    VALUE,
)
from holdfast.session import materialise

TENURE = "anciennete_mois"
QUINTILES = 5
MIN_SEGMENT_ACCOUNTS = 30
NOTABLE_CORRELATION = 0.10
STRONG_CORRELATION = 0.80
DUPLICATE_CORRELATION = 0.999
MAX_VIF = 10
OUTCOME_R2_GAIN = 0.01
OUTCOME_EFFECT = 0.10


def churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rates by category, months of tenure and abandonment, for segments of at least 30 accounts."""
    portfolio = Portfolio(spark, data_dir)
    keys = ["variable", "category"]
    segment_exprs = {name: name for name in CATEGORY_COLUMNS} | {
        TENURE: f"string({TENURE})",
        "abandoned": "CASE WHEN utilisateurs_actifs = 0 THEN 'yes' WHEN utilisateurs_actifs <> 0 THEN 'no' END",
    }
    segments_df = portfolio.labelled().selectExpr(
        LABEL, stack_rows(segment_exprs, *keys)
    )
    counts_df = aggregate(
        segments_df,
        keys,
        accounts="count(*)",
        churners=f"sum({LABEL})",
        churn_rate=f"avg({LABEL})",
    )
    rates_df = materialise(
        counts_df.join(
            cleaning.vocabulary(cleaning.spellings(portfolio.export)), keys, "left"
        )
    )
    is_reportable = f"category IS NOT NULL AND accounts >= {MIN_SEGMENT_ACCOUNTS}"
    variable_stats_df = aggregate(
        rates_df,
        ["variable"],
        overall="sum(churners) / sum(accounts)",
        spread=f"max(churn_rate) FILTER (WHERE {is_reportable}) - min(churn_rate) FILTER (WHERE {is_reportable})",
    )
    return (
        rates_df.filter(is_reportable)
        .join(variable_stats_df, "variable")
        .selectExpr(
            "variable",
            "coalesce(label, category) AS segment",
            "accounts",
            "churners",
            "churn_rate",
            "100 * (churn_rate - overall) AS gap_points",
            "100 * spread AS spread_points",
        )
    )


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric column's correlation with churn and flag suspected target leakage."""
    columns = [name for name in NUMERIC_COLUMNS if name != LABEL]
    values_df = unpivot_numeric(Portfolio(spark, data_dir).labelled(), columns, [LABEL])
    correlations_df = aggregate(
        values_df, ["variable"], n="count(*)", correlation=pearson("value", LABEL)
    ).dropna()
    is_suspected_leak = f"abs(correlation) >= {STRONG_CORRELATION}"
    return with_sql_columns(
        correlations_df,
        direction="IF(correlation > 0, 'raises', 'lowers')",
        notable=f"abs(correlation) >= {NOTABLE_CORRELATION}",
        suspected_leak=is_suspected_leak,
        motive=f"IF({is_suspected_leak}, IF({is_in('variable', INPUTS)}, 'investigate', 'known'), NULL)",
    )


def redundant_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated pairs of numeric columns, including exact and rescaled duplicates."""
    portfolio = Portfolio(spark, data_dir)
    silver_df = enrichment.with_usage_ratios(
        enrichment.with_plan_columns(portfolio.accounts(), portfolio.plan_attributes)
    )
    numeric_columns = [
        name
        for name, dtype in silver_df.dtypes
        if dtype in ("int", "bigint", "double") and name != LABEL
    ]
    pairs_df = pairwise_correlations(silver_df, numeric_columns).filter(
        f"abs(correlation) >= {STRONG_CORRELATION}"
    )
    return pairs_df.selectExpr(
        *pairs_df.columns[:-1],
        f"abs(correlation) > {DUPLICATE_CORRELATION} AS rescaled_copy",
        "identical",
    )


def churn_trend_by_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate per quintile of each numeric feature and check whether the trend is monotonic."""
    accounts_df = materialise(
        Portfolio(spark, data_dir).labelled().select(LABEL, *NUMERIC_INPUTS)
    )
    keys = ["variable", "bucket", "lower_edge", "upper_edge"]
    bucketed_df = assign_quantile_buckets(
        accounts_df, NUMERIC_INPUTS, QUINTILES, keep=[LABEL]
    )
    rates_df = aggregate(
        bucketed_df, keys, accounts="count(*)", churn_rate=f"avg({LABEL})"
    )

    window = Window.partitionBy("variable")
    deltas_df = rates_df.withColumn(
        "step", F.col("churn_rate") - F.lag("churn_rate").over(window.orderBy("bucket"))
    )
    trend = (
        F.when(F.count("*").over(window) < 3, "undetermined")
        .when(F.max("step").over(window) <= 0, "decreasing")
        .when(F.min("step").over(window) >= 0, "increasing")
        .otherwise("non_monotonic")
    )
    return deltas_df.withColumn("trend", trend).drop("step")


def variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variance inflation factor (VIF) of each numeric feature, imputing nulls with the median."""
    features_df = materialise(
        Portfolio(spark, data_dir).labelled_inputs().select(*NUMERIC_INPUTS)
    )
    cross_products = CrossProducts.by_group(
        _impute_medians(features_df, compute_medians(features_df, NUMERIC_INPUTS)),
        NUMERIC_INPUTS,
    )

    def compute_vif_row(name: str) -> tuple:
        if not (cross_products and cross_products[0].varies(name)):
            return name, None, None, None
        coefficients = cross_products[0].regression(
            name, [other for other in NUMERIC_INPUTS if other != name]
        )
        r_squared = min(max(cross_products[0].r_squared(name, coefficients), 0.0), 1.0)
        vif = 1 / (1 - r_squared) if 1 - r_squared > 1e-12 else None
        return name, r_squared, vif, vif is None or vif > MAX_VIF

    return create_local_df(
        spark,
        map(compute_vif_row, NUMERIC_INPUTS),
        "variable string, r_squared double, vif double, unstable boolean",
    )


def value_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of revenue and lifetime value held by the top 1%, 2%, ... 100% of accounts."""
    values_df = unpivot_numeric(Portfolio(spark, data_dir).accounts(), (REVENUE, VALUE))
    value_counts_df = aggregate(
        values_df, ["variable", "value"], n="count(*)", amount="count(*) * value"
    )
    cumulative_df = with_running_totals(
        value_counts_df, [F.desc("value")], ["n", "amount"], ["variable"]
    )
    # Map each distinct value to the range of top percentages whose cutoff account has that value.
    pct_ranges_df = with_sql_columns(
        cumulative_df,
        first_pct="IF(n_through = n, 1, (100 * (n_through - n + 1) + n_total - 1) div n_total)",
        last_pct="least(100, (100 * (n_through + 1) - 1) div n_total)",
    ).filter("first_pct <= last_pct")
    cutoffs_df = with_sql_columns(
        pct_ranges_df.selectExpr(
            "*", "explode(sequence(first_pct, last_pct)) AS top_pct"
        ),
        accounts="n_total * top_pct div 100",
    )
    amounts_df = with_sql_columns(
        cutoffs_df,
        amount="IF(accounts = n_total, amount_total, amount_through - (n_through - accounts) * value)",
    )
    curve_df = amounts_df.selectExpr(
        "variable",
        "int(top_pct)",
        "accounts",
        "amount",
        "try_divide(amount, amount_total) AS share",
    )
    grid_rows = [
        (name, percent) for name in (REVENUE, VALUE) for percent in range(1, 101)
    ]
    grid_df = create_local_df(spark, grid_rows, "variable string, top_pct int")
    return grid_df.join(curve_df, grid_df.columns, "left").fillna(
        0, ["accounts", "amount"]
    )


def value_months_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median lifetime value, in months of revenue, for retained and churned accounts per tenure quintile."""
    labelled_df = Portfolio(spark, data_dir).labelled()
    accounts_df = materialise(
        labelled_df.selectExpr(
            LABEL, TENURE, f"try_divide({VALUE}, {REVENUE}) AS value"
        )
    )
    bucketed_df = assign_quantile_buckets(
        accounts_df, [TENURE], QUINTILES, keep=[LABEL, "value"]
    )
    keys = ["bucket", "lower_edge", "upper_edge"]
    months_df = with_sql_columns(
        bucketed_df, outcome=f"IF(value IS NULL, NULL, {LABEL})"
    )
    medians_df = aggregate(
        compute_cumulative_counts(months_df, [*keys, "outcome"]),
        [*keys, "outcome"],
        n="sum(n)",
        months=quantile(MEDIAN),
    )
    return aggregate(
        medians_df,
        keys,
        stayers="sum(IF(outcome = 0, n, 0))",
        leavers="sum(IF(outcome = 1, n, 0))",
        stayer_months="max(IF(outcome = 0, months, NULL))",
        leaver_months="max(IF(outcome = 1, months, NULL))",
    )


def value_outcome_diagnostic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether lifetime value leaks the churn outcome that it is used to weight.

    Regresses log lifetime value on the features, with and without the churn label, using five-fold cross-validation.
    """
    positive_value_df = (
        Portfolio(spark, data_dir)
        .labelled_inputs()
        .filter(f"{enrichment.get_received_column(REVENUE)} > 0 AND {VALUE} > 0")
    )
    accounts_df = materialise(
        positive_value_df.select(ID, LABEL, VALUE, *NUMERIC_INPUTS)
    )
    outcome_exprs = {
        f"{outcome}_{metric}": f"IF({LABEL} = {label}, {sql}, NULL)"
        for metric, sql in (("months", f"{VALUE} / {REVENUE}"), ("tenure", TENURE))
        for label, outcome in enumerate(("stayer", "leaver"))
    }
    medians = compute_medians(
        accounts_df, {name: name for name in NUMERIC_INPUTS} | outcome_exprs
    )
    regression_df = with_sql_columns(
        _impute_medians(accounts_df, medians),
        log_value=f"ln({VALUE})",
        log_revenue=f"ln({REVENUE})",
    )
    regressors = [LABEL, "log_revenue", *NUMERIC_INPUTS]
    fold_expr = f"pmod({draw(policy.SEED, 'value folds', ID)}, {policy.FOLDS})"
    folds = CrossProducts.by_group(regression_df, [*regressors, "log_value"], fold_expr)

    def compute_cv_r2(predictors: Sequence[str]) -> float | None:
        scores = [
            test_fold.r_squared(
                "log_value",
                CrossProducts.pooled(train_folds).regression("log_value", predictors),
            )
            for test_fold in folds
            if test_fold.varies("log_value")
            and (train_folds := [fold for fold in folds if fold is not test_fold])
        ]
        return fmean(scores) if scores else None

    r2_without = compute_cv_r2(regressors[1:])
    r2_with = compute_cv_r2(regressors)
    effect = (
        math.expm1(CrossProducts.pooled(folds).regression("log_value", regressors)[0])
        if folds
        else None
    )
    encodes_outcome = abs(effect or 0) >= OUTCOME_EFFECT or (
        r2_without is not None and r2_with - r2_without >= OUTCOME_R2_GAIN
    )
    row = (
        sum(fold.rows for fold in folds),
        r2_without,
        r2_with,
        effect,
        encodes_outcome,
        *map(medians.get, outcome_exprs),
    )
    schema = "accounts bigint, r2_without double, r2_with double, effect double, encodes_outcome boolean, "
    return create_local_df(
        spark, [row], schema + ", ".join(f"{name} double" for name in outcome_exprs)
    )


def _impute_medians(
    features_df: DataFrame, medians: dict[str, float | None]
) -> DataFrame:
    return with_sql_columns(
        features_df,
        **{
            name: f"coalesce(double({name}), {literal(medians[name] or 0.0)})"
            for name in NUMERIC_INPUTS
        },
    )
