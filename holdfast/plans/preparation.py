"""Data preparation jobs that turn the raw export into the silver accounts and the gold training table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions import cells
from holdfast.functions.sql import literal, stack_rows
from holdfast.operators import cleaning, contract, enrichment
from holdfast.operators.frames import (
    aggregate,
    collect_small,
    with_sql_columns,
    create_local_df,
)
from holdfast.operators.quantiles import compute_medians
from holdfast.operators.skew import lookup_join
from holdfast.plans.portfolio import IS_LABELLED, Portfolio, filter_labelled
from holdfast.schema import (
    CATALOGUE_KINDS,
    CATEGORY_INPUTS,
    COMMENT,
    DECOY_COLUMNS,
    EXPORT_COLUMNS,
    HEALTH,
    ID,
    INPUTS,
    COLUMN_KINDS,
    LABEL,
    NOT_PROVIDED,
    NUMERIC_COLUMNS,
    NUMERIC_INPUTS,
    SUBSCRIPTION_DATE,
    VALUE,
)
from holdfast.session import map_concurrently, materialise, run_concurrently
from holdfast.sources.folders import resolve_output_folder
from holdfast.sources.stored_tables import write_table

# Columns excluded from the model features, with the reason for each.
EXCLUSIONS = {
    ID: "identifier: kept as the key, but a model could only memorise it",
    HEALTH: "leak: known only after the outcome",
    COMMENT: "free text that may hold personal data",
    VALUE: "weighs the decision, and must not also explain the risk",
    SUBSCRIPTION_DATE: "the tenure already carries it",
    "groupe_experimentation": "artefact of an internal process",
    "pays": "no more informative than the decoys",
    "taux_activation": "the adoption rate, rescaled",
    **dict.fromkeys(
        ("fonctionnalites_total", *CATALOGUE_KINDS),
        "one value per plan, which the plan carries",
    ),
    **dict.fromkeys(DECOY_COLUMNS, "decoy: it only measures noise during selection"),
    **dict.fromkeys(
        enrichment.USAGE_RATIOS.keys() - {"taux_activation"},
        "constructed, without a measurable gain",
    ),
}

_IMPUTATION_REPORT_SCHEMA = (
    "column_name string, applicable boolean, missing_before bigint, rebuilt bigint, missing_after bigint, "
    "max_gap double, rule_error double, median_fill_error double"
)


def silver_accounts(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Return one typed row per account in the export, with category labels and plan attributes.

    No values are imputed or corrected. ``strict`` fails on unparseable values and on ids with conflicting records.
    """
    portfolio = Portfolio(spark, data_dir)
    if strict:
        cleaning.validate_strict_cleaning(portfolio.export)
    accounts_df, plans_df = run_concurrently(
        lambda: cleaning.with_category_labels(portfolio.accounts(), portfolio.export),
        lambda: portfolio.plan_attributes,
    )
    return enrichment.with_plan_columns(accounts_df, plans_df)


def select_gold_columns(features_df: DataFrame) -> DataFrame:
    """Select the id, the 18 features and the label from imputed accounts."""
    return features_df.selectExpr(
        ID,
        *CATEGORY_INPUTS,
        *(f"double({name}) AS {name}" for name in NUMERIC_INPUTS),
        LABEL,
    )


def training_set_build(
    spark: SparkSession,
    data_dir: str,
    *,
    export: str | None = None,
    catalogue: str | None = None,
    strict: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Build the gold table: one row per labelled account with its 18 features.

    ``export`` and ``catalogue`` may point to CSV files. The data contract is validated before imputation.
    Its report is always written, and with ``strict`` a failed blocking check aborts the job. The job also
    writes the gold table, the dropped rows, and a journal of row counts, column counts and excluded columns.
    """
    portfolio = Portfolio(
        spark, data_dir, account_export=export, plan_catalogue=catalogue
    )
    folder = resolve_output_folder(spark, output, "training_set_build")
    raw_df = cleaning.add_missing_columns(portfolio.export, EXPORT_COLUMNS)
    records_df = contract.read_records(raw_df, EXPORT_COLUMNS)
    findings_df = folder.write_report(
        "contract_findings",
        contract.findings(portfolio.export, records_df, EXPORT_COLUMNS),
    )
    folder.write_report("contract", contract.verdicts(findings_df))
    if strict:
        contract.enforce(findings_df)

    features_df = enrichment.impute_by_rules(
        filter_labelled(cleaning.select_accounts(records_df)), portfolio.prices
    )
    excluded_columns = dict(sorted(EXCLUSIONS.items()))
    gold_df, _, _ = run_concurrently(
        lambda: write_table(
            folder / "gold",
            cleaning.with_category_labels(select_gold_columns(features_df), raw_df),
        ),
        lambda: write_table(
            folder / "left_out", _find_dropped_rows(raw_df, records_df)
        ),
        lambda: folder.write_report(
            "journal",
            _build_preparation_journal(portfolio, records_df),
            excluded_columns=excluded_columns,
        ),
    )
    return gold_df


def preparation_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row, column and dropped-row counts of the bronze, silver and gold layers."""
    portfolio = Portfolio(spark, data_dir)
    return _build_preparation_journal(
        portfolio, cleaning.deduplicate_by_id(portfolio.export)
    )


def rows_left_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw export rows that yield no labelled account, with the rejection reason and without the comment."""
    export_df = Portfolio(spark, data_dir).export
    return _find_dropped_rows(export_df, cleaning.deduplicate_by_id(export_df))


def readable_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts with nulls imputed, for reporting tools only. Never use this for training.

    Numeric columns are imputed with the median and other columns with the mode. ``imputed`` lists
    the columns filled in each row.
    """
    portfolio = Portfolio(spark, data_dir)
    accounts_df = materialise(
        cleaning.with_category_labels(portfolio.accounts(), portfolio.export)
    )
    non_numeric_columns = [
        name for name in EXPORT_COLUMNS if name not in (ID, *NUMERIC_COLUMNS)
    ]
    values_df = accounts_df.selectExpr(
        stack_rows(
            {name: f"string({name})" for name in non_numeric_columns},
            "variable",
            "value",
        )
    ).dropna()
    counts_df = aggregate(values_df, ["variable", "value"], n="count(*)")
    modes = collect_small(
        aggregate(counts_df, ["variable"], mode="min(struct(-n, value)).value")
    )

    fill_values = {
        name: None if COLUMN_KINDS[name] == "date" else NOT_PROVIDED
        for name in non_numeric_columns
    }
    fill_values |= {row["variable"]: row["mode"] for row in modes} | compute_medians(
        accounts_df, NUMERIC_COLUMNS
    )
    sql_types = {"integer": "double", "decimal": "double", "date": "date"}
    fill_exprs = {
        name: f"coalesce({name}, {sql_types.get(COLUMN_KINDS[name], 'string')}({literal(value)}))"
        for name, value in fill_values.items()
    }
    null_columns_sql = ", ".join(
        f"IF({name} IS NULL, '{name}', NULL)" for name in sorted(fill_values)
    )
    return with_sql_columns(
        accounts_df, **fill_exprs, imputed=f"concat_ws(',', {null_columns_sql})"
    ).select(*EXPORT_COLUMNS, "imputed")


def usage_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's usage ratios and flag accounts that are paid for but unused."""
    return enrichment.with_usage_ratios(Portfolio(spark, data_dir).accounts()).select(
        ID, *enrichment.USAGE_RATIOS
    )


def reconstruction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many nulls each imputation rule fills, and its error versus median imputation on observed values."""
    portfolio = Portfolio(spark, data_dir)
    return evaluate_imputation_rules(
        enrichment.with_plan_columns(portfolio.accounts(), portfolio.prices)
    ).drop("applicable")


def evaluate_imputation_rules(priced_df: DataFrame) -> DataFrame:
    """Return one row per imputation rule. A rule missing a required column is not ``applicable`` and has null metrics."""
    applicable_rules = [
        rule for rule in enrichment.IMPUTATION_RULES if rule.applies_to(priced_df)
    ]
    pair_exprs = (
        f"struct({rule.column} AS observed, {rule.value} AS ruled) AS {rule.column}"
        for rule in applicable_rules
    )
    pairs_df = materialise(priced_df.selectExpr(*pair_exprs))

    def evaluate_rule(rule: enrichment.ImputationRule) -> dict:
        rule_metrics = (
            _compute_rule_metrics(pairs_df.select(f"{rule.column}.*"))
            if rule in applicable_rules
            else {}
        )
        return {
            "column_name": rule.column,
            "applicable": rule in applicable_rules,
            **rule_metrics,
        }

    return create_local_df(
        priced_df.sparkSession,
        map_concurrently(evaluate_rule, enrichment.IMPUTATION_RULES),
        _IMPUTATION_REPORT_SCHEMA,
    )


def _compute_rule_metrics(pairs_df: DataFrame) -> dict:
    """Compute null counts and rule and median imputation errors from ``observed`` and rule-derived (``ruled``) values."""

    def relative_error(imputed_expr: str) -> str:
        return f"IF(observed > 0, abs({imputed_expr} - observed) / observed, NULL)"

    counts_df = aggregate(
        pairs_df,
        [],
        missing_before="count_if(observed IS NULL)",
        rebuilt="count_if(observed IS NULL AND ruled IS NOT NULL)",
        missing_after="count_if(observed IS NULL AND ruled IS NULL)",
        max_gap="max(abs(ruled - observed))",
    )
    medians = compute_medians(
        pairs_df, {"observed": "observed", "rule_error": relative_error("ruled")}
    )
    median_error_expr = relative_error(literal(medians.pop("observed")))
    return (
        counts_df.first().asDict()
        | medians
        | compute_medians(pairs_df, {"median_fill_error": median_error_expr})
    )


def _build_preparation_journal(
    portfolio: Portfolio, records_df: DataFrame
) -> DataFrame:
    raw_count = "coalesce(sum(_rows), 0)"
    account_count = f"count_if({cleaning.IS_CONSISTENT_ACCOUNT})"
    labelled_count = f"count_if({cleaning.IS_CONSISTENT_ACCOUNT} AND {IS_LABELLED})"
    num_raw_columns = len(portfolio.export.columns)
    num_plan_columns = len(portfolio.table("plan_catalogue").columns) - 1
    layer_exprs = {
        "bronze": (raw_count, str(num_raw_columns), "0L"),
        "silver": (
            account_count,
            str(num_raw_columns + num_plan_columns),
            f"{raw_count} - {account_count}",
        ),
        "gold": (
            labelled_count,
            str(len((ID, *INPUTS, LABEL))),
            f"{account_count} - {labelled_count}",
        ),
    }
    return records_df.selectExpr(
        stack_rows(layer_exprs, "level", "row_count", "column_count", "rows_dropped")
    )


def _find_dropped_rows(raw_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return the dropped rows with their reason. Null ids bypass the join, as many of them would skew the join key."""
    columns = [
        name for name in cleaning.get_delivered_columns(raw_df) if name != COMMENT
    ]
    rejected_ids_df = records_df.filter(
        f"{ID} IS NOT NULL AND ({cleaning.IS_CONFLICT} OR ({IS_LABELLED}) IS NOT TRUE)"
    ).selectExpr(
        f"{ID} AS _id",
        f"IF({cleaning.IS_CONFLICT}, 'id with differing records', 'churn is not 0 or 1') AS reason",
    )
    keyed_df = raw_df.withColumn("_id", F.expr(cells.text(ID)))
    null_id_df = keyed_df.filter("_id IS NULL").selectExpr(
        "'no id' AS reason", *columns
    )
    return null_id_df.union(
        lookup_join(keyed_df, rejected_ids_df, ["_id"]).select("reason", *columns)
    )
