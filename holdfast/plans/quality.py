"""Data quality audits of raw deliveries: parse failures, duplicates, spellings, dates and the data contract."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions import cells
from holdfast.functions.sql import is_in, stack_rows
from holdfast.operators import cleaning, contract
from holdfast.operators.frames import aggregate, with_sql_columns, union_all
from holdfast.operators.ordering import aggregate_smallest_values
from holdfast.plans.portfolio import Portfolio
from holdfast.schema import (
    BATCH_COLUMNS,
    CATEGORY_COLUMNS,
    EXPORT_COLUMNS,
    ID,
    COLUMN_KINDS,
    MONTH,
    SOURCE,
    SUBSCRIPTION_DATE,
)
from holdfast.session import map_concurrently, materialise
from holdfast.sources.csv_files import BYTE_ORDER_MARK

_CONVERTED_KINDS = ("integer", "decimal", "date")


def conversion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report non-missing values that would become null on type conversion, per delivery and column."""
    return Portfolio(spark, data_dir).per_delivery(cleaning.losses)


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each delivery's rows into exact duplicates, format-only duplicates, missing IDs, conflicts and accounts."""
    id_counts_df = materialise(
        Portfolio(spark, data_dir).per_delivery(cleaning.repeats_by_id)
    )
    is_conflict = f"{ID} IS NOT NULL AND records > 1"
    totals_df = aggregate(
        id_counts_df,
        [SOURCE],
        rows_received="sum(rows)",
        exact_repeats="sum(rows - distinct_rows)",
        format_repeats="sum(distinct_rows - records)",
        without_id=f"sum(IF({ID} IS NULL, records, 0))",
        conflict_ids=f"count_if({is_conflict})",
        conflict_records=f"sum(IF({is_conflict}, records, 0))",
        accounts=f"count_if({ID} IS NOT NULL AND records = 1)",
    )
    examples_df = aggregate_smallest_values(
        id_counts_df.filter(is_conflict), [SOURCE], ID, ","
    )
    return totals_df.join(examples_df, SOURCE, "left").selectExpr(
        *totals_df.columns[:-1], "examples AS conflict_examples", "accounts"
    )


def category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each category spelling in the export with its canonical label and the category's number of variants."""
    spellings_df = materialise(cleaning.spellings(Portfolio(spark, data_dir).export))
    labelled_df = spellings_df.join(
        cleaning.vocabulary(spellings_df), ["variable", "category"]
    )
    return labelled_df.select("variable", "spelling", "label", "row_count", "spellings")


def catalogue_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivery's match rate against the plan catalogue, using both raw and normalised join keys."""
    portfolio = Portfolio(spark, data_dir)
    plan_counts_df = union_all(
        aggregate(raw_df, [SOURCE, "plan"], n="count(*)")
        for raw_df in portfolio.deliveries(spread=False)
    )
    join_key_expr = stack_rows(
        {"raw": "plan", "normalised": cells.category("plan")}, "method", "key"
    )
    catalogue_df = (
        portfolio.table("plan_catalogue")
        .selectExpr(join_key_expr, "true AS listed")
        .distinct()
    )
    delivered_df = plan_counts_df.selectExpr(
        SOURCE, f"IF({cells.present('plan')}, n, 0) AS n", join_key_expr
    )
    match_counts_df = aggregate(
        delivered_df.join(catalogue_df, ["method", "key"], "left"),
        [SOURCE, "method"],
        row_count="sum(n)",
        matched="sum(IF(listed, n, 0))",
    )
    return with_sql_columns(
        match_counts_df,
        unmatched="row_count - matched",
        match_rate="try_divide(matched, row_count)",
    )


def date_reading_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivery's date formats and check for day/month swaps using the declared weekday."""
    columns = [SUBSCRIPTION_DATE, "jour_souscription"]
    deduplicated_df = union_all(
        cleaning.distinct_rows(raw_df, columns)
        for raw_df in Portfolio(spark, data_dir).deliveries(spread=False)
    )
    counts_df = aggregate(deduplicated_df, [SOURCE, *columns], n="count(*)").filter(
        cells.present(SUBSCRIPTION_DATE)
    )
    parsed_df = with_sql_columns(
        counts_df,
        day=cells.date(SUBSCRIPTION_DATE),
        declared=cells.category("jour_souscription"),
    )
    formats_df = with_sql_columns(
        parsed_df,
        date_format=f"IF(day IS NULL, 'lost', {cells.date_format(SUBSCRIPTION_DATE)})",
    )

    is_comparable = "day IS NOT NULL AND declared IS NOT NULL"
    is_ambiguous = f"{is_comparable} AND date_format <> 'text' AND day(day) <= 12 AND day(day) <> month(day)"
    swapped_date = "make_date(year(day), least(day(day), 12), month(day))"
    conditions = {
        "row_count": "true",
        "comparable": is_comparable,
        "agreeing": f"{cells.weekday_name('day')} = declared",
        "ambiguous": is_ambiguous,
        "agreeing_swapped": f"{is_ambiguous} AND {cells.weekday_name(swapped_date)} = declared",
    }
    return aggregate(
        formats_df,
        [SOURCE, "date_format"],
        **{name: f"sum(IF({sql}, n, 0))" for name, sql in conditions.items()},
    )


def raw_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values that need cleaning, per delivery, column and defect type.

    Detects whitespace padding, null placeholders, unparseable values, numbers that would fail a plain cast,
    non-ISO dates, non-canonical category spellings, and a byte-order mark (BOM) at the start of a value or
    column name. A BOM in the column name makes other jobs treat the whole column as missing.
    """

    def count_defects(delivery_df: DataFrame) -> DataFrame:
        raw_df = delivery_df.toDF(
            *(name.lstrip(BYTE_ORDER_MARK) for name in delivery_df.columns)
        )
        bom_columns = sorted(set(raw_df.columns) - set(delivery_df.columns))
        column_exprs = {
            name: (f"'{COLUMN_KINDS[name]}'", name)
            for name in cleaning.get_delivered_columns(raw_df)
        }
        common_checks = {
            "padded": f"cell <> {cells.trimmed('cell')}",
            "null marker": f"NOT {cells.present('cell')}",
            "byte-order mark": f"startswith(cell, '{BYTE_ORDER_MARK}') OR {is_in('variable', bom_columns)}",
        }
        # IDs and comments have high cardinality, so only their defective values are shuffled.
        unpivoted_df = raw_df.selectExpr(
            SOURCE, stack_rows(column_exprs, "variable", "kind", "cell")
        ).dropna()
        unpivoted_df = unpivoted_df.filter(
            " OR ".join(["kind <> 'text'", *common_checks.values()])
        )
        parse_failure_cases = " ".join(
            f"WHEN '{kind}' THEN {cells.read('cell', kind)} IS NULL"
            for kind in _CONVERTED_KINDS
        )
        counts_df = with_sql_columns(
            aggregate(unpivoted_df, unpivoted_df.columns, n="count(*)"),
            category=cells.category("cell"),
            unread=f"CASE kind {parse_failure_cases} END",
        )
        labelled_df = counts_df.join(
            cleaning.vocabulary(cleaning.spellings(raw_df)),
            [SOURCE, "variable", "category"],
            "left",
        )
        checks = common_checks | {
            "unreadable": "unread AND category IS NOT NULL",
            "decorated number": "kind <> 'date' AND NOT unread AND category NOT RLIKE '^-?[0-9]+([.][0-9]+)?$'",
            "date not ISO": f"kind = 'date' AND NOT unread AND {cells.date_format('cell')} <> 'iso'",
            "other spelling": f"label <> {cells.trimmed('cell')}",
        }
        results_df = labelled_df.selectExpr(
            SOURCE,
            "variable AS column_name",
            "n",
            stack_rows(
                {name: f"({sql})" for name, sql in checks.items()}, "defect", "found"
            ),
        )
        return aggregate(
            results_df.filter("found"),
            [SOURCE, "column_name", "defect"],
            cells="sum(n)",
            variants="count(*)",
        )

    return Portfolio(spark, data_dir).per_delivery(count_defects)


def data_contract_checks(
    spark: SparkSession, data_dir: str, *, gate: bool = False
) -> DataFrame:
    """Return the data contract status per delivery and check. With ``gate``, raise on any blocking failure."""
    findings_df = _run_contract_checks(Portfolio(spark, data_dir))
    if gate:
        findings_df = materialise(findings_df)
        contract.enforce(findings_df)
    return contract.verdicts(findings_df)


def contract_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns that failed each contract check, with the number of values or accounts affected."""
    failed_df = _run_contract_checks(Portfolio(spark, data_dir)).filter(
        "violations > 0"
    )
    return failed_df.select(SOURCE, "check_name", "column_name", "affected", "blocking")


def unknown_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each batch's categories that are unseen in the labelled accounts, as non-blocking warnings."""
    portfolio = Portfolio(spark, data_dir)
    unpivot_expr = stack_rows(
        {name: name for name in CATEGORY_COLUMNS}, "variable", "category"
    )
    keys = [MONTH, "variable", "category"]
    counts_df = materialise(
        aggregate(
            cleaning.accounts(portfolio.batches).selectExpr(MONTH, unpivot_expr),
            keys,
            accounts="count(*)",
        )
    )
    known_categories_df = portfolio.labelled().selectExpr(unpivot_expr).distinct()
    return (
        counts_df.filter("category IS NOT NULL")
        .join(known_categories_df, keys[1:], "left_anti")
        .join(aggregate(counts_df, keys[:2], total="sum(accounts)"), keys[:2])
        .join(cleaning.vocabulary(cleaning.spellings(portfolio.batches)), keys)
        .selectExpr(
            MONTH,
            "variable",
            "label AS category",
            "accounts",
            "accounts / total AS share",
            "'watch' AS status",
        )
    )


def _run_contract_checks(portfolio: Portfolio) -> DataFrame:
    def check_delivery(
        raw_df: DataFrame, expected_columns: tuple[str, ...]
    ) -> DataFrame:
        return contract.findings(
            raw_df, contract.read_records(raw_df, expected_columns), expected_columns
        )

    return union_all(
        map_concurrently(
            check_delivery, portfolio.deliveries(), (EXPORT_COLUMNS, BATCH_COLUMNS)
        )
    )
