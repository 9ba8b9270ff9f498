"""Streaming jobs that score on-demand requests, monitor their traffic and track each account's latest risk.

Requests must be processed however late they arrive, and may be redelivered at any time. A watermark would
drop late requests, and keeping every id in streaming state would grow without bound. Duplicates have the
same request day, so each job instead deduplicates against its own stored rows for that day.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import policy
from holdfast.functions.sql import literal, to_utc_date
from holdfast.operators import drift, requests
from holdfast.operators.enrichment import get_received_column
from holdfast.operators.frames import aggregate, with_sql_columns, distinct_values
from holdfast.operators.outcomes import latest
from holdfast.plans.portfolio import Portfolio
from holdfast.schema import ID, INPUTS
from holdfast.sources import tables
from holdfast.sources.folders import Folder, resolve_output_folder
from holdfast.sources.registry import CHAMPION
from holdfast.sources.stored_tables import StoredTable
from holdfast.streaming.sinks import append_idempotent, run_stream, upsert

DAY = "request_day"
LATE_AFTER_SECONDS = 3600
_WEEK_EXPR = f"trunc({DAY}, 'week')"


def request_scoring_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    registry: str | None = None,
    alias: str = CHAMPION,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score each request exactly once, with the risk that the monthly batch would give the same inputs.

    Writes the ``answers`` table and the ``rejected`` table (with rejection reasons), and returns the answers.
    Fails at startup if there is no champion model.
    """
    portfolio = Portfolio(spark, data_dir, registry)
    folder = resolve_output_folder(spark, output, "request_scoring_stream")
    model = portfolio.model(alias)
    answers_table = StoredTable(folder / "answers", part=_WEEK_EXPR)
    rejected_table = StoredTable(folder / "rejected")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = requests.score_validated_requests(
            requests.validate_requests(
                _deduplicate_new_requests(batch_df, answers_table), portfolio.prices
            ),
            model,
            [DAY],
        )
        written_df = append_idempotent(answers_table, scored_df, batch_id)
        append_idempotent(
            rejected_table,
            written_df.filter("NOT accepted").select("request_id", ID, "rejection"),
            batch_id,
        )

    _run_request_stream(portfolio, folder, process_batch, files_per_batch, every)
    return answers_table.read().drop(DAY, "rejection")


def request_monitoring_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    registry: str | None = None,
    alias: str = CHAMPION,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Return traffic metrics per UTC day: volume, rejections, late arrivals, mean risk and fields with high null rates.

    Each request is stored as one narrow fact row. Only the days present in a micro-batch are re-aggregated.
    """
    portfolio = Portfolio(spark, data_dir, registry)
    folder = resolve_output_folder(spark, output, "request_monitoring_stream")
    model = portfolio.model(alias)
    baseline_null_shares = drift.compute_null_shares(portfolio.labelled())
    facts_table = StoredTable(folder / "requests", part=_WEEK_EXPR)
    daily_table = StoredTable(folder / "days", part=f"year({DAY})")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        facts_df = model.prepared(
            requests.validate_requests(
                _deduplicate_new_requests(batch_df, facts_table), portfolio.prices
            )
        ).selectExpr(
            *("request_id", DAY, ID, "rejection IS NULL AS accepted"),
            f"unix_micros(recu_le) - unix_micros(emis_le) > {LATE_AFTER_SECONDS * 10**6} AS late",
            f"IF(rejection IS NULL, {model.risk()}, NULL) AS risk",
            *(
                f"rejection IS NULL AND {get_received_column(name)} IS NULL AS lacks_{name}"
                for name in INPUTS
            ),
        )
        written_df = append_idempotent(facts_table, facts_df, batch_id)
        daily_df = _aggregate_daily_traffic(
            _read_matching_days(facts_table, written_df), baseline_null_shares
        )
        upsert(
            daily_table,
            daily_df,
            lambda rows: latest(rows, [DAY], ["requests"], daily_df.columns[1:]),
            batch_id,
        )

    _run_request_stream(portfolio, folder, process_batch, files_per_batch, every)
    return daily_table.read()


def current_risk_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    registry: str | None = None,
    alias: str = CHAMPION,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Return each account's latest on-demand risk and its risk in the latest batch, for the CRM's account page.

    The table stores a request count and the latest request per account. Both are partially aggregated before
    the shuffle, so frequently polled accounts cause no skew. A micro-batch writes one row per affected
    account, and those rows are merged with the existing ones during compaction and on read.
    """
    portfolio = Portfolio(spark, data_dir, registry)
    folder = resolve_output_folder(spark, output, "current_risk_stream")
    model = portfolio.model(alias)
    risks_table = StoredTable(folder / "requests", part=_WEEK_EXPR)
    accounts_table = StoredTable(folder / "accounts")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_requests_df = _deduplicate_new_requests(
            batch_df.filter(f"{ID} IS NOT NULL"), risks_table
        )
        scored_df = model.prepared(
            requests.validate_requests(new_requests_df, portfolio.prices)
        ).selectExpr(
            "request_id",
            DAY,
            ID,
            "emis_le",
            f"IF(rejection IS NULL, {model.risk()}, NULL) AS risk",
        )
        accepted_df = append_idempotent(risks_table, scored_df, batch_id).filter(
            "risk IS NOT NULL"
        )
        updates_df = accepted_df.selectExpr(
            ID,
            "1L AS requests",
            "request_id AS last_request_id",
            "emis_le AS last_sent",
            "risk AS last_risk",
        )
        append_idempotent(accounts_table, updates_df, batch_id, _aggregate_by_account)

    _run_request_stream(portfolio, folder, process_batch, files_per_batch, every)
    monthly_risk_df = model.with_risk(
        portfolio.batch_inputs(portfolio.latest_batch()), "batch_risk"
    ).select(ID, "batch_risk")
    return _aggregate_by_account(accounts_table.read()).join(
        monthly_risk_df, ID, "left"
    )


def _run_request_stream(
    portfolio: Portfolio,
    folder: Folder,
    process_batch: Callable,
    files_per_batch: int | None,
    every: str | None,
) -> None:
    table_name = "score_requests"
    stream_df = tables.read_stream(
        portfolio.spark,
        portfolio.path(table_name),
        tables.SCHEMAS[table_name],
        files_per_batch,
    )
    run_stream(
        with_sql_columns(stream_df, **{DAY: to_utc_date("emis_le")}),
        folder,
        process_batch,
        every,
    )


def _deduplicate_new_requests(batch_df: DataFrame, table: StoredTable) -> DataFrame:
    """Return one row per request that is not yet in the table. Duplicates are combined before the shuffle."""
    deduplicated_df = tables.repartition_small_scan(
        batch_df, [F.col("request_id")]
    ).dropDuplicates(["request_id"])
    return (
        deduplicated_df.join(
            _read_matching_days(table, batch_df), "request_id", "left_anti"
        )
        if table.parts
        else deduplicated_df
    )


def _read_matching_days(table: StoredTable, rows: DataFrame) -> DataFrame:
    """Read the stored rows for the days present in ``rows``. Other weekly partitions are pruned before file listing."""
    days = distinct_values(rows, DAY)
    week_starts = {str(day - timedelta(days=day.weekday())) for day in days}
    return table.read(sorted(week_starts)).filter(F.col(DAY).isin(days))


def _aggregate_daily_traffic(
    facts_df: DataFrame, baseline_null_shares: dict[str, float | None]
) -> DataFrame:
    null_alert_exprs = (
        f"IF(try_divide(count_if(lacks_{name}), count_if(accepted))"
        f" > {literal(policy.MISSING_ALERT_FACTOR)} * {literal(baseline_null_shares[name])}, '{name}', NULL)"
        for name in sorted(INPUTS)
    )
    return aggregate(
        facts_df,
        [DAY],
        requests="count(*)",
        rejected="count_if(NOT accepted)",
        late="count_if(late)",
        accounts=f"count(DISTINCT {ID})",
        mean_risk="avg(risk)",
        missing_variables=f"concat_ws(',', {', '.join(null_alert_exprs)})",
    )


def _aggregate_by_account(rows: DataFrame) -> DataFrame:
    merged_df = aggregate(
        rows,
        [ID],
        requests="sum(requests)",
        last="max(struct(last_sent, last_request_id, last_risk))",
    )
    return merged_df.select(
        ID, "requests", "last.last_request_id", "last.last_sent", "last.last_risk"
    )
