"""Streaming upsert of outcome entries and late corrections into a table of current outcomes."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.outcomes import LIST_MONTH, current_entries
from holdfast.plans.portfolio import Portfolio
from holdfast.sources import tables
from holdfast.sources.folders import resolve_output_folder
from holdfast.sources.stored_tables import StoredTable
from holdfast.streaming.sinks import run_stream, upsert


def outcome_upsert_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest entry for each account and list month, handling late and duplicate entries.

    Only the month partitions that receive entries are rewritten. Returns the updated table.
    """
    folder = resolve_output_folder(spark, output, "outcome_upsert_stream")
    table = StoredTable(folder / "current_outcomes", part=LIST_MONTH)
    path = Portfolio(spark, data_dir).path("list_outcomes")
    stream_df = tables.read_stream(
        spark, path, tables.SCHEMAS["list_outcomes"], files_per_batch
    )
    run_stream(
        stream_df,
        folder,
        lambda batch_df, batch_id: upsert(table, batch_df, current_entries, batch_id),
        every,
    )
    return table.read()
