"""Idempotent streaming sinks for stored tables, so that a restart neither loses nor duplicates rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from holdfast.session import materialise
from holdfast.sources.folders import Folder
from holdfast.sources.stored_tables import StoredTable

MergeFunction = Callable[[DataFrame], DataFrame]


def run_stream(
    stream_df: DataFrame,
    folder: Folder,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> None:
    """Call ``process_batch`` on each micro-batch, resuming from the checkpoint in ``folder``.

    The stream stops once it has caught up, unless ``every`` sets a trigger interval such as ``30 seconds``.
    Spark replays an unfinished micro-batch on restart, so ``process_batch`` must be idempotent.
    """
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", folder.locate("progress")
    )
    query = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_idempotent(
    table: StoredTable, df: DataFrame, batch_id: int, merge: MergeFunction | None = None
) -> DataFrame:
    """Append a micro-batch unless it is already committed; either way, return its rows as stored.

    With ``merge``, which reduces rows to one per key, the table is a merge-on-read changelog: a micro-batch writes
    only the affected keys, compaction merges them periodically, and readers must merge the rest.
    """
    if not _is_batch_committed(table, batch_id):
        table.compact(merge)
        table.expire()
        table.append(merge(df) if merge else df, {"micro_batch": batch_id})
    return table.last_written()


def upsert(
    table: StoredTable, df: DataFrame, merge: MergeFunction, batch_id: int
) -> list[str]:
    """Upsert a micro-batch unless it is already committed, and return the affected partitions.

    ``merge`` reduces existing and new rows to one per key. Other partitions are neither read nor rewritten.
    """
    if not _is_batch_committed(table, batch_id):
        if table.parts:
            updates_df = materialise(df)
            df = updates_df.unionByName(table.read(table.parts_of(updates_df)))
        merged_df = merge(df)
        staged = table.stage(merged_df)
        table.publish(
            staged,
            merged_df.schema,
            staged,
            {"micro_batch": batch_id, "touched": sorted(staged)},
        )
        table.expire()
    return table.notes["touched"]


def _is_batch_committed(table: StoredTable, batch_id: int) -> bool:
    """Return whether a micro-batch is committed to the table. Its id and its rows are published atomically."""
    return table.notes.get("micro_batch", -1) >= batch_id
