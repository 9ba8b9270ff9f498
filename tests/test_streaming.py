"""Check that streaming jobs produce the same tables regardless of micro-batch boundaries, failures and restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from holdfast.errors import DataError
from holdfast.sources.folders import Folder
from holdfast.sources.stored_tables import StoredTable
from holdfast.sources.tables import read_table
from holdfast.streaming.drift import batch_drift_stream
from holdfast.streaming.outcomes import outcome_upsert_stream
from holdfast.streaming.requests import (
    current_risk_stream,
    request_monitoring_stream,
    request_scoring_stream,
)
from holdfast.streaming.sinks import append_idempotent
from tests.support import assert_same_rows, symlink_tables, to_pandas, run_reference_sql

# Job -> (source table, reference SQL name, sink table whose write triggers the injected failure).
STREAMS = {
    request_scoring_stream: ("score_requests", "request_answers", "answers"),
    request_monitoring_stream: (
        "score_requests",
        "request_monitoring_stream",
        "requests",
    ),
    current_risk_stream: ("score_requests", "current_risk_stream", "accounts"),
    batch_drift_stream: ("monthly_batches", "batch_drift_stream", "records"),
    outcome_upsert_stream: (
        "list_outcomes",
        "outcome_upsert_stream",
        "current_outcomes",
    ),
}


def write_split_table(src_dir, dest_dir, name):
    """Split one table into two files so duplicates and updates arrive separately, and symlink the other tables."""
    data_dir = symlink_tables(
        src_dir,
        dest_dir,
        *(path.stem for path in Path(src_dir).glob("*.parquet") if path.stem != name),
    )
    rows = pq.read_table(Path(src_dir) / f"{name}.parquet")
    (dest_dir / f"{name}.parquet").mkdir()
    for i in range(2):
        pq.write_table(rows[i::2], dest_dir / f"{name}.parquet" / f"{i}.parquet")
    return data_dir


@pytest.mark.parametrize("job", STREAMS)
def test_restart_after_mid_batch_failure_is_exactly_once(
    spark, odd_tables, tmp_path, monkeypatch, job
):
    source_table, sql_name, sink_table = STREAMS[job]
    data_dir = write_split_table(odd_tables, tmp_path / "data", source_table)
    output = tmp_path / "out"
    original_publish = StoredTable.publish

    def publish_then_fail(table, *args, **kwargs):
        original_publish(table, *args, **kwargs)
        if (
            table.folder.path == str(output / sink_table)
            and table.notes["micro_batch"] == 1
        ):
            raise OSError("the machine is gone")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the machine is gone"
    ):
        patch.setattr(StoredTable, "publish", publish_then_fail)
        job(spark, data_dir, output=str(output), files_per_batch=1)

    result = to_pandas(job(spark, data_dir, output=str(output), files_per_batch=1))
    assert_same_rows(result, run_reference_sql(sql_name, odd_tables))
    if job is request_scoring_stream:
        assert_same_rows(
            to_pandas(read_table(spark, output / "rejected")),
            result[~result.accepted][["request_id"]],
        )


def test_upsert_rewrites_only_affected_month_partitions(spark, small_tables, tmp_path):
    data_dir = write_split_table(small_tables, tmp_path / "data", "list_outcomes")
    output = tmp_path / "out"
    sink_folder = Folder(spark, str(output / "current_outcomes"))
    initial_result = to_pandas(
        outcome_upsert_stream(spark, data_dir, output=str(output))
    )
    initial_paths = set(StoredTable(sink_folder).paths())

    source_dir = tmp_path / "data" / "list_outcomes.parquet"
    pq.write_table(
        pq.read_table(source_dir / "0.parquet")[:1], source_dir / "again.parquet"
    )
    assert_same_rows(
        to_pandas(outcome_upsert_stream(spark, data_dir, output=str(output))),
        initial_result,
    )
    assert len(initial_paths - set(StoredTable(sink_folder).paths())) == 1


@pytest.mark.parametrize(
    ("job", "month"),
    [(batch_drift_stream, "mois_lot"), (outcome_upsert_stream, "mois_liste")],
)
def test_stream_reads_source_partitioned_by_month(
    spark, small_tables, tmp_path, job, month
):
    source_table, sql_name, _ = STREAMS[job]
    other_tables = (
        path.stem
        for path in Path(small_tables).glob("*.parquet")
        if path.stem != source_table
    )
    data_dir = symlink_tables(small_tables, tmp_path, *other_tables)
    rows = pq.read_table(Path(small_tables) / f"{source_table}.parquet")
    pq.write_to_dataset(rows, tmp_path / f"{source_table}.parquet", [month])
    assert_same_rows(
        to_pandas(job(spark, data_dir)), run_reference_sql(sql_name, small_tables)
    )


@pytest.mark.parametrize("job", [current_risk_stream, batch_drift_stream])
def test_late_data_writes_only_affected_accounts(spark, small_tables, tmp_path, job):
    source_table, sql_name, state_table = STREAMS[job]
    other_tables = (
        path.stem
        for path in Path(small_tables).glob("*.parquet")
        if path.stem != source_table
    )
    data_dir = symlink_tables(small_tables, tmp_path, *other_tables)
    rows = pq.read_table(Path(small_tables) / f"{source_table}.parquet")
    for batch in (rows[20:], rows[:20]):
        pq.write_to_dataset(batch, tmp_path / f"{source_table}.parquet")
        result_df = job(spark, data_dir, output=str(tmp_path / "out"))
    assert (
        0
        < StoredTable(Folder(spark, str(tmp_path / "out" / state_table)))
        .last_written()
        .count()
        <= 20
    )
    assert_same_rows(to_pandas(result_df), run_reference_sql(sql_name, small_tables))


def test_changelog_is_compacted_and_superseded_files_expire(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("holdfast.sources.stored_tables.MAX_FOLDERS", 3)

    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    initial_table = StoredTable(Folder(spark, str(tmp_path)))
    append_idempotent(
        initial_table, spark.range(50_000).selectExpr("id", "1L AS n"), 0, sum_by_id
    )
    table = StoredTable(Folder(spark, str(tmp_path)))
    for batch_id in range(1, 8):
        append_idempotent(
            table, spark.range(1).selectExpr("id", "1L AS n"), batch_id, sum_by_id
        )
    assert sum_by_id(table.read()).where("n > 1").collect() == [(0, 8)]
    assert len(table.paths()) == 3 and table.paths()[0] == initial_table.paths()[0]
    assert len(list(tmp_path.glob("data-*/part=*"))) == 5


def test_scoring_stream_requires_champion_model(spark, small_tables, tmp_path):
    with pytest.raises(DataError, match="champion"):
        request_scoring_stream(spark, small_tables, registry=str(tmp_path))
