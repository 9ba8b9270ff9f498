"""Helpers for running NumPy kernels on size-bounded batches of a DataFrame.

A kernel yields tuples of columns, in the order of its declared output schema.
"""

import ctypes
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from holdfast.llm.support.arrays import slice_by_size, run_offsets
from holdfast.session import materialise

BATCH_BYTES = 4 << 20
SLICE_BYTES = 1 << 20
READ_AHEAD_BYTES = 32 << 20
Kernel = Callable[[pa.RecordBatch], Iterable[Sequence]]
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_and_free_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory and have Spark clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialise(df.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def map_partitions(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply a kernel to each partition, passed as an iterator of non-empty batches."""
    _limit_batch_bytes(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in kernel(
            batch for batch in _prefetch_batches(batches) if batch.num_rows
        ):
            if len(columns[0]):
                yield pa.record_batch(list(columns), schema=arrow_schema)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_batches(df: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Apply a kernel to each batch."""
    return map_partitions(
        df,
        lambda batches: (columns for batch in batches for columns in kernel(batch)),
        schema,
    )


def map_texts(
    df: DataFrame, kernel: Kernel, schema: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Apply a kernel to slices of about ``slice_bytes``, with whole texts as bytes in the ``text`` column."""

    def process_batch(batch: pa.RecordBatch) -> Iterator[Sequence]:
        for chunk in text_slices(batch, slice_bytes):
            yield from kernel(chunk)

    return map_batches(
        df.withColumn("text", encode_utf8("text")), process_batch, schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Kernel,
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply a kernel to batches of complete groups, sorted by integer keys. The caller must bound group sizes."""

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            last_group_start = run_offsets(*(batch[key].to_numpy() for key in keys))[-2]
            if (
                last_group_start
                and batch.nbytes + sum(buffered.nbytes for buffered in pending)
                >= BATCH_BYTES
            ):
                yield from kernel(
                    pa.concat_batches([*pending, batch[:last_group_start]])
                )
                pending, batch = [], batch[last_group_start:]
            pending.append(batch)
        if pending:
            yield from kernel(pa.concat_batches(pending))

    return map_partitions(
        df.repartition(*keys).sortWithinPartitions(*keys, *order),
        process_groups,
        schema,
    )


def map_text_column(
    text: Column | str, kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply a kernel as an Arrow UDF that takes whole texts as bytes and returns one ``return_type`` value each."""
    _limit_batch_bytes(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _prefetch_batches(batches):
            results = [
                kernel(chunk["text"]).cast(arrow_type)
                for chunk in text_slices(pa.record_batch({"text": texts}))
            ]
            yield pa.chunked_array(results, arrow_type).combine_chunks()
        _release_memory()

    return F.arrow_udf(process_texts, return_type)(encode_utf8(text))


def text_slices(
    batch: pa.RecordBatch, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries into slices with about ``slice_bytes`` bytes of ``text`` each."""
    return (
        batch[row_slice]
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), slice_bytes
        )
    )


def _prefetch_batches(batches: Iterator[pa.Array | pa.RecordBatch]) -> Iterator:
    """Read input batches ahead, because writing a large output can stall when unread input fills the socket."""
    queue, buffered_bytes = deque(), 0
    for batch in batches:
        queue.append(batch)
        buffered_bytes += batch.nbytes
        while buffered_bytes > READ_AHEAD_BYTES:
            buffered_bytes -= queue[0].nbytes
            yield queue.popleft()
    while queue:
        yield queue.popleft()


def _release_memory() -> None:
    """Return unused allocator memory to the OS. Workers are reused across tasks and would hold it while idle."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def _limit_batch_bytes(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes, unless already configured, so long texts do not inflate batches."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
