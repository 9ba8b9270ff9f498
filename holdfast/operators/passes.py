"""Tree aggregation of arrays over a DataFrame, used to compute cross-product matrices and gradients."""

import json
import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from holdfast.operators.frames import with_sql_columns

FAN_IN = 16
Key = tuple[str | int | float | None, ...]
Kernel = Callable[[pa.RecordBatch], Iterable[tuple[Key, np.ndarray]]]
_PARTIAL_SUMS_SCHEMA = "key string, part bigint, shape string, total binary"


def tree_sum_by_key(df: DataFrame, kernel: Kernel) -> dict[Key, np.ndarray]:
    """Sum by key the arrays that ``kernel`` yields for each Arrow batch of a materialized DataFrame.

    Each partition is summed locally, then partial sums are tree-merged until at most ``FAN_IN`` remain per key.
    They are added in partition order, so reruns are bitwise identical. The caller must limit key cardinality.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = _sum_by_key(entry for batch in batches for entry in kernel(batch))
        yield from _serialize_partial_sums(
            totals, TaskContext.get().partitionId()
        ).to_batches()

    def merge_branch(branch: pa.Table) -> pa.Table:
        return _serialize_partial_sums(
            _merge_partial_sums(branch), branch["branch"][0].as_py()
        )

    partials_df = df.mapInArrow(sum_partition, _PARTIAL_SUMS_SCHEMA)
    num_partitions = df.rdd.getNumPartitions()
    while num_partitions > FAN_IN:
        branches = with_sql_columns(partials_df, branch=f"part div {FAN_IN}").groupBy(
            "key", "branch"
        )
        partials_df = branches.applyInArrow(merge_branch, _PARTIAL_SUMS_SCHEMA)
        num_partitions = math.ceil(num_partitions / FAN_IN)
    return _merge_partial_sums(partials_df.toArrow())


def numbers(batch: pa.RecordBatch | pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Convert the given columns to a float64 matrix of shape (columns, rows), with nulls as NaN."""
    matrix = np.empty((len(columns), batch.num_rows))
    for row, name in zip(matrix, columns, strict=True):
        row[:] = batch[name].to_numpy(zero_copy_only=False)
    return matrix


def _sum_by_key(entries: Iterable[tuple[Key, np.ndarray]]) -> dict[Key, np.ndarray]:
    totals: dict[Key, np.ndarray] = {}
    for key, array in entries:
        totals[key] = (
            totals[key] + array if key in totals else np.asarray(array, dtype=float)
        )
    return totals


def _serialize_partial_sums(
    totals: dict[Key, np.ndarray], partition_id: int
) -> pa.Table:
    return pa.table(
        {
            "key": pa.array([json.dumps(key) for key in totals], pa.string()),
            "part": pa.array([partition_id] * len(totals), pa.int64()),
            "shape": pa.array(
                [json.dumps(total.shape) for total in totals.values()], pa.string()
            ),
            "total": pa.array(
                [total.tobytes() for total in totals.values()], pa.binary()
            ),
        }
    )


def _merge_partial_sums(partials: pa.Table) -> dict[Key, np.ndarray]:
    return _sum_by_key(
        (
            tuple(json.loads(row["key"])),
            np.frombuffer(row["total"]).reshape(json.loads(row["shape"])),
        )
        for row in partials.sort_by("part").to_pylist()
    )
