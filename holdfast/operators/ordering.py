"""Distributed ranks and running totals for groups of any size.

A standard window function sends an entire group to one task. Here rows are range-partitioned instead. Each
partition (``_slice``) is numbered or summed independently, then offset using a table of per-partition totals.
The partitioned data is checkpointed so that offsets and rows stay consistent after a task retry.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.operators.frames import (
    aggregate,
    broadcast_if_small,
    with_sql_columns,
    null_safe_join,
)
from holdfast.session import materialise

_SLICE_COLUMN = "_slice"
SortOrder = Sequence[Column | str]


def ranked(
    df: DataFrame,
    order: SortOrder,
    keys: Sequence[str] = (),
    name: str = "rang",
    size: str | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group. ``order`` must break all ties.

    If ``size`` is given, also add a column of that name with the group's row count.
    """
    sorted_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    partitioned_df = materialise(
        with_sql_columns(
            sorted_df,
            _slice="spark_partition_id()",
            _serial="monotonically_increasing_id()",
        )
    )
    totals_df = aggregate(
        partitioned_df, [*keys, _SLICE_COLUMN], _rows="count(*)", _first="min(_serial)"
    )
    with_offsets_df = _with_slice_offsets(partitioned_df, totals_df, keys, ["_rows"])
    new_columns = {name: "_rows_before + _serial - _first + 1"} | (
        {size: "_rows_total"} if size else {}
    )
    return with_sql_columns(with_offsets_df, **new_columns).select(
        *df.columns, *new_columns
    )


def with_running_totals(
    df: DataFrame, order: SortOrder, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``<column>_through`` (the inclusive running sum) and ``<column>_total`` (the group total).

    ``order`` must break all ties. Aggregate equal values first, which also avoids skew from frequent values.
    """
    sorted_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    partitioned_df = materialise(
        _with_partition_running_sums(
            sorted_df.withColumn(_SLICE_COLUMN, F.spark_partition_id()), keys, columns
        )
    )
    totals_df = aggregate(
        partitioned_df,
        [*keys, _SLICE_COLUMN],
        **{f"_{name}": f"sum({name})" for name in columns},
    )
    with_offsets_df = _with_slice_offsets(
        partitioned_df, totals_df, keys, [f"_{name}" for name in columns]
    )
    new_columns = {
        f"{name}_through": f"{name}_through + _{name}_before" for name in columns
    }
    new_columns |= {f"{name}_total": f"_{name}_total" for name in columns}
    return with_sql_columns(with_offsets_df, **new_columns).select(
        *df.columns, *new_columns
    )


def top_n_per_group(
    df: DataFrame,
    order: SortOrder,
    n: int,
    keys: Sequence[str] = (),
    name: str = "rang",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    For small ``n``, Spark's window group limit optimization keeps only each task's top rows before the
    shuffle. Above that optimization's threshold, this falls back to the full distributed ranking.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n > threshold:
        return ranked(df, order, keys, name).filter(F.col(name) <= n)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_df = df.withColumn(name, row_number).filter(F.col(name) <= n)
    return top_df.withColumn(name, F.col(name).cast("bigint"))


def aggregate_smallest_values(
    df: DataFrame, keys: Sequence[str], column: str, separator: str, n: int = 3
) -> DataFrame:
    """Concatenate each group's ``n`` smallest values of ``column``, in ascending order, into ``examples``."""
    smallest_df = top_n_per_group(df.select(*keys, column), [column], n, keys)
    return smallest_df.groupBy(*keys).agg(
        F.array_join(F.sort_array(F.collect_list(column)), separator).alias("examples")
    )


def _with_partition_running_sums(
    sorted_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add each column's running sum per partition and group, avoiding the extra shuffle a window would need."""
    initial_exprs = {f"{name}_through": f"nvl({name}, 0) + 0L" for name in columns}
    df = with_sql_columns(sorted_df, **initial_exprs)

    def add_running_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_group, previous_sums = None, {}
        for batch in (batch for batch in batches if batch.num_rows):
            key_codes = [
                batch[key].dictionary_encode("encode").indices.to_numpy()
                for key in keys
            ]
            group_starts = 1 + np.flatnonzero(np.diff(key_codes or [[0]]).any(axis=0))
            first_group, last_group = (
                batch.select(keys).take([0, batch.num_rows - 1]).to_pylist()
                if keys
                else ({}, {})
            )
            for name in initial_exprs:
                values = batch[name].to_numpy().copy()
                values[0] += previous_sums[name] if first_group == previous_group else 0
                sums = np.concatenate(
                    [
                        group_values.cumsum()
                        for group_values in np.split(values, group_starts)
                    ]
                )
                field_index = batch.schema.get_field_index(name)
                batch, previous_sums[name] = (
                    batch.set_column(
                        field_index, batch.schema.field(name), pa.array(sums)
                    ),
                    sums[-1],
                )
            previous_group = last_group
            yield batch

    return df.mapInArrow(add_running_sums, df.schema)


def _with_slice_offsets(
    partitioned_df: DataFrame,
    totals_df: DataFrame,
    keys: Sequence[str],
    sum_columns: Sequence[str],
) -> DataFrame:
    """Add each group's sums over preceding partitions (``_before``) and all partitions (``_total``) to its rows."""
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy(_SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = {
        f"{name}_before": F.coalesce(F.sum(name).over(preceding_window), F.lit(0))
        for name in sum_columns
    }
    offsets |= {f"{name}_total": F.sum(name).over(group_window) for name in sum_columns}
    return null_safe_join(
        partitioned_df,
        broadcast_if_small(totals_df.withColumns(offsets)),
        [*keys, _SLICE_COLUMN],
    )
