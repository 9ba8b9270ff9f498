"""DataFrame helpers, including size-checked transfers of small data between Spark and the driver."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.errors import ResultTooLargeError
from holdfast.functions.sql import quote_identifier
from holdfast.session import materialise

SMALL_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 << 20


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: str | StructType
) -> DataFrame:
    """Create a local relation from tuples or dicts. Uses Arrow so that reading it launches no Spark tasks."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_arrow(df: DataFrame, bound: int = SMALL_ROWS) -> pa.Table:
    """Collect a DataFrame as an Arrow table. Raise rather than truncate if it exceeds ``bound`` rows."""
    table = df.limit(bound + 1).toArrow()
    if table.num_rows > bound:
        raise ResultTooLargeError(
            f"a summary with columns {df.columns} has more than {bound} rows"
        )
    return table


def collect_small(df: DataFrame, bound: int = SMALL_ROWS) -> list[dict]:
    """Collect a DataFrame as a list of dicts, with the same size check as ``collect_arrow``."""
    return collect_arrow(df, bound).to_pylist()


def distinct_values(df: DataFrame, expression: str) -> list:
    """Return the sorted distinct values of a low-cardinality, non-null expression, such as a month."""
    return sorted(
        row["value"]
        for row in collect_small(df.selectExpr(f"{expression} AS value").distinct())
    )


def collect_if_small(df: DataFrame, bound: int | None = None) -> pa.Table | None:
    """Collect a DataFrame, or return None if it exceeds ``bound`` rows (default ``SMALL_ROWS``) or the byte limit."""
    bound = bound or SMALL_ROWS
    table = df.limit(bound + 1).toArrow()
    return (
        table
        if table.num_rows <= bound and table.nbytes <= MAX_BROADCAST_BYTES
        else None
    )


def materialize_df(df: DataFrame) -> DataFrame:
    """Eagerly materialize a DataFrame, as a local relation if it is small and as a checkpoint otherwise."""
    table = collect_if_small(df)
    return (
        materialise(df)
        if table is None
        else df.sparkSession.createDataFrame(table, df.schema)
    )


def broadcast_if_small(df: DataFrame, bound: int | None = None) -> DataFrame:
    """Materialize one side of a join: broadcast it if it is small, otherwise checkpoint it for a shuffle join."""
    table = collect_if_small(df, bound)
    return (
        materialise(df)
        if table is None
        else F.broadcast(df.sparkSession.createDataFrame(table, df.schema))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. A balanced tree of unions keeps query planning cheap for many inputs."""
    first, *rest = dfs = list(dfs)
    midpoint = len(dfs) // 2
    return (
        union_all(dfs[:midpoint]).unionByName(union_all(dfs[midpoint:]))
        if rest
        else first
    )


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the key columns of ``left_df``."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return left_df.join(right_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def aggregate(input_df: DataFrame, keys: Sequence[str], **measures: str) -> DataFrame:
    """Group by ``keys`` and compute named SQL aggregates. With no keys, the result always has one row."""
    return input_df.groupBy(*keys).agg(
        *(
            F.expr(f"{sql} AS {quote_identifier(name)}")
            for name, sql in measures.items()
        )
    )


def with_sql_columns(input_df: DataFrame, **columns: str) -> DataFrame:
    """Add or replace columns using SQL expressions over the existing columns."""
    return input_df.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def get_num_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or the default parallelism, whichever is larger."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def group_round_robin(
    df: DataFrame, group_column: str, num_tasks: int | None = None
) -> GroupedData:
    """Group by a column of consecutive integers, assigning groups to partitions round-robin.

    Intended for compute-heavy work on little data, where hash partitioning would leave some tasks idle
    and adaptive query execution would coalesce the rest.
    """
    num_partitions = num_tasks or get_num_partitions(df.sparkSession)
    partitioned_df = with_sql_columns(
        df, _task=f"int(pmod({group_column}, {num_partitions}))"
    ).repartitionById(num_partitions, "_task")
    return partitioned_df.groupBy("_task", group_column)
