"""Per-group selection that tolerates heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.skew import salted_join


def with_group_min(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add ``group_size`` and ``least``, the minimum ``order_by`` struct per key, to a materialised DataFrame."""
    sort_key = F.struct(*order_by)
    group_stats = df.groupBy(key).agg(
        F.min(sort_key).alias("least"), F.count("*").alias("group_size")
    )
    joined = salted_join(df, group_stats.filter("group_size > 1"), [key], "left")
    return joined.withColumns(
        {
            "least": F.coalesce("least", sort_key),
            "group_size": F.coalesce("group_size", F.lit(1)),
        }
    )


def filter_above_group_min(
    df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the rows of a materialised DataFrame that sort strictly after the minimum for their key."""
    return (
        with_group_min(df, key, order_by)
        .filter(F.struct(*order_by) > F.col("least"))
        .select(*df.columns)
    )
