"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.frames import collect_if_small
from holdfast.session import materialise

MAX_HOT_KEYS = 1000
ROWS_PER_SALT = 256
MAX_SALTS = 1024


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a materialised DataFrame to a lookup table with one row per key; ``how`` is ``inner`` or ``left``.

    Up to ``MAX_HOT_KEYS`` of the most frequent keys are salted, and their lookup rows are replicated for each
    salt. Only the hot-key list is broadcast. Any key beyond that limit holds under a thousandth of the rows.
    """
    keys = list(keys)
    key_counts = (
        df.groupBy(keys)
        .agg(F.count("*").alias("_held"))
        .filter(F.col("_held") > ROWS_PER_SALT)
    )
    hot_key_salts = F.least(
        F.ceil(F.col("_held") / ROWS_PER_SALT), F.lit(MAX_SALTS)
    ).alias("_salts")
    hot_keys = F.broadcast(
        key_counts.orderBy(F.desc("_held"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(*keys, hot_key_salts)
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df = df.join(hot_keys, keys, "left").select(
        *df.columns, F.pmod(F.xxhash64(*df.columns), num_salts).alias("_salt")
    )
    exploded_salt = F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt")
    replicated_df = lookup_df.join(hot_keys, keys, "left").select(
        *lookup_df.columns, exploded_salt
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with one row per key, using a broadcast join if it is small, else a salted join."""
    collected_lookup = collect_if_small(lookup_df)
    if collected_lookup is None:
        return salted_join(materialise(df), lookup_df, keys, how)
    return df.join(
        F.broadcast(
            lookup_df.sparkSession.createDataFrame(collected_lookup, lookup_df.schema)
        ),
        list(keys),
        how,
    )
