"""Gibbs sampling sweeps: resample each context restaurant given the parent, then the parent given their table counts."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.language_model.buckets import (
    Layout,
    BucketVocabulary,
    repartition_round_robin,
    expanded,
    compress_matrix,
)
from holdfast.llm.language_model.counts import sum_by_word_and_context
from holdfast.llm.language_model.seating import (
    sample_table_counts,
    sample_new_table_weights,
)
from holdfast.llm.support.arrays import matrix_to_list_array, mix64
from holdfast.llm.support.batches import map_batches, checkpoint_and_free_shuffle
from holdfast.operators.frames import aggregate

_SEATING_SCHEMA = "bucket int, seated binary, code array<bigint>, served array<bigint>, tables array<bigint>"


@dataclass(frozen=True)
class Seating:
    """Sampler state after a sweep, in Chinese restaurant process terms.

    ``tables`` holds the table counts of each bucket's repeated (context, word) pairs; a pair seen once always has
    one table. ``words`` holds, for each word seen more than once, its customer count (``served``) and table count
    (``parent_tables``) in the parent restaurant, and the table count of its own context restaurant (``tables``).
    All three are 1 for other words. The totals refer to the parent restaurant.
    """

    tables: DataFrame | None
    words: DataFrame
    total_served: int
    total_tables: int


@dataclass(frozen=True)
class Priors:
    """Pitman-Yor hyperparameters: the shared strength, the discount of each level, and the vocabulary size."""

    strength: float
    discount: float
    parent_discount: float
    vocabulary: int

    def parent(
        self, seating: Seating, num_customers: Column | int, num_tables: Column | int
    ) -> Column | float:
        """Return a word's predictive probability in the parent restaurant, given its customer and table counts."""
        base_mass = (self.strength + self.parent_discount * seating.total_tables) / (
            self.vocabulary + 1
        )
        return (num_customers - self.parent_discount * num_tables + base_mass) / (
            self.strength + seating.total_served
        )


def run_gibbs_sweeps(
    layout: Layout,
    priors: Priors,
    buckets_df: DataFrame,
    vocabulary_df: DataFrame,
    num_sweeps: int,
    seed: int,
) -> Iterator[Seating]:
    """Yield the checkpointed state after each sweep, starting from one table per (context, word) pair."""
    totals = aggregate(
        vocabulary_df, [], served="coalesce(sum(served), 0)", once="count_if(uses = 1)"
    ).first()
    initial_counts_df = checkpoint_and_free_shuffle(
        vocabulary_df.filter("uses > 1").drop("uses")
    )
    seating = Seating(
        None,
        initial_counts_df.withColumn("parent_tables", F.lit(1)),
        totals.served,
        priors.vocabulary,
    )
    for salts in mix64(np.arange(3 * num_sweeps) + (seed << 20)).reshape(-1, 3):
        context_tables_df = checkpoint_and_free_shuffle(
            _resample_context_tables(layout, priors, buckets_df, seating, salts[:2])
        )
        extra_counts_df = context_tables_df.selectExpr(
            "inline(arrays_zip(code, served, tables))"
        )
        word_counts_df = aggregate(
            initial_counts_df.unionByName(extra_counts_df),
            ["code"],
            served="sum(served)",
            tables="sum(tables)",
        )
        words_df = checkpoint_and_free_shuffle(
            _resample_parent_tables(priors, word_counts_df, seating, salts[2:])
        )
        sums = aggregate(
            words_df, [], served="sum(served)", tables="sum(parent_tables)"
        ).first()
        seating = Seating(
            context_tables_df.select("bucket", "seated"),
            words_df,
            *(totals.once + (total or 0) for total in sums),
        )
        yield seating


def _resample_context_tables(
    layout: Layout,
    priors: Priors,
    buckets_df: DataFrame,
    prev_seating: Seating,
    salts: np.ndarray,
) -> DataFrame:
    """Resample the table counts of each bucket's repeated pairs, and sum the tables beyond each pair's first by word."""
    values = F.array(
        priors.parent(prev_seating, F.col("served"), F.col("parent_tables")), "tables"
    ).alias("values")
    lookup_keys_df = buckets_df.select("bucket", F.explode("rare").alias("code"))
    shared_lookup, bucket_lookups_df = layout.deliver(
        prev_seating.words.select("code", values), lookup_keys_df
    )

    def resample_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        for row in batch.to_pylist():
            vocab, (context, word, customers) = BucketVocabulary(
                shared_lookup, row["parcel"], np.ones(2)
            ), expanded(row["repeats"])
            parent_probs = vocab[vocab.rows(word)][:, 0]
            prev_tables = vocab[vocab.rows(context)][:, 1]
            new_table_weights = sample_new_table_weights(
                prev_tables, priors.discount, priors.strength, mix64(context) ^ salts[0]
            )
            pair_seeds = mix64(mix64(context) ^ salts[1]) ^ mix64(word)
            tables = sample_table_counts(
                customers, new_table_weights * parent_probs, priors.discount, pair_seeds
            )
            extra_counts = sum_by_word_and_context(
                context[tables > 1], word[tables > 1], tables[tables > 1] - 1
            )
            yield [row["bucket"]], [compress_matrix(tables[None])], *(
                matrix_to_list_array(column[None]) for column in extra_counts
            )

    joined_df = buckets_df.select("bucket", "repeats").join(
        bucket_lookups_df, "bucket", "left"
    )
    return map_batches(
        repartition_round_robin(joined_df, layout.buckets, F.col("bucket")),
        resample_batch,
        _SEATING_SCHEMA,
    )


def _resample_parent_tables(
    priors: Priors, word_counts_df: DataFrame, prev_seating: Seating, salt: np.ndarray
) -> DataFrame:
    new_table_weight = sample_new_table_weights(
        prev_seating.total_tables, priors.parent_discount, priors.strength, salt
    )
    word_weight = new_table_weight / (priors.vocabulary + 1)

    def resample_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        customers = batch["served"].to_numpy()
        word_seeds = mix64(batch["code"].to_numpy()) ^ salt
        yield *batch.columns, sample_table_counts(
            customers,
            np.repeat(word_weight, len(customers)),
            priors.parent_discount,
            word_seeds,
        )

    return map_batches(
        word_counts_df,
        resample_batch,
        "code bigint, served bigint, tables bigint, parent_tables bigint",
    )
