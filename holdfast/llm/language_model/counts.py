"""Word and bigram counts for a corpus."""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.language_model.buckets import (
    Layout,
    repartition_round_robin,
    expanded,
    get_hashed_codes,
    compress_matrix,
    count_pairs,
    hash_tokens,
)
from holdfast.llm.support.arrays import factorise, matrix_to_list_array
from holdfast.llm.support.batches import (
    BATCH_BYTES,
    map_batches,
    map_partitions,
    map_texts,
)
from holdfast.operators.frames import aggregate

# Maximum number of entries or blocks that a bucket buffers before merging them into its running counts.
MAX_BUFFERED_ENTRIES = 750_000
MAX_BUFFERED_BLOCKS = 10_000
_BIGRAM_COUNTS_SCHEMA = "bucket int, tokens bigint, once bigint, twice bigint, singles binary, repeats binary, rare array<bigint>"


def count_words(texts_df: DataFrame) -> DataFrame:
    """Return each distinct token's hash (``word``) and occurrence count (``uses``)."""

    def count_batch(batch: pa.RecordBatch) -> Iterator[list]:
        yield pa.array(hash_tokens(batch["text"])[0]).value_counts().flatten()

    return aggregate(
        map_texts(texts_df, count_batch, "word bigint, uses bigint", BATCH_BYTES),
        ["word"],
        uses="sum(uses)",
    )


def count_bigrams(texts_df: DataFrame, layout: Layout) -> DataFrame:
    """Return one row per bucket with its distinct bigrams: ``singles`` (seen once) and ``repeats`` (with counts).

    ``rare`` lists the codes of the unranked words in ``repeats``.
    """

    def count_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        bigram_counts = count_pairs(layout.pairs(batch["text"])[0])
        blocks = {
            bucket: compress_matrix(bigram_counts[:, indices])
            for bucket, indices in layout.deal(bigram_counts)
        }
        yield list(blocks), list(blocks.values())

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for bucket, rows in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("bucket"),
        ):
            bigram_counts = _merge_count_blocks(expanded(row["block"]) for row in rows)
            counts = bigram_counts[2]
            singletons = bigram_counts[:2, counts == 1]
            repeats = bigram_counts[:, counts > 1]
            summary_columns = (
                [bucket],
                [counts.sum()],
                [singletons.shape[1]],
                [(counts == 2).sum()],
            )
            yield *summary_columns, [compress_matrix(singletons)], [
                compress_matrix(repeats)
            ], matrix_to_list_array(get_hashed_codes(repeats)[None])

    blocks_df = repartition_round_robin(
        map_texts(texts_df, count_batch, "bucket int, block binary", BATCH_BYTES),
        layout.buckets,
        F.col("bucket"),
    )
    return map_partitions(
        blocks_df.sortWithinPartitions("bucket"), merge_partition, _BIGRAM_COUNTS_SCHEMA
    )


def init_seating(bigram_counts_df: DataFrame) -> DataFrame:
    """Seat each bigram at one table and return per-word ``uses``, ``served`` (parent customers) and ``tables``."""

    def aggregate_by_word(batch: pa.RecordBatch) -> Iterator[tuple]:
        for row in batch.to_pylist():
            contexts, words, counts = decode_bigram_counts(row)
            yield sum_by_word_and_context(contexts, words, counts, np.ones_like(counts))

    schema = "code bigint, uses bigint, served bigint, tables bigint"
    partial_counts_df = map_batches(
        bigram_counts_df.select("singles", "repeats"), aggregate_by_word, schema
    )
    return aggregate(
        partial_counts_df,
        ["code"],
        uses="sum(uses)",
        served="sum(served)",
        tables="sum(tables)",
    )


def decode_bigram_counts(row: dict) -> np.ndarray:
    """Decode a bucket's bigrams into rows of contexts, words and counts, with repeated bigrams first."""
    singletons = expanded(row["singles"])
    return np.hstack(
        [expanded(row["repeats"]), np.vstack([singletons, np.ones_like(singletons[0])])]
    )


def sum_by_word_and_context(
    contexts: np.ndarray, words: np.ndarray, *measures: np.ndarray
) -> tuple:
    """Return the distinct word codes, each measure summed by word, and the last measure summed by context."""
    codes, inverse = factorise(np.append(contexts, words))
    context_indices, word_indices = inverse.reshape(2, -1)
    aggregations = [
        *((word_indices, measure) for measure in measures),
        (context_indices, measures[-1]),
    ]
    return codes, *(
        np.bincount(indices, measure, len(codes)).astype(np.int64)
        for indices, measure in aggregations
    )


def _merge_count_blocks(blocks: Iterator[np.ndarray]) -> np.ndarray:
    buffer, pending_entries = [], 0
    for block in blocks:
        buffer.append(block)
        pending_entries += block.shape[1]
        if pending_entries > MAX_BUFFERED_ENTRIES or len(buffer) > MAX_BUFFERED_BLOCKS:
            buffer = [count_pairs(np.concatenate(buffer, axis=1))]
            pending_entries = 0
    return count_pairs(np.concatenate(buffer, axis=1))
