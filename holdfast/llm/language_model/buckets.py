"""Partitioning of a corpus's bigrams into buckets, and distribution of word statistics to those buckets.

Bigrams are shuffled as compressed blocks of integer codes, because one row per bigram would be several times
larger than the text. Frequent words are encoded by rank, and their statistics are broadcast. All other words are
encoded by hash, and their statistics are joined to the buckets that need them. The vocabulary is never pruned.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.support.arrays import factorise, mix64, lookup_sorted, run_offsets
from holdfast.llm.support.batches import map_batches, map_groups
from holdfast.llm.support.words import Words
from holdfast.operators.frames import collect_arrow, collect_small, get_num_partitions

# This bit is set on every hash so that hashes never collide with ranks. On its own, it is the end-of-text token.
HASHED_CODE_OFFSET = 1 << 62
# Bigrams are bucketed by their rarer word, or by both words when both are among this many most frequent words.
NUM_TOP_WORDS = 1024


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's ASCII-lowercased word hashes followed by an end-of-text token, and the text offsets."""
    words = Words.of(texts, fold_case=True)
    hashes = (words.hashes >> 2).view(np.int64) | HASHED_CODE_OFFSET
    return np.insert(
        hashes, words.bounds[1:], HASHED_CODE_OFFSET
    ), words.bounds + np.arange(len(words.bounds))


@dataclass(frozen=True)
class Layout:
    """Word encoding and bucketing scheme: a codebook of the ``ranked`` most frequent words, and the bucket count."""

    codebook: Broadcast
    ranked: int
    buckets: int

    @classmethod
    def of(
        cls, vocabulary_df: DataFrame, max_ranked: int, num_buckets: int
    ) -> "Layout":
        """Rank up to ``max_ranked`` words of a materialized ``(word, uses)`` vocabulary, in whole frequency bins."""
        binned_df = vocabulary_df.withColumn("grade", F.floor(4 * F.log2("uses")))
        histogram = sorted(
            collect_small(binned_df.groupBy("grade").count()),
            key=lambda row: -row["grade"],
        )
        num_bins = np.searchsorted(
            np.cumsum([row["count"] for row in histogram]), max_ranked, side="right"
        )
        frequent_df = binned_df.filter(
            F.col("grade").isin([row["grade"] for row in histogram[:num_bins]])
        ).drop("grade")
        ranked_words = collect_arrow(frequent_df, max_ranked).sort_by(
            [("uses", "descending"), ("word", "ascending")]
        )
        hashes = ranked_words["word"].to_numpy()
        codebook = vocabulary_df.sparkSession.sparkContext.broadcast(
            (np.sort(hashes), np.argsort(hashes))
        )
        return cls(codebook, len(hashes), num_buckets)

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """Map token hashes to codes: the rank for frequent words, otherwise the hash itself."""
        (ranked_hashes, ranks), (uniques, inverse) = self.codebook.value, factorise(
            hashes
        )
        indices = lookup_sorted(ranked_hashes, uniques)
        uniques[indices >= 0] = ranks[indices[indices >= 0]]
        return uniques[inverse]

    def pairs(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return bigrams as rows of context and token codes, and the text offsets. End-of-text is the first context."""
        hashes, offsets = hash_tokens(texts)
        codes = self.codes(hashes)
        return np.stack([np.roll(codes, 1), codes]), offsets

    def deal(self, bigrams: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Hash-partition the bigrams, yielding each non-empty bucket and its bigram indices in ascending order."""
        rarer_codes = np.maximum(bigrams[0], bigrams[1])
        keys = np.where(
            rarer_codes < NUM_TOP_WORDS,
            ~(bigrams[0] * NUM_TOP_WORDS + bigrams[1]),
            rarer_codes,
        )
        buckets = (mix64(keys) % self.buckets).astype(np.min_scalar_type(self.buckets))
        order = np.argsort(buckets, kind="stable")
        for indices in np.split(order, run_offsets(buckets[order]))[1:-1]:
            yield int(buckets[indices[0]]), indices

    def deliver(
        self, word_stats_df: DataFrame, requests_df: DataFrame
    ) -> tuple[Broadcast, DataFrame]:
        """Distribute word statistics ``(code, values)``, where ``values`` is an array of doubles, to the buckets.

        Returns a broadcast of the ranked words' serialized statistics, and one ``(bucket, parcel)`` row per bucket.
        ``parcel`` holds the statistics of the hashed words that the ``(bucket, code)`` rows of ``requests_df`` list.
        """
        frequent_df = map_batches(
            word_stats_df.filter(F.col("code") < HASHED_CODE_OFFSET),
            lambda rows: [([_serialize_word_stats(rows)],)],
            "parcel binary",
        )
        blocks = collect_arrow(frequent_df, self.ranked)["parcel"].to_pylist()

        def serialize_by_bucket(rows: pa.RecordBatch) -> Iterator[tuple]:
            for start, end in pairwise(run_offsets(rows["bucket"].to_numpy())):
                yield rows["bucket"][start : start + 1], [
                    _serialize_word_stats(rows[start:end])
                ]

        requested_stats_df = requests_df.distinct().join(
            word_stats_df.filter(F.col("code") >= HASHED_CODE_OFFSET), "code"
        )
        broadcast_stats = word_stats_df.sparkSession.sparkContext.broadcast(blocks)
        return broadcast_stats, map_groups(
            requested_stats_df,
            ["bucket"],
            serialize_by_bucket,
            "bucket int, parcel binary",
            order=["code"],
        )


class BucketVocabulary:
    """Lookup table of one bucket's word statistics from ``Layout.deliver``. Unknown words get ``default``."""

    def __init__(
        self, broadcast_stats: Broadcast, rare_block: bytes | None, default: np.ndarray
    ) -> None:
        rare_stats = (
            expanded(rare_block)
            if rare_block
            else np.empty((1 + len(default), 0), np.int64)
        )
        self._ranked = sum(
            _read_block_shape(block)[1] for block in broadcast_stats.value
        )
        self._codes = rare_stats[0].copy()
        self._values = np.empty((self._ranked + 1 + len(self._codes), len(default)))
        self._values[self._ranked], self._values[self._ranked + 1 :] = (
            default,
            rare_stats[1:].view(np.float64).T,
        )
        for ranked_stats in map(expanded, broadcast_stats.value):
            self._values[ranked_stats[0]] = ranked_stats[1:].view(np.float64).T

    def __len__(self) -> int:
        return len(self._values)

    def __getitem__(self, rows: np.ndarray) -> np.ndarray:
        return self._values.take(rows, axis=0)

    def rows(self, codes: np.ndarray) -> np.ndarray:
        """Map codes to row indices, with one row for all unknown words. Assumes known ranks are contiguous from 0."""
        rows = np.minimum(codes, self._ranked)
        is_hashed = codes >= HASHED_CODE_OFFSET
        rows[is_hashed] += 1 + lookup_sorted(self._codes, codes[is_hashed])
        return rows

    def knows(self, rows: np.ndarray) -> np.ndarray:
        """Return a mask of the row indices that belong to known words."""
        return rows != self._ranked


def repartition_round_robin(
    rows: DataFrame, num_groups: int, group_id: Column
) -> DataFrame:
    """Assign groups to partitions round-robin. They are CPU-heavy for their size, so coalescing would idle cores."""
    num_partitions = min(num_groups, get_num_partitions(rows.sparkSession))
    return rows.repartitionById(num_partitions, F.pmod(group_id, F.lit(num_partitions)))


def get_hashed_codes(codes: np.ndarray) -> np.ndarray:
    """Return the distinct codes that are hashes rather than ranks."""
    return factorise(codes[codes >= HASHED_CODE_OFFSET])[0]


def count_pairs(bigrams: np.ndarray) -> np.ndarray:
    """Return the sorted distinct bigrams with their counts as a third row. Existing counts are summed."""
    (contexts, context_indices), (words, word_indices) = factorise(
        bigrams[0]
    ), factorise(bigrams[1])
    keys = context_indices * len(words) + word_indices
    if len(bigrams) == 2:
        keys, counts = np.unique(keys, return_counts=True)
    else:
        order = np.argsort(keys, kind="stable")
        starts = run_offsets(keys[order])[:-1]
        keys = keys[order[starts]]
        counts = np.add.reduceat(bigrams[2, order], starts)
    return np.stack([contexts[keys // len(words)], words[keys % len(words)], counts])


def compress_matrix(matrix: np.ndarray) -> bytes:
    """Compress an int64 matrix into a block. Bytes are grouped by significance so small values compress well."""
    byte_planes = (
        np.ascontiguousarray(matrix, "<i8")
        .view(np.uint8)
        .reshape(*matrix.shape, 8)
        .transpose(0, 2, 1)
    )
    return np.array(matrix.shape, "<i4").tobytes() + pa.compress(
        byte_planes.copy().ravel(), "zstd", asbytes=True
    )


def expanded(block: bytes) -> np.ndarray:
    """Decompress a block written by ``compress_matrix``."""
    num_rows, num_cols = _read_block_shape(block)
    byte_planes = np.frombuffer(
        pa.decompress(block[8:], 8 * num_rows * num_cols, "zstd"), np.uint8
    ).reshape(num_rows, 8, num_cols)
    matrix = np.empty((num_rows, num_cols), "<i8")
    for byte_index in range(8):
        matrix.view(np.uint8)[:, byte_index::8] = byte_planes[:, byte_index]
    return matrix


def _read_block_shape(block: bytes) -> list[int]:
    return np.frombuffer(block, "<i4", 2).tolist()


def _serialize_word_stats(word_stats: pa.RecordBatch) -> bytes:
    values = (
        word_stats["values"]
        .flatten()
        .to_numpy()
        .view(np.int64)
        .reshape(word_stats.num_rows, -1)
    )
    return compress_matrix(np.vstack([word_stats["code"].to_numpy(), values.T]))
