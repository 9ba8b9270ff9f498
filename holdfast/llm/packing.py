"""Pack documents into training sequences of several lengths, grouped into cost-balanced steps."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.support.arrays import (
    to_binary_array,
    lengths_to_offsets,
    owners,
    row_sums,
)
from holdfast.llm.support.batches import map_partitions, text_slices, encode_utf8
from holdfast.llm.support.tokenizer import Tokenizer
from holdfast.operators.frames import get_num_partitions

PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "window bigint, step_id bigint, ids binary"
)
_SHARD_SHIFT = 32


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing.

    ``tiers`` lists the context sizes in ascending order. A step holds sequences of one tier, totalling
    ``step_tokens`` tokens. Where possible, packing avoids gaps and split remainders shorter than ``min_piece``
    tokens. Documents are hash-partitioned into shards of about ``shard_documents`` documents, and a task
    buffers about ``pool_tokens`` tokens of a shard at a time.
    """

    tiers: tuple[int, ...] = (256, 512, 1024, 2048)
    step_tokens: int = 32_768
    min_piece: int = 16
    shard_documents: int = 1536
    pool_tokens: int = 4_000_000

    def __post_init__(self) -> None:
        if (
            list(self.tiers) != sorted(set(self.tiers))
            or not 0 < self.tiers[0] <= self.tiers[-1] <= self.step_tokens
        ):
            raise ValueError("tiers must be positive, ascend, and fit into a step")

    def tier_of(self, lengths: np.ndarray | int) -> np.ndarray:
        """Return the smallest context size that fits each length."""
        return np.take(self.tiers, np.searchsorted(self.tiers, lengths))


class Piece(NamedTuple):
    """A slice of ``length`` tokens from a document, beginning at token offset ``start``."""

    document: int
    start: int
    length: int


class _Document(NamedTuple):
    shard: int
    doc_id: int | None
    ids: np.ndarray


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    eos_id: int,
    config: PackingConfig | None = None,
) -> DataFrame:
    """Tokenize and pack documents, returning one ``PIECES_SCHEMA`` row per document piece.

    A document is encoded as its token ids followed by ``eos_id``, and every token belongs to exactly one piece.
    ``ids`` holds the tokens as little-endian unsigned 32-bit integers. A piece starts at ``offset`` in its
    sequence, whose context size is ``window``. All sequences are exactly full, except the last of each pool.
    Sequence and step ids are unique but not consecutive.

    Null text is treated as empty. Every row is packed, including very long rows, duplicates and rows with a null
    id. Other columns are ignored, and empty input returns no rows. Texts are shuffled once and sorted by a hash
    that also breaks length ties, so the result does not depend on the input partitioning.
    """
    config = config or PackingConfig()
    num_shards = max(1, math.ceil(docs.count() / config.shard_documents))
    doc_hash = F.xxhash64("doc_id", "text")
    sharded_df = docs.select(
        "doc_id",
        encode_utf8("text").alias("text"),
        doc_hash.alias("draw"),
        F.pmod(doc_hash, num_shards).alias("shard"),
    )
    num_partitions = min(num_shards, get_num_partitions(docs.sparkSession))
    partitioned_df = sharded_df.repartitionById(
        num_partitions, F.col("shard").cast("int")
    ).sortWithinPartitions("shard", "draw")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for shard, documents in groupby(
            _tokenize_documents(batches, tokenizer, eos_id), attrgetter("shard")
        ):
            base_id = shard << _SHARD_SHIFT
            for pool in _pools(documents, config.pool_tokens):
                sequences = plan_sequences(
                    [len(document.ids) for document in pool], config
                )
                yield _columns(pool, sequences, base_id, config)
                base_id += len(sequences)

    return map_partitions(partitioned_df, pack_partition, PIECES_SCHEMA)


def plan_sequences(lengths: Iterable[int], config: PackingConfig) -> list[list[Piece]]:
    """Pack documents of the given lengths into sequences, starting with the largest tier.

    A long document is first split into full windows, and its remainder goes to the smallest tier that fits it.
    The longest pending piece starts each new sequence, and the remaining gap is filled with shorter pieces.
    """
    max_window = config.tiers[-1]
    sequences = []
    pending = _PendingPieces(config)
    for doc_idx, length in enumerate(lengths):
        remainder_start = length - length % max_window
        sequences += [
            [Piece(doc_idx, start, max_window)]
            for start in range(0, remainder_start, max_window)
        ]
        pending.put(Piece(doc_idx, remainder_start, length - remainder_start))
    while pending:
        sequence = [pending.take_longest()]
        gap = int(config.tier_of(sequence[0].length)) - sequence[0].length
        while gap and pending:
            sequence.append(pending.take_filler(gap))
            gap -= sequence[-1].length
        sequences.append(sequence)
    return sequences


def assign_balanced_steps(
    windows: np.ndarray, costs: np.ndarray, step_tokens: int
) -> np.ndarray:
    """Return the step id of each sequence, assigned in snake order by cost to balance the steps of each tier.

    If a tier does not divide evenly into steps, its cheapest sequences form a final partial step.
    """
    step_ids = np.empty(len(windows), np.int64)
    next_step_id = 0
    for window in np.unique(windows):
        sequence_idx = np.flatnonzero(windows == window)
        sequence_idx = sequence_idx[np.argsort(-costs[sequence_idx], kind="stable")]
        step_size = step_tokens // window
        assignments = np.tile(np.arange(len(sequence_idx) // step_size), (step_size, 1))
        assignments[1::2] = assignments[1::2, ::-1]
        step_ids[sequence_idx] = next_step_id + np.append(
            assignments, np.full(len(sequence_idx) % step_size, assignments.shape[1])
        )
        next_step_id = step_ids[sequence_idx].max() + 1
    return step_ids


class _PendingPieces:
    """Pieces from all tiers that are not yet assigned to a sequence, indexed by length."""

    def __init__(self, config: PackingConfig) -> None:
        self.min_piece = config.min_piece
        self.stacks: list[list[Piece]] = [[] for _ in range(config.tiers[-1] + 1)]
        self.counts = np.zeros(len(self.stacks), np.int32)

    def __bool__(self) -> bool:
        return bool(self.counts.any())

    def put(self, piece: Piece) -> None:
        if piece.length:
            self.stacks[piece.length].append(piece)
            self.counts[piece.length] += 1

    def take_longest(self) -> Piece:
        return self._take(np.flatnonzero(self.counts)[-1])

    def take_filler(self, gap: int) -> Piece:
        """Remove and return the best piece for a gap.

        Prefer an exact fit, then one of a pair that fits exactly, then the longest piece that leaves at least
        ``min_piece`` tokens free. Otherwise take another piece, splitting it to fit if needed.
        """
        if self.counts[gap]:
            return self._take(gap)
        lengths = np.flatnonzero(self.counts)
        fitting_lengths = lengths[lengths < gap]
        paired_lengths = fitting_lengths[
            self.counts[gap - fitting_lengths] > (2 * fitting_lengths == gap)
        ]
        for candidates in (
            paired_lengths,
            fitting_lengths[fitting_lengths <= gap - self.min_piece],
        ):
            if len(candidates):
                return self._take(candidates[-1])
        piece = self._take(
            lengths[
                min(np.searchsorted(lengths, gap + self.min_piece), len(lengths) - 1)
            ]
        )
        used_tokens = min(gap, piece.length)
        self.put(
            Piece(piece.document, piece.start + used_tokens, piece.length - used_tokens)
        )
        return piece._replace(length=used_tokens)

    def _take(self, length: int) -> Piece:
        self.counts[length] -= 1
        return self.stacks[length].pop()


def _tokenize_documents(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer, eos_id: int
) -> Iterator[_Document]:
    for batch in chain.from_iterable(map(text_slices, batches)):
        token_ids, offsets = tokenizer.encode(batch["text"])
        tokens_with_eos = np.split(
            np.insert(token_ids, offsets[1:], eos_id),
            (offsets + np.arange(len(offsets)))[1:-1],
        )
        yield from map(
            _Document,
            batch["shard"].to_pylist(),
            batch["doc_id"].to_pylist(),
            tokens_with_eos,
        )


def _pools(
    documents: Iterable[_Document], pool_tokens: int
) -> Iterator[list[_Document]]:
    pool, num_tokens = [], 0
    for document in documents:
        if num_tokens >= pool_tokens:
            yield pool
            pool, num_tokens = [], 0
        pool.append(document)
        num_tokens += len(document.ids)
    yield pool


def _columns(
    pool: list[_Document],
    sequences: list[list[Piece]],
    base_id: int,
    config: PackingConfig,
) -> tuple:
    pieces = [piece for sequence in sequences for piece in sequence]
    doc_idx, starts, lengths = np.array(pieces, np.int64).T
    sequence_offsets = lengths_to_offsets(
        np.array([len(sequence) for sequence in sequences])
    )
    token_offsets = lengths_to_offsets(lengths)
    sequence_idx = owners(sequence_offsets)
    windows = config.tier_of(row_sums(lengths, sequence_offsets))
    # Attention does not cross piece boundaries, so a sequence's cost is the sum of its squared piece lengths.
    step_ids = assign_balanced_steps(
        windows, row_sums(lengths**2, sequence_offsets), config.step_tokens
    )
    token_ids = np.concatenate(
        [
            pool[piece.document].ids[piece.start : piece.start + piece.length]
            for piece in pieces
        ]
    )
    return (
        pa.array([document.doc_id for document in pool], pa.int64()).take(doc_idx),
        starts,
        lengths,
        np.array([len(document.ids) for document in pool])[doc_idx],
        base_id + sequence_idx,
        token_offsets[:-1] - token_offsets[sequence_offsets[sequence_idx]],
        windows[sequence_idx],
        base_id + step_ids[sequence_idx],
        to_binary_array(token_ids.astype("<u4"), token_offsets),
    )
