"""Vectorised word splitting for batches of texts, with words represented as byte offsets and 64-bit hashes."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.support.arrays import (
    from_binary_array,
    mix64,
    lengths_to_offsets,
    owners,
    concat_ranges,
)

SPACE, LINE_FEED = b" \n"
_LANE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_HASH_BASE = 0x9FB21C651E98DF25


def concat_with_delimiters(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each text in ``before`` and ``after``, and return the concatenated bytes and per-text offsets."""
    prefix, suffix, separator = (
        pa.scalar(part, texts.type) for part in (before, after, b"")
    )
    return from_binary_array(
        pc.binary_join_element_wise(prefix, texts, suffix, separator), np.uint8
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each byte span, reading eight bytes at a time."""
    lanes = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    hashes = (
        mix64(lanes[starts] & _LANE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _HASH_BASE
    )
    long_spans = np.flatnonzero(lengths > 8)
    extra_lane_counts = (lengths[long_spans] - 1) >> 3
    span_idx = np.repeat(long_spans, extra_lane_counts)
    lane_offsets = 8 * concat_ranges(1, extra_lane_counts)
    extra_lanes = (
        lanes[starts[span_idx] + lane_offsets]
        & _LANE_MASKS[np.minimum(lengths[span_idx] - lane_offsets, 8)]
    )
    np.add.at(hashes, span_idx, mix64(extra_lanes ^ mix64(lane_offsets)))
    return hashes


def join_with_spaces(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> bytes:
    """Concatenate the bytes of the given words, appending one space to each."""
    joined = data[concat_ranges(starts, lengths + 1)]
    joined[lengths_to_offsets(lengths + 1)[1:] - 1] = SPACE
    return joined.tobytes()


@dataclass
class Words:
    """A batch of texts split on ASCII whitespace, with words indexed across the whole batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains words ``bounds[t]`` to ``bounds[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, *, fold_case: bool = False) -> "Words":
        """Split binary texts into words. ``fold_case`` lowercases ASCII letters only."""
        data, offsets = concat_with_delimiters(texts, after=b"\n")
        if fold_case:
            data = np.frombuffer(data.tobytes().lower(), np.uint8)
        in_word = (data != SPACE) & ((data < 0x09) | (data > 0x0D))
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each word in bytes."""
        return self.ends - self.starts

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        return hash_spans(self.data, self.starts, self.lengths)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def run_hashes(self, start_words: np.ndarray, end_words: np.ndarray) -> np.ndarray:
        """Hash each word range ``[start, end)``. The hash is independent of position and whitespace."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64(
            (prefix_sums[end_words] - prefix_sums[start_words])
            * inverse_powers[start_words]
        )

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start word and end word (exclusive) of every shingle of ``size`` words.

        A non-empty text with fewer than ``size`` words yields a single shingle.
        """
        word_counts = np.diff(self.bounds)
        shingle_counts = np.where(
            word_counts > size, word_counts - size + 1, np.minimum(word_counts, 1)
        )
        text_idx = owners(lengths_to_offsets(shingle_counts))
        start_words = concat_ranges(self.bounds[:-1], shingle_counts)
        return (
            text_idx,
            start_words,
            np.minimum(start_words + size, self.bounds[1:][text_idx]),
        )

    def minimisers(
        self, window_size: int, shingle_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word of every sliding window within a text, and the start word of its minimiser.

        The minimiser is the window's leftmost shingle with the smallest hash, so identical windows have it
        at the same relative position. Both sizes are in words, and both arrays are in ascending order.
        """
        start_words = np.arange(len(self.starts) - shingle_size + 1)
        min_keys = (
            self.run_hashes(start_words, start_words + shingle_size) << 32
        ) | start_words.astype(np.uint64)
        covered = 1
        num_candidates = window_size - shingle_size + 1
        while covered < num_candidates:
            step = min(covered, num_candidates - covered)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            covered = covered + step
        window_starts = concat_ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - window_size + 1, 0)
        )
        return window_starts, (min_keys[window_starts] & 0xFFFFFFFF).astype(np.int64)

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        powers = np.full(len(self.starts), _HASH_BASE, np.uint64).cumprod()
        inverse_powers = np.full(
            len(self.starts) + 1, pow(_HASH_BASE, -1, 1 << 64), np.uint64
        ).cumprod()
        return (
            np.cumulative_sum(self.hashes * powers, include_initial=True),
            inverse_powers,
        )
