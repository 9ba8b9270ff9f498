"""Compact document fingerprints: b-bit one-permutation MinHash with optimal densification.

Based on Li, Owen and Zhang, "One Permutation Hashing" (2012), Shrivastava, "Optimal Densification for Fast
and Accurate Minwise Hashing" (2017), and Li and König, "b-Bit Minwise Hashing" (2010).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.llm.support.arrays import matrix_to_list_array, mix64
from holdfast.llm.support.batches import map_text_column
from holdfast.llm.support.words import Words

_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class OnePermutationMinHash:
    """MinHash fingerprints of ``bins`` values of ``bits`` bits each, for estimating Jaccard similarity of shingles.

    All public methods return column expressions, so they need no shuffle and depend on no other column or row.
    Duplicate rows get identical values, and empty input stays empty.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8, 16, 32) or self.bins * self.bits % 64:
            raise ValueError(
                "bits must be a power of two up to 32, and bins * bits a multiple of 64"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the fingerprint of the full text, of any length, packed into an array of 64-bit integers.

        Shingles are word n-grams with ASCII letters lowercased. A text shorter than ``shingle_words`` is a single
        shingle. Texts that are null or contain no words share one fingerprint, distinct from all others.
        """
        return map_text_column(text, self._packed, "array<bigint>")

    def similarity(self, left: Column | str, right: Column | str) -> Column:
        """Estimate Jaccard similarity in [0, 1] as the fraction of matching bins, corrected for b-bit collisions."""
        low_bit_mask = F.lit(
            sum(1 << shift for shift in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        )

        def count_mismatches(left_word: Column, right_word: Column) -> Column:
            diff_bits = left_word.bitwiseXOR(right_word)
            for step in range(self.bits.bit_length() - 1):
                diff_bits = diff_bits.bitwiseOR(
                    F.shiftrightunsigned(diff_bits, 1 << step)
                )
            return F.bit_count(diff_bits.bitwiseAND(low_bit_mask))

        mismatches = F.aggregate(
            F.zip_with(left, right, count_mismatches), F.lit(0), lambda acc, x: acc + x
        )
        estimate = 1 - mismatches / (self.bins * (1 - 0.5**self.bits))
        return F.when(estimate < 0, 0.0).otherwise(estimate)

    @staticmethod
    def as_hex(fingerprint: Column | str) -> Column:
        """Format a fingerprint as a lowercase hexadecimal string."""
        return F.lower(
            F.array_join(
                F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0")), ""
            )
        )

    def _packed(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts, fold_case=True)
        text_indices, starts, ends = words.shingles(self.shingle_words)
        hashes = words.run_hashes(starts, ends)
        min_hashes = np.full(len(texts) * self.bins, _EMPTY_BIN)
        np.minimum.at(
            min_hashes,
            text_indices * self.bins + (hashes % self.bins).astype(np.int64),
            hashes >> 1,
        )
        # Rehash with the bin index so that bins densified from the same value don't all collide in their low bits.
        values = mix64(
            self._densified(min_hashes.reshape(-1, self.bins))
            ^ mix64(np.arange(self.bins))
        )
        bit_fields = (values & (1 << self.bits) - 1).reshape(
            len(texts), -1, 64 // self.bits
        )
        packed = np.bitwise_or.reduce(
            bit_fields << np.arange(0, 64, self.bits, dtype=np.uint64), axis=2
        )
        return matrix_to_list_array(packed.view(np.int64))

    def _densified(self, min_hashes: np.ndarray) -> np.ndarray:
        """Fill each empty bin from the first non-empty bin in its own pseudorandom probe sequence."""
        densified = min_hashes.copy()
        is_empty = min_hashes == _EMPTY_BIN
        rows, bins = np.nonzero(is_empty & ~is_empty.all(axis=1, keepdims=True))
        probes = mix64(np.arange(self.bins))
        while len(rows):
            probes = mix64(probes)
            densified[rows, bins] = probed_values = min_hashes[
                rows, (probes % self.bins)[bins]
            ]
            rows = rows[probed_values == _EMPTY_BIN]
            bins = bins[probed_values == _EMPTY_BIN]
        return densified
