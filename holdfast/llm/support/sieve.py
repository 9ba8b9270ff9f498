"""A size-bounded Bloom filter over 64-bit hashes, used to drop irrelevant rows before a shuffle.

There are no false negatives. Beyond a few keys per slot the false positive rate rises, which costs time and
disk space but does not affect results. On clusters with enough memory, set the session config
``holdfast.sieve.slots`` to a larger power of two to raise the size limit of the filters used in kernels.
"""

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.support.batches import checkpoint_and_free_shuffle
from holdfast.operators.frames import collect_arrow

KERNEL_SLOTS = 1 << 23
JOINED_SLOTS = 1 << 20
# A key's low bits select a 64-bit slot. The 6-bit field at each of these shifts selects one bit in that slot.
_HASH_SHIFTS = (40, 46, 52)


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter broadcast as an array of 8-byte slots, for use inside kernels."""

    slots: Broadcast
    is_empty: bool

    @classmethod
    def of(cls, keys: DataFrame) -> "Sieve":
        """Build a filter from the ``key`` column, using a smaller array when there are few keys."""
        max_slots = int(
            keys.sparkSession.conf.get("holdfast.sieve.slots", str(KERNEL_SLOTS))
        )
        used_slots = collect_arrow(_build_bloom_slots(keys, max_slots), max_slots)
        slots = np.zeros(
            min(max_slots, 1 << used_slots.num_rows.bit_length()), np.int64
        )
        np.bitwise_or.at(
            slots,
            used_slots["_slot"].to_numpy() % len(slots),
            used_slots["_bits"].to_numpy(),
        )
        return cls(
            keys.sparkSession.sparkContext.broadcast(slots.view(np.uint64)),
            not used_slots.num_rows,
        )

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the keys that may be in the filter. Keys must be unsigned."""
        bits = self.slots.value[keys & (len(self.slots.value) - 1)]
        return np.logical_and.reduce(
            [bits >> (keys >> shift & 63) & 1 for shift in _HASH_SHIFTS]
        )


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``key`` may be in ``keys`` and those whose ``key`` definitely is not."""
    slots = F.broadcast(
        checkpoint_and_free_shuffle(_build_bloom_slots(keys, JOINED_SLOTS))
    )
    probed = df.withColumn("_slot", F.pmod("key", F.lit(JOINED_SLOTS))).join(
        slots, "_slot", "left"
    )
    might_contain = F.expr(f"(({_bloom_mask_expr()}) & ~coalesce(_bits, 0L)) = 0")
    return probed.filter(might_contain).select(*df.columns), probed.filter(
        ~might_contain
    ).select(*df.columns)


def _build_bloom_slots(keys: DataFrame, num_slots: int) -> DataFrame:
    return keys.groupBy(F.pmod("key", F.lit(num_slots)).alias("_slot")).agg(
        F.expr(f"bit_or({_bloom_mask_expr()}) AS _bits")
    )


def _bloom_mask_expr() -> str:
    return " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _HASH_SHIFTS
    )
