"""Tiled all-pairs comparison within cells, without materialising a row per pair or creating large groups.

Each cell (such as a tree leaf or hash bucket) is split into blocks of bounded size, and each pair of blocks
forms a tile. Every pair of members is compared in exactly one tile, and skewed cells spread across the cluster.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.support.arrays import (
    owners,
    slice_by_size,
    concat_ranges,
    row_sums,
    run_offsets,
)
from holdfast.llm.support.batches import map_groups
from holdfast.operators.skew import salted_join

PAIR_BATCH_SIZE = 1 << 18
KEY_BATCH_SIZE = 2048


@dataclass(frozen=True)
class Tiles:
    """A batch of complete tiles. Tile ``t`` spans the rows from ``offsets[t]`` to ``offsets[t + 1]``.

    Its first ``left_rows[t]`` rows are compared with the rest, or with each other if the tile is ``diagonal``.
    """

    rows: pa.RecordBatch
    offsets: np.ndarray
    left_rows: np.ndarray
    diagonal: np.ndarray

    def each(self) -> Iterator[tuple[slice, slice, slice]]:
        """Yield each tile's row slice, plus its left and right slices relative to the start of the tile."""
        boundaries = self.offsets.tolist()
        for tile, num_left, is_diagonal in zip(
            map(slice, boundaries, boundaries[1:]),
            self.left_rows,
            self.diagonal,
            strict=True,
        ):
            yield tile, slice(0, num_left), slice(0 if is_diagonal else num_left, None)

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of all pairs to compare, in chunks of bounded size."""
        row_indices = np.arange(self.rows.num_rows)
        tile_indices = owners(self.offsets)
        left_ends = (self.offsets[:-1] + self.left_rows)[tile_indices]
        right_starts = np.where(self.diagonal[tile_indices], row_indices + 1, left_ends)
        pair_counts = np.where(
            row_indices < left_ends, self.offsets[1:][tile_indices] - right_starts, 0
        )
        for chunk in slice_by_size(pair_counts, PAIR_BATCH_SIZE):
            yield np.repeat(row_indices[chunk], pair_counts[chunk]), concat_ranges(
                right_starts[chunk], pair_counts[chunk]
            )


def compare_in_tiles(
    nodes: DataFrame,
    kernel: Callable[[Tiles], Iterable[Sequence]],
    schema: str,
    block_rows: int,
) -> DataFrame:
    """Apply a kernel to every tile of a materialised DataFrame of nodes.

    ``nodes`` has one row per ``node``, with a ``cells`` array and the payload columns that the kernel compares.
    The payload is only replicated to cells with more than one member.
    """
    members = nodes.select(F.explode("cells").alias("cell"), "node")
    shared_cells = members.groupBy("cell").count().filter("count > 1")
    block_counts = shared_cells.select(
        "cell", F.ceil(F.col("count") / block_rows).alias("blocks")
    )
    joined = salted_join(members, block_counts, ["cell"]).join(
        nodes.drop("cells"), "node"
    )
    replicated = joined.selectExpr(
        "*",
        "pmod(xxhash64(node), blocks) AS block",
        "explode(sequence(0, blocks - 1)) AS other",
    )
    tiled = replicated.withColumn(
        "tile", F.expr("least(block, other) * blocks + greatest(block, other)")
    ).drop("blocks")

    def process_tiles(batch: pa.RecordBatch) -> Iterable[Sequence]:
        cell, tile, block, other_block = (
            batch[name].to_numpy() for name in ("cell", "tile", "block", "other")
        )
        offsets = run_offsets(cell, tile)
        return kernel(
            Tiles(
                batch,
                offsets,
                row_sums(block <= other_block, offsets),
                (block == other_block)[offsets[:-1]],
            )
        )

    return map_groups(tiled, ["cell", "tile"], process_tiles, schema, order=["block"])


def mask_to_pairs(mask: np.ndarray, right: slice) -> tuple[np.ndarray, np.ndarray]:
    """Convert a left-by-right mask to unique pairs of tile-relative row indices."""
    left_indices, right_indices = np.nonzero(mask)
    right_indices = right_indices + right.start
    return (
        left_indices[left_indices < right_indices],
        right_indices[left_indices < right_indices],
    )


def count_common_keys(
    rows: np.ndarray, keys: np.ndarray, num_sets: int, left: slice, right: slice
) -> np.ndarray:
    """Count the keys each left set shares with each other right set. Sets are given as (row, key) pairs."""
    _, key_indices, key_counts = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    is_shared = key_counts > 1
    rows = rows[is_shared[key_indices]]
    key_indices = (np.cumsum(is_shared) - 1)[key_indices[is_shared[key_indices]]]
    intersection_sizes = np.zeros(
        (len(range(num_sets)[left]), len(range(num_sets)[right]))
    )
    num_shared_keys = int(is_shared.sum())
    for start in range(0, num_shared_keys, KEY_BATCH_SIZE):
        incidence = np.zeros(
            (num_sets, min(KEY_BATCH_SIZE, num_shared_keys - start)), np.float32
        )
        in_batch = (key_indices >= start) & (key_indices < start + KEY_BATCH_SIZE)
        incidence[rows[in_batch], key_indices[in_batch] - start] = 1
        intersection_sizes += incidence[left] @ incidence[right].T
    return intersection_sizes
