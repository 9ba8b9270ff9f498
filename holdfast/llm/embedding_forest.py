"""Near-duplicate detection for embeddings, using a forest of random-projection spill trees."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.support.arrays import to_list_array, mix64, lengths_to_offsets
from holdfast.llm.support.batches import map_batches, checkpoint_and_free_shuffle
from holdfast.llm.support.components import (
    LINKS_SCHEMA,
    reduce_to_stars,
    with_component,
)
from holdfast.llm.support.documents import decode_nullable_id, encode_nullable_id
from holdfast.llm.support.groups import with_group_min
from holdfast.llm.support.tiles import (
    Tiles,
    count_common_keys,
    compare_in_tiles,
    mask_to_pairs,
)
from holdfast.operators.skew import salted_join

NUM_PROJECTIONS = 4096
# A cell id identifies a leaf. From high to low bits, it packs the tree index, vector dimension and node index.
_TREE_SHIFT, _DIMENSION_SHIFT = 52, 36
_IS_VALID_EMBEDDING = (
    "coalesce(forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    " AND exists(embedding, x -> x != 0), false)"
)


@dataclass(frozen=True)
class Forest:
    """A forest of spill trees in which each node splits unit vectors by a random hyperplane through the origin.

    A vector within ``spill`` standard deviations of the hyperplane is routed to both children. Projection
    directions are derived from the seed, so there is nothing to fit or broadcast, and the probability that two
    vectors share a leaf depends only on their angle, not on the rest of the data.
    """

    trees: int
    depth: int
    spill: float
    seed: int
    _pools: dict[int, np.ndarray] = field(default_factory=dict, repr=False)

    @classmethod
    def sized(
        cls,
        num_vectors: int,
        threshold: float,
        recall: float,
        leaf_size: int,
        spill: float,
        seed: int,
    ) -> "Forest":
        """Build a forest deep enough for ``leaf_size``, with enough trees to reach ``recall`` at the threshold."""
        normal = NormalDist()
        child_fraction = normal.cdf(spill)
        depth = max(
            1, math.ceil(math.log(leaf_size / max(num_vectors, 1), child_fraction))
        )
        midpoints = [
            abs(normal.inv_cdf((step + 0.5) / 1000)) * math.sqrt((1 + threshold) / 2)
            for step in range(1000)
        ]
        width = math.sqrt(max(1 - threshold, 0.001))
        separation_prob = sum(
            math.erfc((midpoint + spill) / width) for midpoint in midpoints
        ) / len(midpoints)
        miss_prob = max(1 - (1 - separation_prob) ** depth, 1e-9)
        return cls(math.ceil(math.log(1 - recall, miss_prob)), depth, spill, seed)

    def leaves(
        self, unit_vectors: np.ndarray, tree: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route the vectors through one tree and return the row index and cell id for every leaf reached."""
        directions = self._directions(unit_vectors.shape[1])
        rows = np.arange(len(unit_vectors))
        nodes = np.ones(len(unit_vectors), np.int64)
        cell_prefix = tree << _TREE_SHIFT | unit_vectors.shape[1] << _DIMENSION_SHIFT
        for _ in range(self.depth):
            projections = np.einsum(
                "ij,ij->i",
                unit_vectors[rows],
                directions[mix64(cell_prefix | nodes) % NUM_PROJECTIONS],
            )
            go_left = projections < self.spill
            go_right = projections >= -self.spill
            rows = np.append(rows[go_left], rows[go_right])
            nodes = np.append(2 * nodes[go_left], 2 * nodes[go_right] + 1)
        return rows, cell_prefix | nodes

    def _directions(self, dimension: int) -> np.ndarray:
        if dimension not in self._pools:
            self._pools.clear()
            self._pools[dimension] = np.random.default_rng(self.seed).standard_normal(
                (NUM_PROJECTIONS, dimension)
            )
        return self._pools[dimension]


def group_near_duplicate_vectors(
    vectors_df: DataFrame,
    *,
    threshold: float = 0.9,
    recall: float = 0.999,
    leaf_size: int = 512,
    spill: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Group ``(vec_id, embedding)`` rows into components linked by a cosine similarity of at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (number of other rows linked directly), ``component_id``
    (the minimum id in the component) and ``kept``. A pair at the threshold is found with probability ``recall``,
    and closer pairs with higher probability. Every link is verified in double precision. Identical vectors are
    deduplicated before indexing.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked. Neither are
    vectors of different dimensions. Duplicate rows link to each other, and null ids sort last. Other columns are
    ignored, and empty input returns no rows.
    """
    hashed_df = vectors_df.select(
        "vec_id", "embedding", F.xxhash64("embedding").alias("node")
    )
    valid_df = hashed_df.filter(_IS_VALID_EMBEDDING)
    distinct_df = checkpoint_and_free_shuffle(
        valid_df.groupBy("node").agg(
            F.first("embedding").alias("embedding"), F.count("*").alias("copies")
        )
    )
    forest = Forest.sized(
        distinct_df.count(), threshold, recall, leaf_size, spill, seed
    )
    cells_df = checkpoint_and_free_shuffle(
        map_batches(
            distinct_df,
            lambda batch: _assign_cells(batch, forest),
            _schema_with_cells(distinct_df),
        )
    )
    schema = f"{LINKS_SCHEMA}, n_links bigint"
    links_df = checkpoint_and_free_shuffle(
        compare_in_tiles(
            cells_df,
            lambda tiles: _find_cosine_links(tiles, forest, threshold),
            schema,
            2 * leaf_size,
        )
    )

    duplicate_links_df = distinct_df.select(
        "node", (F.col("copies") - 1).alias("n_links")
    )
    degrees_df = (
        links_df.select("node", "n_links")
        .union(duplicate_links_df)
        .filter("n_links > 0")
    )
    degrees_df = degrees_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    members_df = salted_join(
        checkpoint_and_free_shuffle(
            valid_df.select(encode_nullable_id("vec_id").alias("id"), "node")
        ),
        degrees_df,
        ["node"],
        "left",
    )
    components_df = with_component(
        checkpoint_and_free_shuffle(members_df),
        links_df.filter("node != parent").select("node", "parent"),
    )
    grouped_df = with_group_min(components_df, "component", ["id"]).select(
        decode_nullable_id("id").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        decode_nullable_id("least.id").alias("component_id"),
    )
    invalid_df = hashed_df.filter(f"NOT {_IS_VALID_EMBEDDING}").select(
        "vec_id", F.lit(0), "vec_id"
    )
    return grouped_df.union(invalid_df).withColumn(
        "kept", F.expr("vec_id <=> component_id")
    )


def _schema_with_cells(df: DataFrame) -> str:
    return ", ".join(
        [*(f"{name} {dtype}" for name, dtype in df.dtypes), "cells array<bigint>"]
    )


def _normalize_embeddings(embeddings: pa.Array) -> np.ndarray:
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _assign_cells(batch: pa.RecordBatch, forest: Forest) -> Iterator[tuple]:
    dimensions = batch["embedding"].value_lengths().to_numpy()
    for dimension in np.unique(dimensions):
        dimension_batch = batch.filter(dimensions == dimension)
        unit_vectors = _normalize_embeddings(dimension_batch["embedding"])
        rows, cells = np.concatenate(
            [forest.leaves(unit_vectors, tree) for tree in range(forest.trees)], axis=1
        )
        yield *dimension_batch.columns, to_list_array(
            cells[np.argsort(rows, kind="stable")],
            lengths_to_offsets(np.bincount(rows)),
        )


def _find_cosine_links(
    tiles: Tiles, forest: Forest, threshold: float
) -> Iterator[tuple]:
    """Yield each tile's link counts and a spanning set of its links. A pair counts only in its first shared leaf."""
    cells, nodes, copies = (
        tiles.rows[name].to_numpy() for name in ("cell", "node", "copies")
    )
    for tile, left, right in tiles.each():
        unit_vectors = _normalize_embeddings(tiles.rows["embedding"][tile])
        cell = int(cells[tile.start])
        src, dst = mask_to_pairs(
            unit_vectors[left] @ unit_vectors[right].T >= threshold, right
        )
        for tree in range((cell >> _TREE_SHIFT) + 1):
            if len(src):
                is_new = ~_shares_earlier_leaf(
                    forest, tree, cell, unit_vectors, src, dst
                )
                src, dst = src[is_new], dst[is_new]
        if len(src):
            tile_nodes, weights = nodes[tile], copies[tile]
            degrees = np.bincount(
                np.append(src, dst), weights[np.append(dst, src)], len(tile_nodes)
            ).astype(np.int64)
            yield tile_nodes[degrees > 0], tile_nodes[degrees > 0], degrees[degrees > 0]
            children, parents = reduce_to_stars(src, dst)
            yield tile_nodes[children], tile_nodes[parents], np.zeros(
                len(children), np.int64
            )


def _shares_earlier_leaf(
    forest: Forest,
    tree: int,
    cell: int,
    unit_vectors: np.ndarray,
    src: np.ndarray,
    dst: np.ndarray,
) -> np.ndarray:
    is_endpoint = np.bincount(np.append(src, dst), minlength=len(unit_vectors)) > 0
    dense_index = np.cumsum(is_endpoint) - 1
    rows, cells = forest.leaves(unit_vectors[is_endpoint], tree)
    shared_counts = count_common_keys(
        rows[cells < cell],
        cells[cells < cell],
        dense_index[-1] + 1,
        slice(None),
        slice(None),
    )
    return shared_counts[dense_index[src], dense_index[dst]] > 0
