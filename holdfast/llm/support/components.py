"""Distributed connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The small-star step merges
a whole batch of edges rather than one neighbourhood at a time, so graphs of duplicates converge in a few
iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.support.batches import map_groups, checkpoint_and_free_shuffle
from holdfast.operators.skew import salted_join

LINKS_SCHEMA = "node bigint, parent bigint"


def reduce_to_stars(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to one per non-root node, pointing to the smallest node in its component."""
    nodes, edges = np.unique(np.stack([src, dst]), return_inverse=True)
    root = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(root, np.maximum(*edges), np.minimum(*edges))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_child = nodes[root] != nodes
    return nodes[is_child], nodes[root[is_child]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Given ``(node, parent)`` edges, return one row per node with its component's smallest node as ``parent``.

    The root nodes themselves are omitted. The edge count never grows, and each iteration is checkpointed.
    """

    def reduce_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        yield reduce_to_stars(batch["node"].to_numpy(), batch["parent"].to_numpy())

    while True:
        edges = checkpoint_and_free_shuffle(
            map_groups(edges, ["node"], reduce_batch, LINKS_SCHEMA)
        )
        endpoints = edges.selectExpr(
            "stack(2, node, parent, parent, NULL) AS (parent, above)"
        )
        degrees = endpoints.groupBy("parent").agg(
            F.min("above").alias("above"), F.count("*").alias("degree")
        )
        inner_nodes = checkpoint_and_free_shuffle(
            degrees.filter("degree > 1 AND above IS NOT NULL").drop("degree")
        )
        if inner_nodes.isEmpty():
            return edges
        with_grandparents = salted_join(edges, inner_nodes, ["parent"], "left")
        edges = with_grandparents.select(
            "node", F.coalesce("above", "parent").alias("parent")
        )


def with_component(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node`` and checkpoint the result. Any number of rows may share a node."""
    labelled = salted_join(df, connected_components(edges), ["node"], "left")
    return checkpoint_and_free_shuffle(
        labelled.select(*df.columns, F.coalesce("parent", "node").alias("component"))
    )
