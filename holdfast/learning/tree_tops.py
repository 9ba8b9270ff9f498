"""Truncate a fitted random forest to a maximum depth.

A split does not depend on the levels below it, so a shallower forest can be derived from a deeper one without training.
"""

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.sql import SparkSession

from holdfast.session import materialise
from holdfast.sources.folders import resolve_output_folder


def truncate_forest(spark: SparkSession, forest: Model, max_depth: int) -> Model:
    """Return the forest truncated to ``max_depth`` by saving it, pruning its trees on the executors and reloading it."""
    temp_dir = resolve_output_folder(spark, None, "tree-tops")
    try:
        forest.save(temp_dir.path)
        saved_df = spark.read.parquet(temp_dir.locate("data"))
        nodes_df = saved_df.select("treeID", "nodeData.*")
        truncated_df = nodes_df.groupBy("treeID").applyInArrow(
            lambda tree: _truncate_tree(tree, max_depth), nodes_df.schema
        )
        nested_df = truncated_df.selectExpr(
            "treeID", f"struct({', '.join(nodes_df.columns[1:])}) AS nodeData"
        )
        materialise(nested_df).write.mode("overwrite").parquet(temp_dir.locate("data"))
        return type(forest).load(temp_dir.path)
    finally:
        temp_dir.delete("")


def _truncate_tree(tree: pa.Table, max_depth: int) -> pa.Table:
    """Truncate one tree and renumber its nodes. As in Spark ML, sibling leaves with the same prediction are merged."""
    nodes = tree.sort_by("id")
    left, right, prediction = (
        nodes[name].to_numpy().copy()
        for name in ("leftChild", "rightChild", "prediction")
    )
    parents_by_level, level_ids = [], np.array([0])
    for _ in range(max_depth):
        parents_by_level.append(parents := level_ids[left[level_ids] >= 0])
        level_ids = np.concatenate([left[parents], right[parents]])
    is_split = np.zeros(len(nodes), bool)
    for parents in reversed(parents_by_level):
        left_ids = left[parents]
        right_ids = right[parents]
        is_split[parents] = (
            is_split[left_ids]
            | is_split[right_ids]
            | (prediction[left_ids] != prediction[right_ids])
        )
        prediction[parents] = np.where(
            is_split[parents], prediction[parents], prediction[left_ids]
        )
    retained_ids = np.sort(np.concatenate([[0], left[is_split], right[is_split]]))
    columns = dict(
        zip(nodes.column_names, nodes.take(retained_ids).columns, strict=True)
    )
    for name, children in (("leftChild", left), ("rightChild", right)):
        columns[name] = np.where(
            is_split[retained_ids],
            np.searchsorted(retained_ids, children[retained_ids]),
            -1,
        )
    return pa.table(
        columns
        | {"id": np.arange(len(retained_ids)), "prediction": prediction[retained_ids]},
        nodes.schema,
    )
