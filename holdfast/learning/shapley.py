"""Shapley value (TreeSHAP) explanations for tree ensembles, computed from the nodes exported by Spark ML."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from holdfast.learning.blocks import Block, CategoryLookup, sigmoid
from holdfast.learning.encoding import Encoding

# A row goes to the right child when its value in the design column exceeds the threshold. Leaves point to themselves.
NODE_DTYPE = np.dtype(
    [
        ("column", "i4"),
        ("threshold", "f8"),
        ("children", "i4", 2),
        ("value", "f8"),
        ("cover", "f8"),
    ]
)
# Rows are deduplicated by split pattern in subtrees of at most POOLED_SPLITS splits, provided that those splits and
# the variables on the path to the subtree fit in POOLED_BITS bits.
POOLED_SPLITS = 7
POOLED_BITS = 16


@dataclass(frozen=True)
class ShapleyExplainer:
    """A model that outputs each variable's Shapley value, followed by the base value and the prediction."""

    trees: Broadcast
    encoding: Encoding
    log_odds: bool

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        exported: DataFrame | None,
        factors: Sequence[float],
        encoding: Encoding,
        *,
        log_odds: bool,
    ) -> "ShapleyExplainer":
        """Build an explainer from exported tree nodes, scaling each tree's values by its entry in ``factors``.

        The nodes are safe to collect and broadcast because they are no larger than the model itself.
        """
        nodes, roots = np.zeros(0, NODE_DTYPE), []
        if exported is not None:
            nodes_pdf = (
                exported.toArrow()
                .sort_by([("tree", "ascending"), ("id", "ascending")])
                .to_pandas()
            )
            nodes = np.zeros(len(nodes_pdf), NODE_DTYPE)
            node_ids = nodes_pdf[["id"]].to_numpy()
            roots = np.flatnonzero(node_ids == 0)
            children = np.maximum(
                nodes_pdf[["leftChild", "rightChild"]].to_numpy(), node_ids
            )
            nodes["children"] = children + roots[nodes_pdf["tree"], None]
            nodes["value"] = nodes_pdf["value"] * np.take(factors, nodes_pdf["tree"])
            for name in ("column", "threshold", "cover"):
                nodes[name] = nodes_pdf[name]
        return cls(spark.sparkContext.broadcast((nodes, roots)), encoding, log_odds)

    @property
    def variables(self) -> list[str | CategoryLookup]:
        """The model's input columns and category lookups."""
        return self.encoding.inputs()

    def predict(self, block: Block, rows: np.ndarray) -> np.ndarray:
        """Return the Shapley values, base value and prediction for the given rows of a block."""
        values = compute_shapley_values(
            *self.trees.value, self.encoding.matrix(block, rows), self.encoding
        )
        return np.vstack(
            [
                values,
                sigmoid(values.sum(axis=0)) if self.log_odds else values.sum(axis=0),
            ]
        )


def compute_shapley_values(
    nodes: np.ndarray, roots: np.ndarray, design_matrix: np.ndarray, encoding: Encoding
) -> np.ndarray:
    """Compute exact Shapley values for a sum of trees: one output row per variable, then one for the base value.

    When a variable is excluded, a row follows both branches in proportion to their cover (Lundberg et al.,
    2020). For each leaf, the Shapley sum is the integral of a polynomial, which Gauss-Legendre quadrature
    evaluates exactly. Rows with the same split pattern above and within a small subtree share one computation.
    """
    column_to_variable = encoding.owners
    num_outputs = len(encoding.variables) + 1
    quadrature_rules = [
        np.polynomial.legendre.leggauss(num_variables // 2 + 1)
        for num_variables in range(num_outputs)
    ]
    quadrature_rules = [
        ((points + 1) / 2, weights / 2) for points, weights in quadrature_rules
    ]

    def visit_node(
        values: np.ndarray,
        columns: Mapping,
        node_idx: int,
        path: dict,
        *,
        deduplicated: bool,
    ) -> None:
        column, threshold, children, value, cover = nodes[node_idx].item()
        if children[0] == node_idx:
            _add_leaf(values, value, path, *quadrature_rules[len(path)])
        elif not deduplicated and (
            splits := _collect_subtree_splits(
                nodes, node_idx, min(POOLED_SPLITS, POOLED_BITS - len(path))
            )
        ):
            split_masks = [
                *(on_path for on_path, _ in path.values()),
                *(columns[col_idx] > cutoff for col_idx, cutoff in splits),
            ]
            unique_rows, inverse = _deduplicate_split_patterns(split_masks)
            unique_values = np.zeros((num_outputs, len(unique_rows)))
            unique_path = {
                variable: (on_path[unique_rows], cover_fraction)
                for variable, (on_path, cover_fraction) in path.items()
            }
            visit_node(
                unique_values,
                {col_idx: columns[col_idx][unique_rows] for col_idx, _ in splits},
                node_idx,
                unique_path,
                deduplicated=True,
            )
            for variable in {
                *path,
                *(column_to_variable[col_idx] for col_idx, _ in splits),
            }:
                values[variable] += unique_values[variable].take(inverse, mode="clip")
            values[-1] += unique_values[-1, :1]
        else:
            goes_right, variable = (
                columns[column] > threshold,
                column_to_variable[column],
            )
            on_path, cover_fraction = path.get(variable, (None, 1.0))
            for child, branch_mask in zip(
                children, (~goes_right, goes_right), strict=True
            ):
                path_entry = (
                    branch_mask if on_path is None else on_path & branch_mask,
                    cover_fraction * float(nodes["cover"][child]) / cover,
                )
                visit_node(
                    values,
                    columns,
                    child,
                    path | {variable: path_entry},
                    deduplicated=deduplicated,
                )

    shapley_values = np.zeros((num_outputs, design_matrix.shape[1]))
    for root in roots:
        visit_node(
            shapley_values, dict(enumerate(design_matrix)), root, {}, deduplicated=False
        )
    return shapley_values


def _add_leaf(
    values: np.ndarray,
    value: float,
    path: dict,
    points: np.ndarray,
    weights: np.ndarray,
) -> None:
    cover_fractions = np.array([fraction for _, fraction in path.values()])[:, None]
    values[-1] += value * cover_fractions.prod()
    if path:
        on_path = np.array([mask for mask, _ in path.values()], float)
        off_path_factors = cover_fractions * (1 - points)
        on_path_factors = off_path_factors + points
        product = np.exp(
            np.log(on_path_factors / off_path_factors).T @ on_path
            + np.log(off_path_factors).sum(axis=0)[:, None]
        )
        off_path_contrib = (-value * weights / (1 - points)) @ product
        values[list(path)] += (
            on_path
            * (
                (value * (1 - cover_fractions) * weights / on_path_factors) @ product
                - off_path_contrib
            )
            + off_path_contrib
        )


def _collect_subtree_splits(
    nodes: np.ndarray, root: int, max_splits: int
) -> list[tuple[int, float]]:
    """Return the (column, threshold) of each split in a subtree, or an empty list if it exceeds ``max_splits``."""
    splits, stack = [], [root]
    while stack and len(splits) <= max_splits:
        column, threshold, children, _, _ = nodes[node_idx := stack.pop()].item()
        if children[0] != node_idx:
            splits.append((column, threshold))
            stack.extend(children)
    return [] if stack else splits


def _deduplicate_split_patterns(
    split_masks: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return one representative row index per distinct split pattern, and each row's index into those patterns."""
    bits = np.zeros(len(split_masks[0]), np.uint16)
    for mask in split_masks:
        bits += bits
        bits += mask.view(np.uint8)
    codes = bits.astype(np.intp)
    lookup = np.full(1 << len(split_masks), -1)
    lookup[codes] = np.arange(len(codes))
    unique_codes = np.flatnonzero(lookup >= 0)
    unique_rows = lookup[unique_codes]
    lookup[unique_codes] = np.arange(len(unique_codes))
    return unique_rows, lookup[codes]
