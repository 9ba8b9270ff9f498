"""Test reuse of Shapley value computations across rows, using a synthetic tree."""

import numpy as np
import pytest

from holdfast.learning import shapley
from holdfast.learning.encoding import Encoding


def test_deduplicating_rows_by_split_outcome_reduces_work_and_preserves_values(
    monkeypatch,
):
    rng = np.random.default_rng(5)
    nodes = np.zeros(255, shapley.NODE_DTYPE)
    encoding = Encoding(9, 0, dict.fromkeys("abcdef", (0, 0, 1)), {})
    design = rng.normal(size=(7, 20_000))
    nodes["column"], nodes["threshold"], nodes["value"] = rng.integers(
        6, size=255
    ), *rng.normal(size=(2, 255))
    for i in reversed(range(255)):
        nodes["children"][i] = children = [2 * i + 1, 2 * i + 2] if i < 127 else [i, i]
        nodes["cover"][i] = nodes["cover"][children].sum() or rng.integers(1, 9)

    def spy_add_leaf(values, *args):
        row_counts.append(values.shape[1])
        original_add_leaf(values, *args)

    row_counts = []
    original_add_leaf = shapley._add_leaf
    monkeypatch.setattr(shapley, "_add_leaf", spy_add_leaf)
    actual = shapley.compute_shapley_values(nodes, [0], design, encoding)
    assert len(row_counts) == 128 and max(row_counts) < 2_000
    assert shapley.compute_shapley_values(
        nodes, [0], design[:, :0], encoding
    ).shape == (7, 0)
    monkeypatch.setattr(shapley, "POOLED_SPLITS", 0)
    assert np.abs(
        actual - shapley.compute_shapley_values(nodes, [0], design, encoding)
    ).max() == pytest.approx(0, abs=1e-12)
