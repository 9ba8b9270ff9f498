"""Test near-duplicate embedding detection against a brute-force pairwise comparison."""

from collections import Counter

import numpy as np
import pytest

from holdfast.llm.embedding_forest import Forest, group_near_duplicate_vectors
from tests.llm.support import (
    collect_row_counts,
    reference_connected_components,
    documents,
    get_min_id,
)

SCHEMA = "vec_id bigint, embedding array<float>"
COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def make_vectors_at_cosine(vectors, cosine, rng):
    """Generate random unit vectors with the given cosine similarity to the input unit vectors."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def make_unit_vectors(count, rng, dimension=24):
    vectors = rng.standard_normal((count, dimension))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_links_and_components_match_brute_force(spark):
    rng = np.random.default_rng(0)
    base = make_unit_vectors(400, rng)
    chain = [make_unit_vectors(1, rng)]
    for _ in range(8):
        chain.append(make_vectors_at_cosine(chain[-1], 0.93, rng))
    dense_cluster = make_vectors_at_cosine(np.repeat(base[:1], 250, axis=0), 0.95, rng)
    above_threshold = make_vectors_at_cosine(base[1:40], 0.905, rng)
    below_threshold = make_vectors_at_cosine(base[40:80], 0.895, rng)
    duplicates = np.repeat(base[1:2], 300, axis=0)
    scaled = 3 * base[90:95]
    matrix = np.vstack(
        [
            base,
            *chain,
            dense_cluster,
            above_threshold,
            below_threshold,
            duplicates,
            scaled,
        ]
    ).astype("f4")
    ids = rng.permutation(len(matrix)).tolist()

    normalised = matrix.astype(float) / np.linalg.norm(
        matrix.astype(float), axis=1, keepdims=True
    )
    adjacency = (normalised @ normalised.T >= 0.9) & ~np.eye(
        len(normalised), dtype=bool
    )
    components = reference_connected_components(
        range(len(normalised)), np.argwhere(adjacency).tolist()
    )
    component_ids = [
        get_min_id(ids[member] for member in components[row])
        for row in range(len(normalised))
    ]
    expected = Counter(
        zip(
            ids,
            adjacency.sum(axis=1).tolist(),
            component_ids,
            np.equal(ids, component_ids).tolist(),
            strict=True,
        )
    )
    vectors_df = documents(spark, zip(ids, matrix.tolist(), strict=True), SCHEMA)
    assert (
        collect_row_counts(
            group_near_duplicate_vectors(vectors_df, leaf_size=32, recall=1 - 1e-8),
            *COLUMNS,
        )
        == expected
    )


@pytest.mark.parametrize("vectors", [5_000, 1_000_000])
def test_forest_maintains_recall_at_threshold_across_sizes(vectors):
    rng = np.random.default_rng(1)
    forest = Forest.sized(vectors, 0.9, 0.95, 512, 0.1, 42)
    base = make_unit_vectors(1500, rng, 64)
    pair_sides = (base, make_vectors_at_cosine(base, 0.9, rng))
    leaves = (
        np.hstack([forest.leaves(side, tree) for tree in range(forest.trees)])
        for side in pair_sides
    )
    assignments = [set(zip(rows, leaf_ids, strict=True)) for rows, leaf_ids in leaves]
    assert (
        0.93 < len({row for row, _ in assignments[0] & assignments[1]}) / 1500 < 0.995
    )
    assert len(assignments[0]) > 1.2 * 1500 * forest.trees


def test_isolates_invalid_vectors_and_handles_null_and_duplicate_ids(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, nan],
        [inf, 1.0],
        [-inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (None, [2.0, 0.1]),
    ]
    rows += [(19, [1.0, 0.0, 0.0]), (18, [1.0])]
    expected = Counter([(20, 2, 20, True), (20, 2, 20, True), (None, 2, 20, False)])
    expected.update(
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), 18, 19]
    )
    assert (
        collect_row_counts(
            group_near_duplicate_vectors(documents(spark, rows, SCHEMA)), *COLUMNS
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicate_vectors(documents(spark, [], SCHEMA)).collect() == []
