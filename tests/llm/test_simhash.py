"""Test SimHash fingerprints and near-duplicate groups against reference implementations."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from holdfast.llm.simhash import (
    drop_near_duplicates,
    link_similar_fingerprints,
    group_by_simhash,
)
from tests.llm.support import (
    collect_row_counts,
    reference_connected_components,
    documents,
    get_min_id,
    make_edge_case_rows,
    generate_text,
    words_of,
)


def reference_simhash(text):
    words = words_of(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_near_pairs(fingerprints, max_distance=2):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.fixture(scope="module")
def corpus():
    """Return synthetic rows, their fingerprints and the ids in each row's near-duplicate group."""
    near_duplicates = [
        (100 + i, f"{generate_text(1, 900)} {generate_text(i, 4)}") for i in range(40)
    ]
    rows = [
        *make_edge_case_rows(),
        *near_duplicates,
        *((doc_id, generate_text(2, 50).upper()) for doc_id in range(500, 900)),
        (7, "two words"),
    ]
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = reference_connected_components(
        fingerprints, find_near_pairs(set(fingerprints))
    )
    member_ids = [
        [
            doc_id
            for (doc_id, _), other in zip(rows, fingerprints, strict=True)
            if other in components[fingerprint]
        ]
        for fingerprint in fingerprints
    ]
    return rows, fingerprints, member_ids


def test_fingerprints_and_groups_match_reference(spark, corpus):
    rows, fingerprints, member_ids = corpus
    assert len(find_near_pairs(set(fingerprints))) > 10
    expected = Counter(
        (doc_id, f"{fingerprint:016x}", get_min_id(group), len(group))
        for (doc_id, _), fingerprint, group in zip(
            rows, fingerprints, member_ids, strict=True
        )
    )
    groups_df = group_by_simhash(documents(spark, rows))
    assert (
        collect_row_counts(
            groups_df, "doc_id", "fingerprint", "component_id", "group_size"
        )
        == expected
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark, corpus):
    rows, fingerprints, member_ids = corpus
    docs_df = documents(spark, rows)
    components = reference_connected_components(
        fingerprints, find_near_pairs(set(fingerprints))
    )
    min_id_by_component = {
        min(components[fingerprint]): get_min_id(group)
        for fingerprint, group in zip(fingerprints, member_ids, strict=True)
    }
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_row_counts(deduplicated_df, "doc_id", "key") == Counter(
        (doc_id, "extra key") for doc_id in min_id_by_component.values()
    )


@pytest.mark.parametrize("distance", [2, 4])
def test_pivot_index_components_match_brute_force_with_skewed_cells(spark, distance):
    rng = random.Random(distance)

    def flip_bits(value, num_bits, positions=range(64)):
        return (
            value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))
        ) - 2**63

    base_hashes = [rng.getrandbits(64) for _ in range(300)]
    fingerprints = {
        flip_bits(base_hash, num_bits)
        for base_hash in base_hashes
        for num_bits in (0, distance, distance + 1)
    }
    fingerprints |= {flip_bits(base_hashes[0], 6, range(24)) for _ in range(300)}
    edges_df = link_similar_fingerprints(
        spark.createDataFrame(
            [(fingerprint,) for fingerprint in fingerprints], "node bigint"
        ),
        distance,
        block_rows=32,
    )
    assert reference_connected_components(
        fingerprints, edges_df.collect()
    ) == reference_connected_components(
        fingerprints, find_near_pairs(fingerprints, distance)
    )


def test_empty_input_returns_no_rows(spark):
    assert group_by_simhash(documents(spark, [])).collect() == []
