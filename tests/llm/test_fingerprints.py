"""Test MinHash fingerprints against exact Jaccard similarities."""

import numpy as np
import pytest

from holdfast.llm.fingerprints import OnePermutationMinHash
from tests.llm.support import documents, jaccard, make_edge_case_rows, generate_text

PAIRS_SCHEMA = "one string, other string"


def estimate_similarities(spark, pairs, minhash=OnePermutationMinHash()):
    similarity = minhash.similarity(
        minhash.fingerprint("one"), minhash.fingerprint("other")
    )
    return np.array(
        [
            row[0]
            for row in documents(spark, pairs, PAIRS_SCHEMA)
            .select(similarity)
            .collect()
        ]
    )


@pytest.mark.parametrize(("words", "bits"), [(20, 4), (2000, 4), (200, 1), (200, 16)])
def test_estimate_is_unbiased_with_and_without_empty_bins(spark, words, bits):
    pairs = [
        (
            f"{generate_text(seed, words)} {generate_text(1000 + seed, words // 2)}",
            f"{generate_text(seed, words)} {generate_text(2000 + seed, words // 2)}",
        )
        for seed in range(150)
    ]
    errors = estimate_similarities(spark, pairs, OnePermutationMinHash(bits=bits)) - [
        jaccard(*pair) for pair in pairs
    ]
    assert abs(errors.mean()) < 0.015 and errors.std() < 0.07


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    assert (
        estimate_similarities(
            spark, [(f"left{i}", f"right{i}") for i in range(300)]
        ).max()
        < 0.1
    )


def test_ignores_case_and_whitespace_and_treats_null_as_empty(spark):
    equivalent_pairs = [
        ("Some  Words\nhere", "some words here "),
        (None, ""),
        (None, " \n"),
    ]
    equivalent_pairs += [(text, text) for _, text in make_edge_case_rows()]
    assert estimate_similarities(spark, equivalent_pairs).tolist() == [1.0] * len(
        equivalent_pairs
    )
    assert (
        estimate_similarities(
            spark, [(None, "word"), ("a b c d e f", "f e d c b a")]
        ).max()
        < 0.1
    )


def test_long_texts_are_not_truncated(spark):
    prefix, left_suffix, right_suffix = (
        generate_text(seed, 50_000) for seed in (1, 2, 3)
    )
    assert (
        0.2
        < estimate_similarities(
            spark, [(f"{prefix} {left_suffix}", f"{prefix} {right_suffix}")]
        )
        < 0.45
    )


def test_fingerprints_are_bit_packed(spark):
    minhash = OnePermutationMinHash()
    hex_fingerprint = minhash.as_hex(minhash.fingerprint("text"))
    assert {
        len(bytes.fromhex(row[0]))
        for row in documents(spark, make_edge_case_rows())
        .select(hex_fingerprint)
        .collect()
    } == {128}
    assert documents(spark, []).select(hex_fingerprint).collect() == []
