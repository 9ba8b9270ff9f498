"""Tests for shared utilities: word hashing, salted joins, Bloom filters, tiling and connected components."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holdfast.llm.support.batches import checkpoint_and_free_shuffle
from holdfast.llm.support.components import (
    LINKS_SCHEMA,
    connected_components,
    reduce_to_stars,
)
from holdfast.llm.support.groups import salted_join
from holdfast.llm.support.sieve import Sieve, split_by_bloom_filter
from holdfast.llm.support.tiles import compare_in_tiles
from holdfast.llm.support.words import Words
from tests.llm.support import (
    collect_row_counts,
    reference_connected_components,
    words_of,
)


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbé \n\t\x00\u00a0", max_size=40), max_size=6))
def test_word_hashes_match_iff_words_are_equal(texts):
    words = Words.of(
        pa.array([text.encode() for text in texts], pa.binary()), fold_case=True
    )
    expected = [words_of(text) for text in texts]
    all_words = [word for doc_words in expected for word in doc_words]
    assert np.diff(words.bounds).tolist() == list(map(len, expected))
    assert (
        len(set(all_words))
        == len(set(words.hashes))
        == len(set(zip(all_words, words.hashes, strict=True)))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(-9, 30), st.integers(-9, 30)), max_size=40))
def test_reduce_to_stars_maps_nodes_to_component_minimum(edges):
    children, roots = reduce_to_stars(*np.array(edges, np.int64).reshape(-1, 2).T)
    components = reference_connected_components(range(-9, 31), edges)
    assert dict(zip(children, roots, strict=True)) == {
        node: min(members)
        for node, members in components.items()
        if node > min(members)
    }


def test_connected_components_converges_on_long_chain_and_large_star(
    spark, many_partitions
):
    chain = random.Random(1).sample(range(200), 200)
    edges = [
        *pairwise(chain),
        *((5000, leaf) for leaf in range(1000, 3000)),
        (7000, 7000),
    ]
    actual = dict(
        connected_components(spark.createDataFrame(edges, LINKS_SCHEMA)).collect()
    )
    assert actual == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [5000, *range(1001, 3000)], 1000
    )


def test_salted_join_keeps_all_rows_and_spreads_hot_key_across_partitions(
    spark, many_partitions
):
    skewed_df = checkpoint_and_free_shuffle(
        spark.range(30_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS k")
    )
    lookup_df = (
        spark.range(-1, 15_000).selectExpr("id AS k", "id * 2 AS v").hint("merge")
    )
    joined = (
        salted_join(skewed_df.hint("merge"), lookup_df, "k", "left")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted(row.id for row in joined) == list(range(30_000))
    assert all(row.v == (2 * row.k if row.k < 15_000 else None) for row in joined)
    assert len({row.task for row in joined if row.k == -1}) > 1


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).select("id", F.xxhash64("id").alias("key"))
    matched, unmatched = (
        set(collect_row_counts(split_df, "id"))
        for split_df in split_by_bloom_filter(df, df.filter("id < 1000"))
    )
    assert (
        {(row_id,) for row_id in range(1000)} <= matched
        and len(matched) < 1020
        and len(matched | unmatched) == 20_000
    )
    match_mask = Sieve.of(df.filter("id < 1000")).passes(
        df.toArrow()["key"].to_numpy().view(np.uint64)
    )
    assert match_mask[:1000].all() and match_mask[1000:].mean() < 0.01


def test_each_pair_in_a_cell_is_compared_in_exactly_one_bounded_tile(spark):
    cells = {node: [0, 1 + node // 3, 100 + node] for node in range(60)}
    nodes_df = checkpoint_and_free_shuffle(
        spark.createDataFrame(list(cells.items()), "node bigint, cells array<bigint>")
    )

    def emit_pairs(tiles):
        assert np.diff(tiles.offsets).max() < 40
        for left_idx, right_idx in tiles.pairs():
            yield tuple(
                np.sort(tiles.rows["node"].to_numpy()[[left_idx, right_idx]], axis=0)
            )

    expected = Counter(
        {(a, b): len({*cells[a]} & {*cells[b]}) for a, b in combinations(cells, 2)}
    )
    assert (
        collect_row_counts(
            compare_in_tiles(nodes_df, emit_pairs, LINKS_SCHEMA, block_rows=8),
            "node",
            "parent",
        )
        == expected
    )
