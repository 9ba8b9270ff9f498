"""Near-duplicate document detection with SimHash, using a table of Hamming distances to pivot fingerprints.

By the triangle inequality, the Hamming distance between two fingerprints is at least the difference between
their distances to any pivot. A candidate pair is pruned as soon as that difference exceeds ``max_distance``
for one pivot, and only the remaining pairs are compared bit by bit.

The pivot table also provides the blocking keys. Pivot 0 is the zero fingerprint, each of the next 32 differs
from it in one pair of bits, and the rest are random. Flipping a bit changes only one of the 32 differences
between the distances to those pivots and the distance to pivot 0. With the differences split into
``max_distance + 3`` groups, every near-duplicate pair therefore matches on at least three groups. Rows are
only compared within blocks (``cells``) that match on three groups, so there are no false negatives.
"""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.support.arrays import (
    to_binary_array,
    from_binary_array,
    matrix_to_list_array,
    mix64,
    lengths_to_offsets,
)
from holdfast.llm.support.batches import (
    map_batches,
    checkpoint_and_free_shuffle,
    map_text_column,
)
from holdfast.llm.support.components import (
    LINKS_SCHEMA,
    reduce_to_stars,
    with_component,
)
from holdfast.llm.support.documents import (
    DOC_KEY_COLUMNS,
    build_doc_key,
    decode_nullable_id,
    split_and_join_decisions,
)
from holdfast.llm.support.groups import with_group_min
from holdfast.llm.support.tiles import Tiles, compare_in_tiles
from holdfast.llm.support.words import Words, join_with_spaces

HASH_SEED = 42
NUM_BIT_PAIRS = 32
MIN_MATCHING_GROUPS = 3
PIVOTS = np.append(
    np.array([0, *(3 << 2 * pair for pair in range(NUM_BIT_PAIRS))], np.uint64),
    mix64(np.arange(31)),
)
SHINGLE_BATCH_SIZE = 1 << 16
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed integer.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles, including duplicates.
    Shingles are ASCII-lower-cased words joined by a space. A text with fewer than ``shingle_words`` words is a
    single shingle, and a null text or one without words returns zero.
    """
    return map_text_column(
        text, lambda texts: _compute_fingerprints(texts, shingle_words), "bigint"
    )


def link_similar_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = 2, block_rows: int = 512
) -> DataFrame:
    """Return links that connect two ``node`` values exactly when a path of near-duplicate fingerprints joins them."""
    schema = "node bigint, distances binary, cells array<bigint>"
    distances_df = map_batches(
        fingerprints_df.select("node").distinct(),
        lambda batch: _build_pivot_table(batch, max_distance),
        schema,
    )
    return compare_in_tiles(
        checkpoint_and_free_shuffle(distances_df),
        lambda tiles: _verify_candidate_pairs(tiles, max_distance),
        LINKS_SCHEMA,
        block_rows,
    )


def group_by_simhash(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, hex ``fingerprint``, ``component_id`` and ``group_size`` for each input row.

    Documents are linked when their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is the
    smallest id in the connected component, with nulls last. Null texts and texts without words have fingerprint
    zero and are linked like any other. Duplicate rows and rows sharing an id are grouped by their text. Texts
    are processed in full, without truncation. Other columns are ignored, and empty input returns no rows.
    """
    return _assign_groups(docs, shingle_words, max_distance).select(
        decode_nullable_id("doc").alias("doc_id"),
        F.lpad(F.lower(F.hex("node")), 16, "0").alias("fingerprint"),
        decode_nullable_id("least.doc").alias("component_id"),
        "group_size",
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each ``group_by_simhash`` group, preserving all its columns.

    Ties on id are broken by a hash of the text. Among rows with the same id and text, an arbitrary one is kept.
    Null texts and texts without words form one group. Other columns may have any names, and empty input returns
    no rows.
    """
    duplicates_df = _assign_groups(docs, shingle_words, max_distance).filter(
        "group_size > 1"
    )
    decisions_df = duplicates_df.select(
        *DOC_KEY_COLUMNS, (F.struct(*DOC_KEY_COLUMNS) > F.col("least")).alias("dropped")
    ).distinct()
    candidates_df, unaffected_df = split_and_join_decisions(
        docs, checkpoint_and_free_shuffle(decisions_df)
    )
    deduplicated_df = candidates_df.filter("dropped IS NOT TRUE").dropDuplicates(
        list(DOC_KEY_COLUMNS)
    )
    return deduplicated_df.select("row.*").union(unaffected_df.select("row.*"))


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    fingerprints_df = checkpoint_and_free_shuffle(
        docs.select(*build_doc_key(), simhash("text", shingle_words).alias("node"))
    )
    return with_group_min(
        with_component(
            fingerprints_df, link_similar_fingerprints(fingerprints_df, max_distance)
        ),
        "component",
        DOC_KEY_COLUMNS,
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.of(texts, fold_case=True)
    joined_words = join_with_spaces(words.data, words.starts, words.lengths)
    byte_offsets = lengths_to_offsets(words.lengths + 1)
    text_idx, shingle_starts, shingle_ends = words.shingles(shingle_words)
    hashes = np.empty(len(text_idx), "<u8")
    for batch_start in range(0, len(text_idx), SHINGLE_BATCH_SIZE):
        batch_slice = slice(batch_start, batch_start + SHINGLE_BATCH_SIZE)
        byte_ranges = zip(
            byte_offsets[shingle_starts[batch_slice]].tolist(),
            (byte_offsets[shingle_ends[batch_slice]] - 1).tolist(),
            strict=True,
        )
        shingles = [joined_words[start:end] for start, end in byte_ranges]
        hashes[batch_slice] = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
    byte_counts = (
        np.bincount(256 * text_idx + byte_values, minlength=256 * len(texts))
        for byte_values in hashes.view("8u1").T
    )
    bit_counts = np.hstack(
        [counts.reshape(-1, 256) @ _BYTE_TO_BITS for counts in byte_counts]
    )
    majority_bits = (
        2 * bit_counts > np.bincount(text_idx, minlength=len(texts))[:, None]
    )
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )


def _build_pivot_table(batch: pa.RecordBatch, max_distance: int) -> Iterator[tuple]:
    distances = np.bitwise_count(
        batch["node"].to_numpy().view(np.uint64)[:, None] ^ PIVOTS
    ).astype(np.int8)
    ternary_digits = (distances[:, 1 : NUM_BIT_PAIRS + 1] - distances[:, :1]).astype(
        np.int64
    ) // 2 + 1
    groups = np.array_split(
        np.arange(NUM_BIT_PAIRS), max_distance + MIN_MATCHING_GROUPS
    )
    group_combinations = [
        np.concatenate(combination)
        for combination in combinations(groups, MIN_MATCHING_GROUPS)
    ]
    blocking_keys = [
        ternary_digits[:, bit_pairs]
        @ 3 ** np.arange(len(bit_pairs))
        * len(group_combinations)
        + k
        for k, bit_pairs in enumerate(group_combinations)
    ]
    yield batch["node"], to_binary_array(distances), matrix_to_list_array(
        np.stack(blocking_keys, axis=1)
    )


def _verify_candidate_pairs(tiles: Tiles, max_distance: int) -> Iterator[tuple]:
    nodes = tiles.rows["node"].to_numpy()
    distances_by_pivot = (
        from_binary_array(tiles.rows["distances"], np.int8)[0]
        .reshape(-1, len(PIVOTS))
        .T.copy()
    )
    for left, right in tiles.pairs():
        for distances in reversed(distances_by_pivot):
            is_candidate = np.abs(distances[left] - distances[right]) <= max_distance
            left = left[is_candidate]
            right = right[is_candidate]
        is_match = (
            np.bitwise_count((nodes[left] ^ nodes[right]).view(np.uint64))
            <= max_distance
        )
        yield reduce_to_stars(nodes[left[is_match]], nodes[right[is_match]])
