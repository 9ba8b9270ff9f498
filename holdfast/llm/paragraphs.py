"""Remove exact and near-duplicate paragraphs using MinHash LSH banding.

A paragraph is a line of text. Paragraphs whose signatures collide in a band are compared by the exact
Jaccard similarity of their word shingles. Similar paragraphs form connected components, and the first
occurrence in each component is kept. A paragraph shorter than a shingle is treated as a single shingle.

Paragraph similarity misses a passage copied into the middle of otherwise different paragraphs, so excerpts
with content-defined boundaries are deduplicated too. Excerpts can overlap and only match when identical.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.llm.support.arrays import (
    to_binary_array,
    from_binary_array,
    matrix_to_list_array,
    mix64,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_offsets,
)
from holdfast.llm.support.batches import (
    map_groups,
    map_texts,
    checkpoint_and_free_shuffle,
)
from holdfast.llm.support.components import (
    LINKS_SCHEMA,
    reduce_to_stars,
    with_component,
)
from holdfast.llm.support.documents import (
    DOC_KEY_COLUMNS,
    POSITION_COLUMNS,
    SPANS_SCHEMA,
    remove_spans,
    build_doc_key,
    to_span_columns,
)
from holdfast.llm.support.groups import filter_above_group_min
from holdfast.llm.support.sieve import Sieve
from holdfast.llm.support.tiles import (
    Tiles,
    count_common_keys,
    compare_in_tiles,
    mask_to_pairs,
)
from holdfast.llm.support.words import LINE_FEED, Words


@dataclass(frozen=True)
class ParagraphDedupConfig:
    """Configuration for paragraph deduplication.

    Paragraphs of any length are duplicates if their Jaccard similarity is at least ``threshold``. A pair at the
    threshold collides with probability ``recall``. When a passage of ``passage_words`` words is repeated, at
    least ``excerpt_words`` of them are removed, regardless of line breaks.

    Unrelated texts share boilerplate such as notices and headings, so a duplicate shorter than ``lone_words``
    words is only removed if duplicates cover its whole document or it is adjacent to another duplicate.
    Duplicates shorter than a shingle often occur by chance, so they are skipped when checking adjacency, and are
    removed when they lie between two longer duplicates. Set ``lone_words=1`` to remove every duplicate.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.995
    max_hashes: int = 64
    excerpt_words: int = 26
    passage_words: int = 50
    block_rows: int = 512
    lone_words: int = 26

    def __post_init__(self) -> None:
        if not self.shingle_words <= self.excerpt_words <= self.passage_words:
            raise ValueError(
                "shingle_words, excerpt_words and passage_words must ascend"
            )

    def banding(self) -> tuple[int, int]:
        """Return the most selective ``(bands, rows per band)`` that achieves ``recall`` within ``max_hashes``."""

        def compute_num_bands(rows_per_band: int) -> int:
            return math.ceil(
                math.log(1 - self.recall, max(1 - self.threshold**rows_per_band, 1e-9))
            )

        rows_per_band = next(
            n for n in count(1) if (n + 1) * compute_num_bands(n + 1) > self.max_hashes
        )
        return compute_num_bands(rows_per_band), rows_per_band


def find_repeated_paragraphs(
    docs: DataFrame, config: ParagraphDedupConfig | None = None
) -> DataFrame:
    """Return the word spans that duplicate an earlier paragraph or excerpt, as ``SPANS_SCHEMA`` rows.

    The first pass only counts band keys and excerpt hashes. The second emits only the paragraphs and excerpts
    whose keys collide. Identical paragraphs are compared once.
    """
    config, texts_df = config or ParagraphDedupConfig(), docs.select(
        *build_doc_key(), "text"
    )
    keys_df = map_texts(
        texts_df, lambda batch: _ParagraphBatch(batch, config).keys(), "key bigint"
    )
    key_filter = Sieve.of(
        checkpoint_and_free_shuffle(keys_df.groupBy("key").count().filter("count > 1"))
    )
    schema = f"{SPANS_SCHEMA}, closes boolean, node bigint, cells array<bigint>, shingles binary"
    candidates_df = checkpoint_and_free_shuffle(
        map_texts(
            texts_df,
            lambda batch: _ParagraphBatch(batch, config).colliding(key_filter),
            schema,
        )
    )

    distinct_df = checkpoint_and_free_shuffle(
        candidates_df.filter("cells IS NOT NULL")
        .select("node", "cells", "shingles")
        .dropDuplicates(["node"])
    )
    links_df = compare_in_tiles(
        distinct_df,
        lambda tiles: _find_jaccard_links(tiles, config.threshold),
        LINKS_SCHEMA,
        config.block_rows,
    )
    clustered_df = with_component(
        checkpoint_and_free_shuffle(candidates_df.drop("cells", "shingles")), links_df
    )
    duplicates_df = filter_above_group_min(
        clustered_df, "component", POSITION_COLUMNS
    ).drop("node", "component")
    return map_groups(
        duplicates_df,
        DOC_KEY_COLUMNS,
        lambda batch: _select_spans_to_remove(batch, config),
        SPANS_SCHEMA,
        order=["start", "end"],
    )


def remove_repeated_paragraphs(
    docs: DataFrame,
    config: ParagraphDedupConfig | None = None,
    *,
    output_col: str = "removed",
) -> DataFrame:
    """Return every input row with duplicates removed from ``text`` and the removed word spans in ``output_col``.

    The first occurrence is kept, ordered by id (nulls last) and then by position. Duplicates within a document
    are also removed. Word comparison ignores ASCII case. Null, empty and short texts are unchanged. Rows with
    the same id and text count as one document: they get the same removals and are not deduplicated against each
    other. Texts are processed in full, without truncation. Other columns pass through, except that an existing
    ``output_col`` is replaced. Empty input returns no rows.
    """
    return remove_spans(docs, find_repeated_paragraphs(docs, config), output_col)


class _ParagraphBatch:
    """The paragraphs, LSH band keys and excerpts of one record batch."""

    def __init__(self, batch: pa.RecordBatch, config: ParagraphDedupConfig) -> None:
        words = Words.of(batch["text"], fold_case=True)
        line_offsets = np.searchsorted(
            words.starts, np.append(0, np.flatnonzero(words.data == LINE_FEED))
        )
        has_words = np.diff(line_offsets) > 0
        self.batch, self.words = batch, words
        self.firsts = line_offsets[:-1][has_words]
        self.lasts = line_offsets[1:][has_words]
        shingle_widths = np.minimum(self.lasts - self.firsts, config.shingle_words)
        self.sizes = self.lasts - self.firsts - shingle_widths + 1
        shingle_starts = concat_ranges(self.firsts, self.sizes)
        self.shingles = words.run_hashes(
            shingle_starts, shingle_starts + np.repeat(shingle_widths, self.sizes)
        )
        self.bands = _compute_band_keys(
            self.shingles, lengths_to_offsets(self.sizes), *config.banding()
        )

        excerpt_starts = words.minimisers(config.passage_words, config.excerpt_words)[1]
        excerpt_starts = excerpt_starts[run_offsets(excerpt_starts)[:-1]]
        self.excerpts = np.stack(
            [excerpt_starts, excerpt_starts + config.excerpt_words]
        )
        self.excerpt_keys = mix64(words.run_hashes(*self.excerpts))

    def keys(self) -> Iterator[tuple]:
        yield (np.append(self.bands, self.excerpt_keys).view(np.int64),)

    def colliding(self, key_filter: Sieve) -> Iterator[tuple]:
        is_candidate = key_filter.passes(self.bands).any(axis=1)
        starts = self.firsts[is_candidate]
        ends = self.lasts[is_candidate]
        nodes = self.words.run_hashes(starts, ends).view(np.int64)
        band_keys = self.bands[is_candidate].view(np.int64)
        shingle_sets = _to_shingle_sets(
            self.shingles[np.repeat(is_candidate, self.sizes)],
            lengths_to_offsets(self.sizes[is_candidate]),
        )
        yield *self._spans(starts, ends), nodes, matrix_to_list_array(
            band_keys
        ), shingle_sets

        is_candidate = key_filter.passes(self.excerpt_keys)
        nodes = self.excerpt_keys[is_candidate].view(np.int64)
        nulls = pa.nulls(is_candidate.sum())
        yield *self._spans(*self.excerpts[:, is_candidate]), nodes, nulls, nulls

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> tuple:
        """Return the ``SPANS_SCHEMA`` columns, plus a flag for spans that reach the end of their document."""
        is_doc_end = ends == self.words.bounds[self.words.text_of(starts) + 1]
        return *to_span_columns(self.batch, self.words, starts, ends), is_doc_end


def _select_spans_to_remove(
    duplicates: pa.RecordBatch, config: ParagraphDedupConfig
) -> Iterator[tuple]:
    """Select the duplicate spans to remove, grouping adjacent or overlapping spans into runs.

    The batch must be sorted and contain all the duplicate spans of each of its documents.
    """
    columns = [
        duplicates[name].to_numpy(zero_copy_only=False)
        for name in (*POSITION_COLUMNS, "end", "closes")
    ]
    distinct_idx = run_offsets(*columns)[:-1]
    doc_ids, digests, starts, ends, is_doc_end = (
        column[distinct_idx] for column in columns
    )
    doc_offsets = owners(run_offsets(doc_ids, digests)) << 32
    has_gap = (doc_offsets + starts)[1:] > np.maximum.accumulate(doc_offsets + ends)[
        :-1
    ]
    run_ids = lengths_to_offsets(has_gap)
    run_bounds = run_offsets(run_ids)
    covers_doc = (starts[run_bounds[:-1]] == 0) & np.logical_or.reduceat(
        is_doc_end, run_bounds[:-1]
    )

    is_long = ends - starts >= config.shingle_words
    long_cumsum = lengths_to_offsets(is_long)
    has_long_before = long_cumsum[:-1] > long_cumsum[run_bounds[run_ids]]
    has_long_after = long_cumsum[1:] < long_cumsum[run_bounds[run_ids + 1]]
    should_remove = (
        (ends - starts >= config.lone_words)
        | covers_doc[run_ids]
        | np.where(
            is_long, has_long_before | has_long_after, has_long_before & has_long_after
        )
    )
    yield doc_ids[should_remove], digests[should_remove], starts[should_remove], ends[
        should_remove
    ]


def _compute_band_keys(
    shingles: np.ndarray, offsets: np.ndarray, num_bands: int, rows_per_band: int
) -> np.ndarray:
    hashes32 = shingles.astype(np.uint32)
    multipliers, increments = (
        mix64(np.arange(2 * num_bands * rows_per_band))
        .astype(np.uint32)
        .reshape(2, num_bands, rows_per_band)
    )
    keys = np.tile(mix64(np.arange(num_bands)), (len(offsets) - 1, 1))
    for band, row in np.ndindex(num_bands, rows_per_band):
        min_hashes = np.minimum.reduceat(
            hashes32 * (multipliers[band, row] | 1) + increments[band, row],
            offsets[:-1],
        )
        keys[:, band] = mix64(keys[:, band] ^ min_hashes)
    return keys


def _to_shingle_sets(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    paragraph_idx = owners(offsets)
    sorted_shingles = shingles[np.lexsort([shingles, paragraph_idx])]
    distinct_idx = run_offsets(paragraph_idx, sorted_shingles)[:-1]
    return to_binary_array(
        sorted_shingles[distinct_idx], np.searchsorted(distinct_idx, offsets)
    )


def _find_jaccard_links(tiles: Tiles, threshold: float) -> Iterator[tuple]:
    nodes = tiles.rows["node"].to_numpy()
    shingles, offsets = from_binary_array(tiles.rows["shingles"], np.uint64)
    paragraph_idx = owners(offsets)
    set_sizes = np.diff(offsets)
    links = []
    for tile, left, right in tiles.each():
        shingle_slice = slice(offsets[tile.start], offsets[tile.stop])
        tile_set_sizes = set_sizes[tile]
        intersection_sizes = count_common_keys(
            paragraph_idx[shingle_slice] - tile.start,
            shingles[shingle_slice],
            len(tile_set_sizes),
            left,
            right,
        )
        pairs = mask_to_pairs(
            intersection_sizes
            / np.maximum(
                tile_set_sizes[left, None] + tile_set_sizes[right] - intersection_sizes,
                1,
            )
            >= threshold,
            right,
        )
        links.append(
            nodes[tile][
                np.stack(
                    reduce_to_stars(*pairs)
                    if len(pairs[0]) > len(tile_set_sizes)
                    else pairs
                )
            ]
        )
    yield reduce_to_stars(*np.concatenate(links, axis=1))
