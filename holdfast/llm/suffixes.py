"""Exact-substring deduplication of passages using a sparse suffix array.

Only suffixes that start at a minimiser are indexed, about one in eighteen. Every passage of
``min_words`` words has a minimiser at the same offset in each occurrence, so its occurrences are adjacent in
the sorted array. Each suffix carries the surrounding words that such a passage could cover. Matches are
extended left and right within that context, and overlapping matches are then merged into spans of any length.

The result is exact, up to hash collisions: a word is removed if and only if it lies in a sequence of
``min_words`` words that has occurred before.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.support.arrays import (
    to_binary_array,
    from_binary_array,
    mix64,
    owners,
    slice_by_size,
    concat_ranges,
    run_offsets,
)
from holdfast.llm.support.batches import (
    map_groups,
    map_texts,
    checkpoint_and_free_shuffle,
)
from holdfast.llm.support.documents import (
    POSITION_COLUMNS,
    SPANS_SCHEMA,
    remove_spans,
    build_doc_key,
    to_span_columns,
)
from holdfast.llm.support.groups import filter_above_group_min
from holdfast.llm.support.sieve import Sieve
from holdfast.llm.support.words import Words

SUFFIX_BATCH_SIZE = 1 << 14
_SUFFIXES_SCHEMA = f"{SPANS_SCHEMA}, head bigint, least_lead int, most_lead int, before binary, after binary"


@dataclass(frozen=True)
class PassageDedupConfig:
    """Settings for deduplicating passages, which are sequences of at least ``min_words`` words.

    The other two settings affect performance only. Suffixes are partitioned by their head, their first
    ``head_words`` words. If more than ``max_suffixes`` share a head, that head is a hot key: its suffixes are
    expanded to whole passages and partitioned by passage instead, which mitigates the skew.
    """

    min_words: int = 50
    head_words: int = 16
    max_suffixes: int = 2048

    def __post_init__(self) -> None:
        if not 0 < self.head_words < self.min_words:
            raise ValueError("head_words must be positive and less than min_words")

    @property
    def reach(self) -> int:
        """The number of words in a minimum-length passage, excluding its head."""
        return self.min_words - self.head_words


def find_repeated_passages(
    docs: DataFrame, config: PassageDedupConfig | None = None
) -> DataFrame:
    """Return word spans (``SPANS_SCHEMA``) that together cover every occurrence of a passage after the first.

    An initial scan counts only the heads, to avoid shuffling the context of suffixes whose head is unique.
    """
    config, texts = config or PassageDedupConfig(), docs.select(
        *build_doc_key(), "text"
    )
    heads = map_texts(
        texts, lambda batch: _SuffixBatch(batch, config).keys(), "key bigint"
    )
    repeated_heads = checkpoint_and_free_shuffle(
        heads.groupBy("key").count().filter("count > 1")
    )
    repeated_filter = Sieve.of(repeated_heads)
    hot_key_filter = Sieve.of(
        repeated_heads.filter(F.col("count") > config.max_suffixes)
    )

    suffixes = map_texts(
        texts,
        lambda batch: _SuffixBatch(batch, config).with_context(
            repeated_filter, hot_key_filter
        ),
        _SUFFIXES_SCHEMA,
    )
    spans = map_groups(
        suffixes,
        ["head"],
        lambda batch: _find_duplicate_spans(batch, config),
        SPANS_SCHEMA,
        order=["after"],
    )
    if hot_key_filter.is_empty:
        return spans
    schema = f"{SPANS_SCHEMA}, passage bigint"
    hot_passages = checkpoint_and_free_shuffle(
        map_texts(
            texts,
            lambda batch: _SuffixBatch(batch, config).extended(hot_key_filter),
            schema,
        )
    )
    duplicates = filter_above_group_min(
        hot_passages.filter("passage IS NOT NULL"), "passage", POSITION_COLUMNS
    )
    return spans.union(
        duplicates.union(hot_passages.filter("passage IS NULL")).drop("passage")
    )


def remove_repeated_passages(
    docs: DataFrame, config: PassageDedupConfig | None = None, *, into: str = "removed"
) -> DataFrame:
    """Remove duplicate passages from ``text`` and record the removed word spans in the column ``into``.

    Every input row is returned. The first occurrence of a passage is kept, ordered by id (nulls last) and
    then by position. Duplicates within a document are removed too, so a text that repeats one passage keeps
    a single copy. Words are compared exactly, ignoring the whitespace between them. Null, empty and short
    texts are unchanged. Rows with the same id and text count as one document: they get the same removals and
    are not deduplicated against each other. Long texts are never truncated. Other columns pass through,
    except that an existing ``into`` column is overwritten. Empty input produces empty output.
    """
    return remove_spans(docs, find_repeated_passages(docs, config), into)


class _SuffixBatch:
    """The sampled suffixes of a batch. Each represents the passages that start ``lead`` words before it."""

    def __init__(self, batch: pa.RecordBatch, config: PassageDedupConfig) -> None:
        self.batch = batch
        self.rules = config
        self.words = Words.of(batch["text"])
        passage_starts, minimisers = self.words.minimisers(
            config.min_words, config.head_words
        )
        runs = run_offsets(minimisers)
        self.starts = minimisers[runs[:-1]]
        self.least_lead, self.most_lead = (
            self.starts - passage_starts[runs[1:] - 1],
            self.starts - passage_starts[runs[:-1]],
        )
        self.heads = mix64(
            self.words.run_hashes(self.starts, self.starts + config.head_words)
        )

    def keys(self) -> Iterator[tuple]:
        yield (self.heads.view(np.int64),)

    def with_context(
        self, repeated_filter: Sieve, hot_key_filter: Sieve
    ) -> Iterator[tuple]:
        """Yield the suffixes to sort, with the words before (nearest first) and after each head."""
        candidates = np.flatnonzero(
            repeated_filter.passes(self.heads) & ~hot_key_filter.passes(self.heads)
        )
        word_hashes = self.words.hashes.astype(np.uint32)
        context_offsets = np.arange(self.rules.reach)
        for chunk in slice_by_size(np.ones_like(candidates), SUFFIX_BATCH_SIZE):
            indices = candidates[chunk]
            starts = self.starts[indices]
            ends = self.starts[indices] + self.rules.head_words
            yield (
                *to_span_columns(self.batch, self.words, starts, ends),
                self.heads[indices].view(np.int64),
                self.least_lead[indices],
                self.most_lead[indices],
                to_binary_array(
                    word_hashes.take(starts[:, None] - 1 - context_offsets, mode="clip")
                ),
                to_binary_array(
                    word_hashes.take(ends[:, None] + context_offsets, mode="clip")
                ),
            )

    def extended(self, hot_key_filter: Sieve) -> Iterator[tuple]:
        """Expand each suffix whose head is a hot key into the passages it represents.

        Only the first occurrence of a passage in the batch is emitted with its hash. The others are duplicates
        regardless of the rest of the corpus, so they are emitted as merged spans with a null ``passage``.
        """
        is_hot = hot_key_filter.passes(self.heads)
        min_words = self.rules.min_words
        starts = concat_ranges(
            (self.starts - self.most_lead)[is_hot],
            (self.most_lead - self.least_lead + 1)[is_hot],
        )
        passage_hashes = self.words.run_hashes(starts, starts + min_words)
        positions = to_span_columns(self.batch, self.words, starts, starts)
        is_duplicate = _is_later_occurrence(
            passage_hashes, _compute_corpus_ranks(*map(np.asarray, positions[:3]))
        )
        yield *to_span_columns(
            self.batch,
            self.words,
            starts[~is_duplicate],
            starts[~is_duplicate] + min_words,
        ), passage_hashes[~is_duplicate].view(np.int64)
        runs = run_offsets(starts[is_duplicate] - np.arange(is_duplicate.sum()))
        span_starts = starts[is_duplicate][runs[:-1]]
        span_ends = starts[is_duplicate][runs[1:] - 1] + min_words
        yield *to_span_columns(
            self.batch, self.words, span_starts, span_ends
        ), pa.nulls(len(span_starts))


def _find_duplicate_spans(
    suffixes: pa.RecordBatch, config: PassageDedupConfig
) -> Iterator[tuple]:
    """Yield the span around each suffix that matches an earlier one, given a sorted chunk of the suffix array.

    Adjacent rows give the match length to the right; re-sorting by the preceding words gives the match length
    to the left. Two suffixes share a passage when both lengths are sufficient for one of their lead offsets.
    """
    doc, digest, start, _, head, min_lead, max_lead = (
        column.to_numpy() for column in suffixes.columns[:7]
    )
    before, after = (
        from_binary_array(suffixes[name], np.uint32)[0].reshape(-1, config.reach)
        for name in ("before", "after")
    )
    left_order = np.lexsort([before.view(f"S{4 * config.reach}").ravel(), head])
    right_lcp = _compute_lcp_array(head, after)
    left_lcp = _compute_lcp_array(head[left_order], before[left_order])
    rank = _compute_corpus_ranks(doc, digest, start)
    inverse_left_order = np.argsort(left_order)

    min_match_lead = np.full(len(head), config.reach)
    max_match_lead = np.full(len(head), -1)
    for lead in range(config.reach + 1):
        candidates = np.flatnonzero((min_lead <= lead) & (lead <= max_lead))
        left_group = np.cumsum(left_lcp < lead)[inverse_left_order[candidates]]
        right_group = np.cumsum(right_lcp < config.reach - lead)[candidates]
        duplicates = candidates[
            _is_later_occurrence(left_group << 32 | right_group, rank[candidates])
        ]
        min_match_lead[duplicates], max_match_lead[duplicates] = (
            np.minimum(min_match_lead[duplicates], lead),
            lead,
        )
    has_match = max_match_lead >= 0
    yield doc[has_match], digest[has_match], (start - max_match_lead)[has_match], (
        start - min_match_lead
    )[has_match] + config.min_words


def _compute_corpus_ranks(
    doc: np.ndarray, digest: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each position in corpus order. Positions from duplicate rows tie."""
    order = np.lexsort([start, digest, doc])
    ranks = np.empty_like(order)
    ranks[order] = owners(run_offsets(doc[order], digest[order], start[order]))
    return ranks


def _is_later_occurrence(keys: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return a mask of the entries whose rank is greater than the minimum rank for their key."""
    unique_keys, group_ids = np.unique(keys, return_inverse=True)
    min_ranks = np.full(len(unique_keys), np.iinfo(ranks.dtype).max)
    np.minimum.at(min_ranks, group_ids, ranks)
    return ranks > min_ranks[group_ids]


def _compute_lcp_array(heads: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return each row's longest common prefix (LCP) length with the previous row, or -1 if their heads differ."""
    prefix_lengths = np.logical_and.accumulate(words[1:] == words[:-1], axis=1).sum(
        axis=1
    )
    return np.append(-1, np.where(heads[1:] == heads[:-1], prefix_lengths, -1))
