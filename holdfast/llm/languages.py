"""Language identification with bit-sliced Bloom filters over letter n-grams.

All languages share one hash table, with one bit per language in every slot. A single n-gram lookup
therefore returns a bitmask of all the languages that contain it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.support.arrays import factorise, mix64, row_sums
from holdfast.llm.support.batches import (
    map_texts,
    checkpoint_and_free_shuffle,
    map_text_column,
)
from holdfast.llm.support.words import SPACE, Words, join_with_spaces
from holdfast.operators.frames import collect_arrow, collect_small, create_local_df

UNDETERMINED = "und"
NGRAM_ORDERS = (2, 3, 4)
NUM_HASH_SLOTS = 1 << 20
MAX_LANGUAGES = 1024
# Each probe derives its slot index by right-shifting the n-gram hash by one of these amounts.
_PROBE_SHIFTS = (0, 20, 40)


@dataclass(frozen=True)
class LanguageFilters:
    """Fitted Bloom filters, one per language.

    ``planes`` has one row of slots per 64 languages. Languages are sorted by training n-gram count, descending.
    """

    languages: tuple[str, ...]
    planes: Broadcast
    false_positive_rates: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        min_rate: float = 4 / NUM_HASH_SLOTS,
        min_share: float = 0.25
    ) -> "LanguageFilters":
        """Fit the filters on the full ``text`` of every row whose ``lang`` is neither null nor ``und``.

        An n-gram is added to a language's filter if its relative frequency in that language is at least
        ``min_rate``, which bounds the filter's fill ratio, and at least ``min_share`` times its highest relative
        frequency in any language. Without this rule, quotations and mislabelled rows in a large corpus would add
        every n-gram to every language.
        """
        labelled_df = docs.filter(F.col("lang") != UNDETERMINED).select("lang", "text")
        partial_counts_df = map_texts(
            labelled_df, _count_ngrams, "lang string, gram bigint, uses bigint"
        )
        counts_df = checkpoint_and_free_shuffle(
            partial_counts_df.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
        )
        totals = collect_small(
            counts_df.groupBy("lang").agg(F.sum("uses").alias("total")), MAX_LANGUAGES
        )
        totals.sort(key=lambda row: (-row["total"], row["lang"]))
        language_rows = [row | {"bit": bit} for bit, row in enumerate(totals)]
        languages_df = F.broadcast(
            create_local_df(
                docs.sparkSession, language_rows, "lang string, total bigint, bit int"
            )
        )

        rates_df = counts_df.join(languages_df, "lang").selectExpr(
            "gram", "bit", "uses / total AS rate"
        )
        rate_threshold = F.greatest(
            min_share * F.max("rate").over(Window.partitionBy("gram")), F.lit(min_rate)
        )
        frequent_ngrams_df = rates_df.withColumn("needed", rate_threshold).filter(
            "rate >= needed"
        )
        slot = F.explode(
            F.array(
                *(
                    F.shiftright("gram", shift).bitwiseAND(NUM_HASH_SLOTS - 1)
                    for shift in _PROBE_SHIFTS
                )
            )
        )
        masks_df = frequent_ngrams_df.select(
            slot.alias("slot"),
            F.expr("bit div 64 AS plane"),
            F.expr("shiftleft(1L, bit) AS mask"),
        )
        planes = np.zeros((-(-len(totals) // 64), NUM_HASH_SLOTS), np.uint64)
        slot_masks = collect_arrow(
            masks_df.groupBy("plane", "slot").agg(F.bit_or("mask").alias("mask")),
            planes.size,
        )
        planes[slot_masks["plane"].to_numpy(), slot_masks["slot"].to_numpy()] = (
            slot_masks["mask"].to_numpy().view(np.uint64)
        )
        fill_ratios = [float(_slice(planes, bit).mean()) for bit in range(len(totals))]
        return cls(
            tuple(row["lang"] for row in totals),
            docs.sparkSession.sparkContext.broadcast(planes),
            tuple(fill_ratio ** len(_PROBE_SHIFTS) for fill_ratio in fill_ratios),
        )

    def identify(self, text: Column | str) -> Column:
        """Return a ``(lang, score)`` struct column predicted from the full text, without truncation.

        The score, from 0 to 1, is the fraction of the text's n-grams found in the language's filter, corrected for
        its false positive rate. Ties go to the language with more training data. Null texts and texts without
        letters return ``und`` with score 0, as do all texts if no language was fitted (e.g. on an empty table).
        The prediction depends only on the text, so duplicate rows get the same result.
        """
        return map_text_column(
            text, self._verdicts, "struct<lang: string, score: double>"
        )

    def _verdicts(self, texts: pa.Array) -> pa.Array:
        ngrams = _NGrams(texts)
        probe_masks = [
            self.planes.value[:, ngrams.hashes >> shift & NUM_HASH_SLOTS - 1]
            for shift in _PROBE_SHIFTS
        ]
        masks = np.bitwise_and.reduce(probe_masks)
        ngram_counts = ngrams.per_text(np.ones(len(ngrams.hashes), bool))
        best_scores = np.full(len(texts), -np.inf)
        best_lang_idx = np.full(len(texts), len(self.languages))
        for bit, fp_rate in enumerate(self.false_positive_rates):
            scores = (
                ngrams.per_text(_slice(masks, bit)) / np.maximum(ngram_counts, 1)
                - fp_rate
            ) / (1 - fp_rate)
            is_better = (scores > best_scores + 1e-12) & (ngram_counts > 0)
            best_scores[is_better], best_lang_idx[is_better] = scores[is_better], bit
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_lang_idx)
        return pa.StructArray.from_arrays(
            [labels, best_scores.clip(0, 1)], ["lang", "score"]
        )


def filter_by_language_score(
    docs: DataFrame, filters: LanguageFilters, *, min_score: float = 0.3
) -> DataFrame:
    """Return the rows, unchanged, whose text scores above ``min_score`` for a fitted language."""
    return docs.filter(filters.identify("text")["score"] > min_score)


class _NGrams:
    """Hashed n-grams of the lower-cased, padded letter runs in a batch of texts, computed once per distinct word."""

    def __init__(self, texts: pa.Array) -> None:
        words = Words.of(texts, fold_case=True)
        distinct_hashes, self.uses = factorise(words.hashes)
        occurrence_idx = np.empty(len(distinct_hashes), np.int64)
        occurrence_idx[self.uses] = np.arange(len(self.uses))
        joined_words = " " + join_with_spaces(
            words.data, words.starts[occurrence_idx], words.lengths[occurrence_idx]
        ).decode(errors="replace")
        code_points = np.frombuffer(joined_words.lower().encode("utf-32-le"), "<u4")
        word_idx = np.cumsum(code_points == SPACE) - 1
        is_letter = np.strings.isalpha(code_points.view("<U1"))
        symbols = np.where(is_letter, code_points, SPACE)

        hashes = []
        ngram_word_idx = []
        rolling_hashes = mix64(symbols)
        is_valid = np.ones(len(code_points), bool)
        for offset in range(1, max(NGRAM_ORDERS)):
            rolling_hashes = mix64(rolling_hashes[:-1] ^ symbols[offset:])
            is_valid = is_valid[:-1] & (
                is_letter[offset - 1 : -1]
                if offset > 1
                else is_letter[:-1] | is_letter[1:]
            )
            if offset + 1 in NGRAM_ORDERS:
                hashes.append(rolling_hashes[is_valid])
                ngram_word_idx.append(word_idx[: len(is_valid)][is_valid])
        self.hashes = np.concatenate(hashes)
        self.word = np.concatenate(ngram_word_idx)
        self.bounds = words.bounds
        self.distinct = len(distinct_hashes)

    def per_text(self, mask: np.ndarray) -> np.ndarray:
        """Count the n-grams selected by ``mask`` in each text, including repeated occurrences."""
        return row_sums(
            np.bincount(self.word[mask], minlength=self.distinct)[self.uses],
            self.bounds,
        )


def _count_ngrams(batch: pa.RecordBatch) -> Iterator[tuple]:
    for language in batch["lang"].unique():
        ngrams = _NGrams(batch["text"].filter(pc.equal(batch["lang"], language)))
        distinct_hashes, inverse_idx = factorise(ngrams.hashes)
        counts = np.bincount(inverse_idx, np.bincount(ngrams.uses)[ngrams.word]).astype(
            np.int64
        )
        yield pa.repeat(language, len(distinct_hashes)), distinct_hashes.view(
            np.int64
        ), counts


def _slice(masks: np.ndarray, bit: int) -> np.ndarray:
    return masks[bit // 64] & 1 << bit % 64 != 0
