"""Training and scoring for the Pitman-Yor language model."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.language_model.buckets import (
    Layout,
    BucketVocabulary,
    repartition_round_robin,
    expanded,
    get_hashed_codes,
    compress_matrix,
)
from holdfast.llm.language_model.counts import (
    decode_bigram_counts,
    count_bigrams,
    count_words,
    init_seating,
)
from holdfast.llm.language_model.sweeps import Priors, Seating, run_gibbs_sweeps
from holdfast.llm.support.arrays import (
    lengths_to_offsets,
    owners,
    lookup_sorted,
    run_offsets,
)
from holdfast.llm.support.batches import (
    BATCH_BYTES,
    map_groups,
    map_partitions,
    map_texts,
    checkpoint_and_free_shuffle,
)
from holdfast.llm.support.documents import (
    DOC_KEY_COLUMNS,
    build_doc_key,
    decode_nullable_id,
)
from holdfast.operators.frames import aggregate, collect_small, create_local_df

HEAVY_BUCKETS = 10_000
# Token scores are summed as fixed-point multiples of this unit, which is exact in any order and compresses well.
SCORE_UNIT = 2.0**-32
_TEXT_SUMS_SCHEMA = "doc bigint, digest bigint, n_tokens bigint, n_known bigint, base_score double, score double"


@dataclass(frozen=True)
class SamplingConfig:
    """Gibbs sampling settings. The first ``burn_in`` sweeps are discarded and the next ``samples`` are kept.

    ``strength`` applies to all restaurants, ``bucket_tokens`` sizes each task, ``broadcast_words`` caps the broadcast.
    """

    burn_in: int = 2
    samples: int = 3
    strength: float = 100.0
    seed: int = 42
    bucket_tokens: int = 3_000_000
    broadcast_words: int = 1 << 19


@dataclass(frozen=True)
class PitmanYorModel:
    """A fitted bigram model. Its counts and seating samples stay on the cluster as checkpointed DataFrames."""

    train_tokens: int
    priors: Priors
    layout: Layout
    vocabulary: DataFrame
    dishes: DataFrame
    samples: tuple[Seating, ...]

    @classmethod
    def fit(
        cls, docs_df: DataFrame, config: SamplingConfig | None = None
    ) -> "PitmanYorModel":
        """Train on the full ``text`` of every row, including duplicates. Null text is treated as empty.

        Tokens are ASCII-lowercased words followed by one end-of-text token. No words or bigrams are pruned. Both
        discounts are estimated from the number of dishes with exactly one and exactly two customers.
        """
        config = config or SamplingConfig()
        texts_df = docs_df.select("text")
        word_counts_df = checkpoint_and_free_shuffle(count_words(texts_df))
        num_tokens, vocab_size = aggregate(
            word_counts_df, [], tokens="coalesce(sum(uses), 0)", words="count(*)"
        ).first()
        num_buckets = max(
            docs_df.sparkSession.sparkContext.defaultParallelism,
            math.ceil(num_tokens / config.bucket_tokens),
        )
        layout = Layout.of(word_counts_df, config.broadcast_words, num_buckets)

        bigram_counts_df = checkpoint_and_free_shuffle(count_bigrams(texts_df, layout))
        vocabulary_df = checkpoint_and_free_shuffle(init_seating(bigram_counts_df))
        bigram_count_of_counts = aggregate(
            bigram_counts_df, [], once="sum(once)", twice="sum(twice)"
        ).first()
        parent_count_of_counts = aggregate(
            vocabulary_df, [], once="count_if(served = 1)", twice="count_if(served = 2)"
        ).first()
        priors = Priors(
            config.strength,
            _estimate_discount(*bigram_count_of_counts),
            _estimate_discount(*parent_count_of_counts),
            vocab_size,
        )
        sweeps = run_gibbs_sweeps(
            layout,
            priors,
            bigram_counts_df,
            vocabulary_df,
            config.burn_in + config.samples,
            config.seed,
        )
        return cls(
            num_tokens,
            priors,
            layout,
            vocabulary_df,
            bigram_counts_df,
            tuple(islice(sweeps, config.burn_in, None)),
        )

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` per input row.

        ``score`` is the log10 probability of the full text, and ``base_score`` is the same under a unigram model
        with add-0.5 smoothing. ``n_known`` counts the tokens seen in training. Null or empty text is scored as a
        single end-of-text token. Null ids and duplicate rows are scored normally. A model trained on empty input
        scores every text as 0. Other columns are ignored, and empty input returns no rows.
        """
        sums_df = map_groups(
            self._bucket_sums(docs_df.select(*build_doc_key(), "text")),
            ["origin"],
            _sum_scores_by_text,
            _TEXT_SUMS_SCHEMA,
        )
        combined_df = sums_df.unionByName(
            docs_df.select(*build_doc_key(), F.lit(1).alias("copies")),
            allowMissingColumns=True,
        )
        totals_df = aggregate(
            combined_df,
            DOC_KEY_COLUMNS,
            **{
                name: f"sum({name})"
                for name in combined_df.columns
                if name not in DOC_KEY_COLUMNS
            },
        )
        return totals_df.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), "copies"))
        ).select(
            decode_nullable_id("doc").alias("doc_id"),
            *(
                F.expr(f"{name} div copies AS {name}")
                for name in ("n_tokens", "n_known")
            ),
            *(F.expr(f"{name} / copies AS {name}") for name in ("base_score", "score")),
            F.expr("pow(10, -score / n_tokens) AS perplexity"),
        )

    def _bucket_sums(self, texts_df: DataFrame) -> DataFrame:
        """Score bigrams in their buckets and return blocks of per-text partial sums, keyed by ``origin`` batch."""
        layout = self.layout
        splits_by_bucket = self._parts()
        requests_df = map_texts(
            texts_df,
            lambda batch: _requests(batch, layout),
            "bucket int, code bigint",
            BATCH_BYTES,
        )
        broadcast_stats, rare_stats_df = layout.deliver(self._word_facts(), requests_df)
        unknown_word_stats = np.array(
            self._word_values(0, [(0, 0, 0)] * len(self.samples))
        )
        scorer = _Scorer(
            broadcast_stats, unknown_word_stats, self.priors, self.train_tokens
        )

        model_df = self.dishes.select("bucket", "singles", "repeats")
        for df in (
            checkpoint_and_free_shuffle(rare_stats_df),
            *(sample.tables for sample in self.samples),
        ):
            model_df = model_df.unionByName(df, allowMissingColumns=True)
        skewed_buckets_df = F.broadcast(
            create_local_df(
                texts_df.sparkSession, splits_by_bucket.items(), "bucket int, parts int"
            )
        )
        replicated_model_df = model_df.join(
            skewed_buckets_df, "bucket", "left"
        ).withColumn("part", F.expr("explode(sequence(1, nvl(parts, 1)))"))
        schema = "bucket int, part int, origin bigint, pairs binary, texts binary"
        blocks_df = map_texts(
            texts_df,
            lambda batch: _build_bigram_blocks(batch, layout, splits_by_bucket),
            schema,
            BATCH_BYTES,
        )
        combined_df = blocks_df.unionByName(
            replicated_model_df.drop("parts"), allowMissingColumns=True
        )
        partitioned_df = repartition_round_robin(
            combined_df,
            layout.buckets + sum(splits_by_bucket.values()),
            F.expr("if(part = 1, bucket, hash(bucket, part))"),
        )
        sorted_df = partitioned_df.sortWithinPartitions(
            "bucket", "part", F.col("pairs").isNotNull()
        )
        return map_partitions(sorted_df, scorer.sums, "origin bigint, sums binary")

    def _word_values(
        self, word_count: Column | int, sample_counts: list[tuple]
    ) -> list:
        """Return a word's scoring statistics: its count, then per-sample parent probabilities and table counts."""
        parent_probs = (
            self.priors.parent(sample, *counts[:2])
            for sample, counts in zip(self.samples, sample_counts, strict=True)
        )
        return [word_count, *parent_probs, *(counts[2] for counts in sample_counts)]

    def _word_facts(self) -> DataFrame:
        count_columns = ("served", "parent_tables", "tables")
        words_df = self.vocabulary.select("code", "uses")
        sample_counts = []
        for i, sample in enumerate(self.samples):
            words_df = words_df.join(
                sample.words.select(
                    "code", F.struct(*count_columns).alias(f"sample{i}")
                ),
                "code",
                "left",
            )
            sample_counts.append(
                tuple(
                    F.coalesce(f"sample{i}.{name}", F.lit(1)) for name in count_columns
                )
            )
        return words_df.select(
            "code",
            F.array(*self._word_values(F.col("uses"), sample_counts)).alias("values"),
        )

    def _parts(self) -> dict[int, int]:
        """Return the number of splits for each skewed bucket, so that it can be scored by multiple tasks."""
        avg_bucket_tokens = max(1, self.train_tokens / self.layout.buckets)
        skewed_df = self.dishes.filter(F.col("tokens") > 2 * avg_bucket_tokens).select(
            "bucket", "tokens"
        )
        largest_buckets = collect_small(
            skewed_df.orderBy(F.desc("tokens")).limit(HEAVY_BUCKETS)
        )
        return {
            row["bucket"]: math.ceil(row["tokens"] / avg_bucket_tokens)
            for row in largest_buckets
        }


@dataclass(frozen=True)
class _Scorer:
    """Scoring state shared by all buckets. Each bucket's model rows must precede its streamed bigram blocks."""

    shared: Broadcast
    unknown: np.ndarray
    priors: Priors
    train_tokens: int

    def sums(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, group in groupby(rows, itemgetter("bucket", "part")):
            model_rows, bucket_model = [], None
            for row in group:
                if row["pairs"] is None:
                    model_rows.append(row)
                    continue
                bucket_model = bucket_model or _BucketModel(self, model_rows)
                text_metadata = expanded(row["texts"])
                scores = bucket_model.token_scores(*expanded(row["pairs"]))
                sums = np.add.reduceat(
                    scores, lengths_to_offsets(text_metadata[2])[:-1], axis=1
                )
                yield [row["origin"]], [
                    compress_matrix(np.vstack([text_metadata, sums]))
                ]


class _BucketModel:
    """The model shard for one bucket: its word statistics and discounted bigram counts."""

    def __init__(self, scorer: _Scorer, rows: list[dict]) -> None:
        rare_block = next((row["parcel"] for row in rows if row["parcel"]), None)
        self.scorer = scorer
        self.lexicon = BucketVocabulary(scorer.shared, rare_block, scorer.unknown)
        contexts, words, counts = next(
            (decode_bigram_counts(row) for row in rows if row["repeats"]),
            np.empty((3, 0), np.int64),
        )
        mean_tables = np.mean(
            [expanded(row["seated"])[0] for row in rows if row["seated"]] or [[]],
            axis=0,
        )
        discounted_counts = counts - scorer.priors.discount * np.append(
            mean_tables, np.ones(len(counts) - len(mean_tables))
        )
        contexts = self.lexicon.rows(contexts)
        words = self.lexicon.rows(words)
        in_vocabulary = self.lexicon.knows(contexts) & self.lexicon.knows(words)
        keys = (contexts * len(self.lexicon) + words)[in_vocabulary]
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.own = np.append(discounted_counts[in_vocabulary][order], 0.0)

    def token_scores(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Score bigrams as three rows: a known-word flag, then the negated base score and score in ``SCORE_UNIT``."""
        priors = self.scorer.priors
        context_rows = self.lexicon.rows(contexts)
        word_rows = self.lexicon.rows(words)
        context_stats = self.lexicon[context_rows]
        word_stats = self.lexicon[word_rows]
        num_samples = len(self.scorer.unknown) // 2
        discounted_counts = self.own[
            lookup_sorted(self.keys, context_rows * len(self.lexicon) + word_rows)
        ]
        backoff_weights = (
            priors.strength + priors.discount * context_stats[:, -num_samples:]
        )
        backoff_mass = (
            np.einsum("ij,ij->i", backoff_weights, word_stats[:, 1:-num_samples])
            / num_samples
        )
        unigram_probs = (word_stats[:, 0] + 0.5) / (
            self.scorer.train_tokens + 0.5 * (priors.vocabulary + 1)
        )
        probs = np.stack(
            [
                unigram_probs,
                (discounted_counts + backoff_mass)
                / (priors.strength + context_stats[:, 0]),
            ]
        )
        return np.vstack(
            [
                word_stats[:, 0] > 0,
                np.rint(np.log10(probs) / -SCORE_UNIT).astype(np.int64),
            ]
        )


def _estimate_discount(num_singletons: int | None, num_doubletons: int | None) -> float:
    return (
        float(
            np.clip(num_singletons / (num_singletons + 2 * num_doubletons), 0.1, 0.95)
        )
        if num_singletons
        else 0.5
    )


def _requests(batch: pa.RecordBatch, layout: Layout) -> Iterator[tuple]:
    bigrams = layout.pairs(batch["text"])[0]
    bigrams = bigrams[:, np.maximum(*bigrams) >= layout.ranked]
    if codes_by_bucket := {
        bucket: get_hashed_codes(bigrams[:, indices])
        for bucket, indices in layout.deal(bigrams)
    }:
        yield np.repeat(
            list(codes_by_bucket), [len(codes) for codes in codes_by_bucket.values()]
        ), np.concatenate(list(codes_by_bucket.values()))


def _build_bigram_blocks(
    batch: pa.RecordBatch, layout: Layout, splits_by_bucket: dict[int, int]
) -> Iterator[tuple]:
    """Build two blocks per bucket: its bigrams in text order, and each text's document key and bigram count."""
    bigrams, offsets = layout.pairs(batch["text"])
    text_indices, (doc_ids, digests) = owners(offsets), (
        batch[name].to_numpy() for name in DOC_KEY_COLUMNS
    )
    rows = []
    batch_key = int((doc_ids ^ digests).sum())
    for bucket, indices in layout.deal(bigrams):
        text_offsets = run_offsets(text_indices[indices])
        bucket_text_indices = text_indices[indices[text_offsets[:-1]]]
        text_metadata = np.stack(
            [
                doc_ids[bucket_text_indices],
                digests[bucket_text_indices],
                np.diff(text_offsets),
            ]
        )
        rows.append(
            (
                bucket,
                1 + batch_key % splits_by_bucket.get(bucket, 1),
                batch_key,
                compress_matrix(bigrams[:, indices]),
                compress_matrix(text_metadata),
            )
        )
    yield tuple(zip(*rows, strict=True))


def _sum_scores_by_text(blocks: pa.RecordBatch) -> Iterator[tuple]:
    sums = np.concatenate(
        [expanded(block) for block in blocks["sums"].to_pylist()], axis=1
    )
    sums = sums[:, np.lexsort(sums[:2])]
    starts = run_offsets(sums[0], sums[1])[:-1]
    n_tokens, n_known, base_score, score = np.add.reduceat(sums[2:], starts, axis=1)
    yield *sums[
        :2, starts
    ], n_tokens, n_known, -base_score * SCORE_UNIT, -score * SCORE_UNIT
