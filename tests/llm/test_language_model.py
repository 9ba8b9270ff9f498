"""Test the Pitman-Yor sampler against an explicit Chinese restaurant process, and the scores against their formulas."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from holdfast.llm.language_model.model import PitmanYorModel, SamplingConfig
from holdfast.llm.language_model.seating import (
    sample_table_counts,
    sample_new_table_weights,
)
from tests.llm.support import documents, make_edge_case_rows, words_of

VOCABULARY = [f"w{i}" for i in range(60)]
SAMPLING = SamplingConfig(
    burn_in=1, samples=2, strength=1.0, bucket_tokens=1500, broadcast_words=16
)


def chained(seed, length=40):
    """Generate Markov chain text in which each word is usually followed by the next word in the vocabulary."""
    rng, index = random.Random(seed), seed
    words = []
    for _ in range(length):
        index = index + 1 if rng.random() < 0.8 else int(rng.expovariate(0.1))
        words.append(VOCABULARY[index % len(VOCABULARY)])
    return " ".join(words)


TRAINING_TEXTS = [*map(chained, range(200)), "w0 W1 " * 4000, "once only", None]
WORDS = [*VOCABULARY, "once", "only", "unseen"]
SHORT_TEXTS = [
    "",
    *WORDS,
    *(f"{first} {second}" for first in WORDS for second in WORDS),
]
SCORING_ROWS = [
    *make_edge_case_rows(),
    *((doc_id, chained(doc_id)) for doc_id in range(1000, 1050)),
    *enumerate(SHORT_TEXTS, 10_000),
]


@pytest.fixture(scope="module")
def model(spark):
    return PitmanYorModel.fit(documents(spark, enumerate(TRAINING_TEXTS)), SAMPLING)


@pytest.fixture(scope="module")
def scores(spark, model):
    return model.score(documents(spark, SCORING_ROWS)).collect()


def reference_mean_table_count(customers, weight, discount, sweeps):
    """Return a dish's mean table count under the standard Gibbs sampler, which reseats one customer at a time."""
    rng, table_sizes, table_counts = random.Random(0), [customers], []
    for _ in range(sweeps * customers):
        table_sizes[rng.choices(range(len(table_sizes)), table_sizes)[0]] -= 1
        table_sizes = [size for size in table_sizes if size] + [0]
        table_sizes[
            rng.choices(
                range(len(table_sizes)),
                [size - discount if size else weight for size in table_sizes],
            )[0]
        ] += 1
        table_counts.append(len(table_sizes) - (not table_sizes[-1]))
    return np.mean(table_counts[len(table_counts) // 4 :])


@pytest.mark.parametrize(
    ("customers", "weight", "sweeps"),
    [(2, 0.3, 9000), (12, 0.5, 4000), (256, 9.0, 250), (400, 9.0, 250)],
)
def test_mean_table_count_matches_reference_sampler(customers, weight, sweeps):
    samples = sample_table_counts(
        np.full(5000, customers), np.full(5000, weight), 0.5, np.arange(5000)
    )
    assert samples.mean() == pytest.approx(
        reference_mean_table_count(customers, weight, 0.5, sweeps), rel=0.04
    )


def test_new_table_weights_follow_gamma_distribution():
    samples = sample_new_table_weights(np.full(50_000, 4), 0.5, 1.0, np.arange(50_000))
    assert (samples.mean(), samples.var()) == pytest.approx((3.0, 1.5), rel=0.03)


def test_token_counts_and_base_scores_match_reference(model, scores):
    counts = Counter(
        token for text in TRAINING_TEXTS for token in [*words_of(text), None]
    )
    assert model.train_tokens == counts.total()
    expected = []
    for doc_id, text in SCORING_ROWS:
        tokens = [*words_of(text), None]
        base_score = sum(
            math.log10(
                (counts[token] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))
            )
            for token in tokens
        )
        expected.append(
            (
                doc_id or 0,
                len(tokens),
                sum(token in counts for token in tokens),
                base_score,
            )
        )
    actual = sorted(
        (row.doc_id or 0, row.n_tokens, row.n_known, row.base_score) for row in scores
    )
    assert np.allclose(actual, sorted(expected), rtol=1e-9, atol=0)


def test_probabilities_of_all_possible_texts_sum_to_one(scores):
    probs = {
        SHORT_TEXTS[row.doc_id - 10_000]: 10**row.score
        for row in scores
        if (row.doc_id or 0) >= 10_000
    }
    # Prepending a given word multiplies a text's probability by a factor that depends only on the text's first word.
    prepend_factors = np.array(
        [
            [probs[f"{first} {second}"] / probs[second] for second in WORDS]
            for first in WORDS
        ]
    )
    mass_by_first_word = np.linalg.solve(
        np.eye(len(WORDS)) - prepend_factors, [probs[word] for word in WORDS]
    )
    assert probs[""] + mass_by_first_word.sum() == pytest.approx(1, abs=1e-6)


def test_context_improves_held_out_scores(scores):
    held_out = [row for row in scores if 1000 <= (row.doc_id or 0) < 1050]
    assert all(row.base_score < row.score < 0 for row in held_out)
    assert all(
        row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
        for row in held_out
    )
    assert np.median([row.perplexity for row in held_out]) < 5


def test_scores_are_independent_of_bucketing_and_row_order(spark, scores):
    refitted_model = PitmanYorModel.fit(
        documents(spark, enumerate(TRAINING_TEXTS[::-1])),
        replace(SAMPLING, bucket_tokens=10**6),
    )
    refitted_scores = refitted_model.score(documents(spark, SCORING_ROWS)).collect()
    assert sorted(row.score for row in refitted_scores) == pytest.approx(
        sorted(row.score for row in scores), rel=1e-9
    )


def test_fit_and_score_handle_empty_input(spark):
    empty_model = PitmanYorModel.fit(documents(spark, []), SamplingConfig(0, 1))
    assert [
        tuple(row)
        for row in empty_model.score(documents(spark, [(1, "a b")])).collect()
    ] == [(1, 3, 0, 0.0, 0.0, 1.0)]
    assert empty_model.score(documents(spark, [])).collect() == []
