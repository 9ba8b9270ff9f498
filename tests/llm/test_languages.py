"""Test language identification on held-out documents and edge cases."""

from dataclasses import replace

import numpy as np
from pyspark.sql import functions as F

from holdfast.llm.jobs import language_id, read_documents
from holdfast.llm.languages import (
    NUM_HASH_SLOTS,
    LanguageFilters,
    filter_by_language_score,
)
from tests.llm.support import documents, make_edge_case_rows, generate_text

SCHEMA = "doc_id bigint, text string, lang string"


def verdicts(spark, filters, texts):
    return [
        tuple(row[0])
        for row in documents(spark, enumerate(texts))
        .select(filters.identify("text"))
        .collect()
    ]


def test_identifies_language_of_held_out_documents(spark, tables):
    held_out_df = (
        language_id(spark, tables)
        .join(read_documents(spark, tables), "doc_id")
        .filter("held_out")
    )
    row_count, accuracy = held_out_df.selectExpr(
        "count(*)", "avg(int(lang_pred = lang))"
    ).first()
    assert row_count > 200 and accuracy > 0.97


def test_handles_more_than_64_languages_with_noisy_labels(spark):
    # Each synthetic language has its own three-letter alphabet; one in ten of its texts uses the next language's.
    alphabets = [
        "".join(map(chr, range(0x4E00 + 3 * i, 0x4E03 + 3 * i))) for i in range(71)
    ]
    rows = [
        (None, generate_text(seed, 60, alphabets[i + (seed == 0)]), f"l{i}")
        for i in range(70)
        for seed in range(10)
    ]
    rows += [(1, "unlabelled", None), (2, None, "l0"), (3, "12", "x")]
    filters = LanguageFilters.fit(documents(spark, rows, SCHEMA))
    predictions = verdicts(
        spark, filters, [generate_text(99, 30, alphabet) for alphabet in alphabets[:70]]
    )
    assert [lang for lang, _ in predictions] == [f"l{i}" for i in range(70)]
    assert min(score for _, score in predictions) > 0.9 and "x" not in filters.languages


def test_edge_case_texts_are_classified_and_filter_preserves_columns(spark):
    filters = LanguageFilters.fit(
        documents(spark, [(1, "été " * 9, "fr"), (2, "summer", "en")], SCHEMA)
    )
    assert verdicts(spark, filters, [None, "", " 12 — 🙂\n", "zzz"]) == [
        ("und", 0.0)
    ] * 3 + [("fr", 0.0)]
    assert verdicts(spark, filters, ["ÉTÉ!", "1summer2"]) == [("fr", 1.0), ("en", 1.0)]
    docs_df = documents(
        spark, [*make_edge_case_rows(), (None, "Summer"), (None, "Summer")]
    )
    assert (
        filter_by_language_score(docs_df, filters).collect()
        == docs_df.filter(F.col("text") == "Summer").collect()
    )


def test_corrects_for_false_positives_of_saturated_filter(spark):
    rows = [
        (1, generate_text(1, 900, "xyz"), "crowded"),
        (2, generate_text(2, 200), "own"),
    ]
    filters = LanguageFilters.fit(documents(spark, rows, SCHEMA))
    noisy_planes = filters.planes.value | (
        np.random.default_rng(0).random(NUM_HASH_SLOTS) < 0.9
    )
    saturated = replace(filters, planes=spark.sparkContext.broadcast(noisy_planes))
    corrected = replace(saturated, false_positive_rates=(0.9**3, 0.0))
    assert [
        verdicts(spark, variant, [generate_text(3, 3000)])[0][0]
        for variant in (saturated, corrected)
    ] == ["crowded", "own"]


def test_language_is_undetermined_without_training_labels(spark):
    filters = LanguageFilters.fit(documents(spark, [], SCHEMA))
    assert (
        verdicts(spark, filters, ["some text"]) == [("und", 0.0)]
        and verdicts(spark, filters, []) == []
    )
