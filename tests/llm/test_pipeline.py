"""Test the output of each stage of the corpus pipeline."""

from collections import Counter

import corpus_pipeline
from tests.llm.support import collect_row_counts, documents, generate_text

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, removed string"


def run_pipeline_on_rows(spark, data_dir, rows):
    documents(spark, rows, SCHEMA).write.parquet(str(data_dir / "documents.parquet"))
    pieces_df = corpus_pipeline.run(
        spark, str(data_dir), output=str(data_dir / "stages")
    )
    return [
        spark.read.parquet(str(data_dir / "stages" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ], pieces_df


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = {
        doc_id: generate_text(doc_id, 120, "aeht" if doc_id % 2 else "oukz")
        for doc_id in range(20)
    }
    passage, unique_text = (generate_text(seed, 60, "aeht") for seed in (1, 99))
    # Synthetic cases: null text, no letters, another script, a duplicate text, a copied passage, an excerpt and a duplicate row.
    edge_cases = [
        (30, None),
        (31, "12 34"),
        (32, generate_text(32, 50, "αβγδ")),
        (33, clean_texts[2]),
    ]
    edge_cases += [(None, f"{unique_text}\n{passage}"), (35, passage)]
    rows = [
        (doc_id, text, f"l{doc_id % 2}", "web", len(text), "mine")
        for doc_id, text in clean_texts.items()
    ]
    rows += [
        (doc_id, text, None, None, None, "mine") for doc_id, text in edge_cases
    ] + [rows[4]]
    stage_dfs, pieces_df = run_pipeline_on_rows(spark, tmp_path, rows)

    assert all(
        stage_df.dtypes == documents(spark, [], SCHEMA).dtypes for stage_df in stage_dfs
    )
    for stage_df, extra_ids in zip(
        stage_dfs, ([33, 4, None, 35], [None, 35], [None]), strict=True
    ):
        assert collect_row_counts(stage_df, "doc_id") == Counter(
            (doc_id,) for doc_id in [*clean_texts, *extra_ids]
        )
    expected_texts = [*clean_texts.values(), unique_text]
    assert collect_row_counts(stage_dfs[-1], "text", "n_chars", "removed") == Counter(
        (text, len(text), "mine") for text in expected_texts
    )
    token_totals = pieces_df.groupBy("doc_id", "doc_tokens").sum("length").collect()
    assert {row[0] for row in token_totals} == {*clean_texts, None} and all(
        row[1] == row[2] for row in token_totals
    )


def test_empty_input_returns_no_rows_at_any_stage(spark, tmp_path):
    stage_dfs, pieces_df = run_pipeline_on_rows(spark, tmp_path, [])
    assert [df.count() for df in [*stage_dfs, pieces_df]] == [0, 0, 0, 0]
