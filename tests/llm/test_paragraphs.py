"""Test paragraph deduplication against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations

import pytest

from holdfast.llm.paragraphs import (
    ParagraphDedupConfig,
    remove_repeated_paragraphs,
    find_repeated_paragraphs,
)
from tests.llm.support import (
    collect_row_counts,
    reference_connected_components,
    documents,
    jaccard,
    make_edge_case_rows,
    generate_text,
)


def edited(text, *positions):
    """Return a near duplicate of ``text`` with the words at the given positions replaced."""
    return " ".join(
        f"edit{pos}" if pos in positions else word
        for pos, word in enumerate(text.split())
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95])
def test_lsh_banding_meets_target_recall_within_hash_budget(threshold):
    bands, rows_per_band = ParagraphDedupConfig(threshold=threshold).banding()
    assert (
        1 - (1 - threshold**rows_per_band) ** bands >= 0.995
        and rows_per_band > 1
        and bands * rows_per_band <= 64
    )


def test_keeps_first_paragraph_of_each_connected_component(spark):
    base = generate_text(1, 100)
    chain = [
        edited(generate_text(2, 100), *range(10, 10 + 10 * num_edits, 10))
        for num_edits in range(8)
    ]
    texts = [
        *(edited(base, pos) for pos in range(5, 65)),
        *chain,
        generate_text(3, 100),
        edited(generate_text(3, 100), 20, 40, 60),
    ]
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if jaccard(texts[a], texts[b]) >= 0.8
    ]
    components = reference_connected_components(range(len(texts)), similar_pairs)
    assert jaccard(chain[0], chain[-1]) < 0.5 and 0.7 < jaccard(*texts[-2:]) < 0.8

    docs_df = documents(
        spark,
        (
            (doc_id, f"{generate_text(100 + doc_id, 30)}\n{text}\nEnd.")
            for doc_id, text in enumerate(texts)
        ),
    )
    spans_df = find_repeated_paragraphs(
        docs_df, ParagraphDedupConfig(passage_words=1000, block_rows=16)
    )
    duplicate_ids = [
        doc_id for doc_id, component in components.items() if doc_id > min(component)
    ]
    assert collect_row_counts(spans_df, "doc", "start", "end") == Counter(
        (doc_id, 30, 130) for doc_id in duplicate_ids
    )


def test_removes_duplicates_at_any_position_and_preserves_other_text(spark):
    passage = generate_text(1, 50)
    boilerplate = generate_text(2, 12)
    lines = [generate_text(10 + i, 40) for i in range(4)]
    shared_passage_rows = [
        (
            100 + i,
            f"{generate_text(100 + i, 200)} {passage} {generate_text(400 + i, 200)}\n{boilerplate}",
        )
        for i in range(300)
    ]
    case_variant = lines[0].replace("a", "A")
    shared_line_rows = [
        (1, f"{lines[0]}\n{lines[1]}"),
        (2, f" {lines[2]}\n{case_variant}\n\n{lines[3]}\n"),
        (3, lines[1]),
    ]
    docs_df = documents(
        spark, [*make_edge_case_rows(), *shared_passage_rows, *shared_line_rows]
    )
    result_df = remove_repeated_paragraphs(docs_df)
    rows = result_df.collect()

    assert result_df.columns == [*docs_df.columns, "removed"] and {
        row.spans for row in rows
    } == {"extra spans"}
    unchanged = Counter((row.doc_id, row.text) for row in rows if not row.removed)
    assert unchanged == Counter(
        [*make_edge_case_rows(), shared_passage_rows[0], shared_line_rows[0]]
    )
    modified = {row.doc_id: row for row in rows if row.removed}
    assert (modified.pop(2).text, modified.pop(3).text) == (
        f" {lines[2]}\n{lines[3]}\n",
        "",
    )
    for row in modified.values():
        ((start, end),) = row.removed
        assert (
            199 <= start
            and end <= 251
            and end - start >= 26
            and row.text.endswith(f"\n{boilerplate}")
        )


def test_removes_short_duplicate_paragraphs_unless_isolated(spark):
    # Synthetic duplicates of a text of under 50 words, whose lines are all shorter than the minimum excerpt length.
    title = generate_text(1, 2)
    first = generate_text(2, 20)
    aside = generate_text(3, 3)
    second = generate_text(4, 5)
    original = f"{title}\n{first}\n{aside}\n\n{second}"
    unique_lines = [generate_text(10 + i, 8) for i in range(7)]
    isolated_duplicate = f"{unique_lines[3]}\n{first}\n{unique_lines[4]}"
    cases = [
        (1, original, original),
        (2, original, ""),
        (3, title, ""),
        (4, edited(first, 19), ""),
        (5, edited(first, 10), edited(first, 10)),
        (6, f"{unique_lines[0]}\n{second}\n{edited(first, 0)}", unique_lines[0]),
        (
            7,
            f"{unique_lines[1]}\n{original}\n{unique_lines[2]}",
            f"{unique_lines[1]}\n{title}\n{unique_lines[2]}",
        ),
        (8, isolated_duplicate, isolated_duplicate),
        (8, isolated_duplicate, isolated_duplicate),
        (9, "\n".join(unique_lines[5:] * 2), "\n".join(unique_lines[5:])),
    ]
    result_df = remove_repeated_paragraphs(
        documents(spark, (case[:2] for case in cases))
    )
    assert collect_row_counts(result_df, "doc_id", "text") == Counter(
        (doc_id, expected_text) for doc_id, _, expected_text in cases
    )


def test_can_remove_isolated_lines_without_lowering_excerpt_threshold(spark):
    boilerplate = generate_text(1, 12)
    docs_df = documents(
        spark,
        (
            (
                doc_id,
                f"{boilerplate}\n{generate_text(10 + doc_id, 60)} {boilerplate}\nEnd.",
            )
            for doc_id in range(2)
        ),
    )
    spans_df = find_repeated_paragraphs(docs_df, ParagraphDedupConfig(lone_words=1))
    assert collect_row_counts(spans_df, "doc", "start", "end") == Counter(
        [(1, 0, 12), (1, 84, 85)]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_paragraphs(documents(spark, [])).collect() == []
