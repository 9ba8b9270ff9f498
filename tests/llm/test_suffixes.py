"""Test suffix-array deduplication against a brute-force sliding-window reference."""

import random
from collections import Counter

import pytest

from holdfast.llm.suffixes import PassageDedupConfig, remove_repeated_passages
from tests.llm.support import documents, make_edge_case_rows, generate_text, words_of


def reference_remove_duplicate_spans(rows, window_size):
    """Return the words of each document that are not covered by a duplicate of an earlier window."""
    seen, remaining_words = set(), {}
    for doc_id, text in sorted(rows):
        words, removed_positions = words_of(text, fold_case=False), set()
        for pos in range(len(words) - window_size + 1):
            if (window := tuple(words[pos : pos + window_size])) in seen:
                removed_positions.update(range(pos, pos + window_size))
            seen.add(window)
        remaining_words[doc_id] = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
    return remaining_words


@pytest.mark.parametrize(
    "rules",
    [
        PassageDedupConfig(9, 3),
        PassageDedupConfig(9, 4, max_suffixes=60),
        PassageDedupConfig(9, 8, 1),
    ],
)
def test_removes_exactly_the_words_in_duplicate_windows(spark, many_partitions, rules):
    rng = random.Random(0)
    # Use a three-word vocabulary so that matches of every length overlap and tie.
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randint(0, 120))))
        for doc_id in rng.sample(range(999), 80)
    ]
    rows += [(1000, "a b " * 200), (1001, rows[3][1])]
    actual = remove_repeated_passages(documents(spark, rows), rules).collect()
    expected = reference_remove_duplicate_spans(rows, rules.min_words)
    assert {row.doc_id: words_of(row.text) for row in actual} == expected
    for row in actual:
        num_removed_words = len(words_of(dict(rows)[row.doc_id])) - len(
            expected[row.doc_id]
        )
        assert sum(end - start for start, end in row.removed) == num_removed_words


def test_removes_duplicate_fifty_word_passages_and_preserves_other_text(spark):
    passage = generate_text(1, 50)
    short_passage = generate_text(2, 49)
    shared_passage_rows = [
        (100 + i, f"before{i} {passage}\nafter{i} {short_passage} end{i}")
        for i in range(3000)
    ]
    rewrapped_row = (5000, "First line.\n" + passage.replace(" ", " \n ") + " rest ")
    docs_df = documents(
        spark,
        [
            *make_edge_case_rows(),
            *shared_passage_rows,
            rewrapped_row,
            (None, passage),
            (5001, passage.upper()),
        ],
    )
    result_df = remove_repeated_passages(docs_df, into="key")
    rows = result_df.collect()

    assert result_df.columns == docs_df.columns and {row["a.b"] for row in rows} == {
        "extra a.b"
    }
    expected = [
        *make_edge_case_rows(),
        shared_passage_rows[0],
        (5000, "First line.\nrest "),
        (None, ""),
        (5001, passage.upper()),
    ]
    expected += [
        (doc_id, text.replace(f" {passage}", ""))
        for doc_id, text in shared_passage_rows[1:]
    ]
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
