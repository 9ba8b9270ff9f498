"""Test sequence packing: exactly-once token placement, full windows, tiers and balanced steps."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.packing import (
    PackingConfig,
    Piece,
    assign_balanced_steps,
    pack_documents,
    plan_sequences,
)
from holdfast.llm.support import tokenizer as tokenizing
from holdfast.llm.support.tokenizer import Tokenizer, resolve_tokenizer_path
from tests.llm.support import documents, make_edge_case_rows, generate_text

TOKENIZER_FILE = "word_bpe_49k.json"
SMALL_PACKING_RULES = PackingConfig((8, 16, 32), step_tokens=64, min_piece=2)


def reference_token_ids(file, texts):
    hf_tokenizer = tokenizers.Tokenizer.from_file(str(resolve_tokenizer_path(file)))
    return [
        hf_tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("file", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_token_ids_match_reference_regardless_of_cache_state(spark, monkeypatch, file):
    monkeypatch.setattr(tokenizing, "CACHED_IDS", 500)
    rng = random.Random(0)
    tokenizer = Tokenizer(spark, file)
    fragments = [
        *"aAΣςİß'sé\u0301\u00a0\u2003\x1c\x85 \n\t.1²東🙂\x00",
        "<|endoftext|>",
        "'ll",
        "the ",
    ]
    for _ in range(5):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(60)
        ]
        ids, offsets = tokenizer.encode(pa.array([text.encode() for text in texts]))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(file, texts)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 100), min_size=1, max_size=50))
def test_every_token_is_placed_once_and_only_last_window_may_be_partial(lengths):
    sequences = plan_sequences(lengths, SMALL_PACKING_RULES)
    placed_tokens = [
        (doc_index, pos)
        for sequence in sequences
        for doc_index, start, size in sequence
        for pos in range(start, start + size)
    ]
    assert sorted(placed_tokens) == [
        (doc_index, pos)
        for doc_index, length in enumerate(lengths)
        for pos in range(length)
    ]
    sequence_lengths = [
        sum(piece.length for piece in sequence) for sequence in sequences
    ]
    assert (
        set(sequence_lengths[:-1]) <= set(SMALL_PACKING_RULES.tiers)
        and sequence_lengths[-1] <= 32
    )


def test_fills_long_windows_from_shorter_tiers_without_splitting():
    assert plan_sequences([52, 9, 3, 10, 6, 8], SMALL_PACKING_RULES) == [
        [Piece(0, 0, 32)],
        [Piece(0, 32, 20), Piece(1, 0, 9), Piece(2, 0, 3)],
        [Piece(3, 0, 10), Piece(4, 0, 6)],
        [Piece(5, 0, 8)],
    ]


def test_steps_have_single_tier_and_balanced_cost():
    windows = np.array([32] * 7 + [16] * 8)
    costs = np.array([60, 10, 50, 20, 40, 30, 1, *range(8)])
    steps = assign_balanced_steps(windows, costs, 64)
    assert np.bincount(steps, windows).tolist() == [64, 64, 64, 64, 64, 32]
    assert np.bincount(steps, costs).tolist() == [14, 14, 70, 70, 70, 1]


def test_packed_pieces_reconstruct_every_document(spark):
    rows = [
        *make_edge_case_rows(),
        *(
            (doc_id, generate_text(doc_id, 2 * doc_id, "ethao"))
            for doc_id in range(300)
        ),
    ]
    config = PackingConfig(shard_documents=120, pool_tokens=100_000)
    tokenizer = Tokenizer(spark, TOKENIZER_FILE)
    pieces = pack_documents(documents(spark, rows), tokenizer, 1, config).collect()

    packed_tokens = Counter()
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert (len(ids), piece.offset) == (
            piece.length,
            sequence_lengths[piece.sequence_id, piece.window],
        )
        sequence_lengths[piece.sequence_id, piece.window] += piece.length
        packed_tokens.update(
            (piece.doc_id, piece.doc_tokens, *token)
            for token in enumerate(ids, piece.start)
        )
    reference_docs = zip(
        rows,
        reference_token_ids(TOKENIZER_FILE, [text for _, text in rows]),
        strict=True,
    )
    assert packed_tokens == Counter(
        (doc_id, len(ids) + 1, *token)
        for (doc_id, _), ids in reference_docs
        for token in enumerate([*ids, 1])
    )
    assert all(size <= window for (_, window), size in sequence_lengths.items())
    assert (
        sum(size < window for (_, window), size in sequence_lengths.items()) <= 5
        and len({window for _, window in sequence_lengths}) > 1
    )
    assert set(
        pack_documents(
            documents(spark, rows[::-1]).coalesce(1), tokenizer, 1, config
        ).collect()
    ) == set(pieces)


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(
            documents(spark, []), Tokenizer(spark, TOKENIZER_FILE), 1
        ).collect()
        == []
    )
