"""Tests for unigram encoding: comparison with reference Viterbi and SentencePiece, and lossless round trips."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from holdfast.llm.support.tokenizer import resolve_tokenizer_path
from holdfast.llm.support.trie import DoubleArrayTrie
from holdfast.llm.unigram import UnigramCodec
from tests.llm.support import documents, make_edge_case_rows, generate_text

MODEL_FILE = "piece_bpe_32k.model"
BYTE_PIECES = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]


@pytest.fixture(scope="module")
def codec(spark):
    return UnigramCodec.load(spark, MODEL_FILE)


def encode_texts(spark, codec, texts):
    return [
        row[0]
        for row in documents(spark, enumerate(texts))
        .select(codec.encode("text"))
        .collect()
    ]


def reference_viterbi(text, pieces):
    piece_ids = {piece: i for i, (piece, _) in enumerate(pieces)}
    unk_score = min(score for _, score in pieces) - 10
    normalized = f" {text}".replace(" ", "▁") if text else ""
    best = [(0.0, [])]
    for end in range(1, len(normalized) + 1):
        arcs = [
            (start, pieces[piece_ids[substring]][1], [piece_ids[substring]])
            for start in range(end)
            if (substring := normalized[start:end]) in piece_ids
        ]
        if normalized[end - 1] not in piece_ids:
            arcs.append((end - 1, unk_score, list(normalized[end - 1].encode())))
        paths = [
            (best[start][0] + score, best[start][1] + token_ids)
            for start, score, token_ids in arcs
        ]
        best.append(max(paths, key=lambda path: path[0]))
    return best[-1][1]


@settings(deadline=None, database=None, max_examples=40)
@given(st.sets(st.binary(min_size=1, max_size=4), max_size=60))
def test_trie_matches_brute_force_search(keys):
    entries = {key: key_id for key_id, key in enumerate(keys)}
    data = b"".join(keys) + b"\x00\xff"
    starts = np.arange(len(data))
    actual = DoubleArrayTrie.of(entries).matches(
        np.frombuffer(data, np.uint8), starts, np.full(len(data), len(data))
    )
    expected = {
        (start, start + len(key), key_id)
        for key, key_id in entries.items()
        for start in starts
        if data.startswith(key, start)
    }
    assert set(map(tuple, actual.T.tolist())) == expected


@pytest.mark.parametrize("across_words", [[], ["a▁b", "b▁"]])
def test_segmentation_matches_reference_viterbi(spark, across_words):
    rng = random.Random(0)
    # Synthetic vocabulary with integer scores to force tied paths. "c" only appears inside longer pieces.
    vocab = [
        "▁",
        "▁▁",
        "a",
        "b",
        "é",
        "ab",
        "ba",
        "aa",
        "▁a",
        "▁ab",
        "aba",
        "bc",
        "cé",
        "abab",
        *across_words,
    ]
    pieces = [*BYTE_PIECES, *((piece, -float(rng.randint(1, 4))) for piece in vocab)]
    texts = [
        "".join(rng.choices("aaabbbcé東  ", k=rng.randint(0, 40))) for _ in range(300)
    ]
    expected = [reference_viterbi(text, pieces) for text in texts]
    assert (
        encode_texts(spark, UnigramCodec(spark, pieces, range(256)), texts) == expected
    )


def test_segmentation_matches_or_outscores_sentencepiece_unigram(spark, codec):
    # Appending a field to a protocol buffer overrides it: trainer_spec.model_type = UNIGRAM.
    processor = SentencePieceProcessor(
        model_proto=resolve_tokenizer_path(MODEL_FILE).read_bytes()
        + b"\x12\x02\x18\x01"
    )
    texts = [
        *(generate_text(seed, 12, "etaoinsh") for seed in range(200)),
        "Unbelievably, the café re-opened",
    ]
    paths = zip(encode_texts(spark, codec, texts), processor.encode(texts), strict=True)
    gains = [
        sum(map(processor.get_score, actual)) - sum(map(processor.get_score, reference))
        for actual, reference in paths
        if actual != reference
    ]
    assert len(gains) < len(texts) / 100 and all(gain > 0 for gain in gains)


def test_encode_decode_round_trip_is_lossless(spark, codec):
    rows = [
        *make_edge_case_rows(),
        (1, " "),
        (2, "  two  spaces ▁a marker▁ "),
        (3, "<s> <0x41> </s>\n𓀀"),
        (4, " " * 5000),
    ]
    encoded_df = documents(spark, rows).select(
        "text", codec.encode("text").alias("ids")
    )
    actual = encoded_df.withColumns(
        {"back": codec.decode("ids"), "both": codec.round_trip("text")}
    ).collect()
    assert all(
        row.both == (None if row.text is None else (row.ids, True)) for row in actual
    )
    assert [row.back for row in actual] == [text for _, text in rows]
    assert [row.ids for row in actual[:2]] == [None, []] and min(
        min(row.ids) for row in actual if row.ids
    ) > 2
    assert encode_texts(spark, codec, []) == []


def test_decode_handles_special_invalid_and_null_ids(spark, codec):
    rows = [
        ([1, 22557, 1526, 2],),
        ([None, -1, 99_999, 0, 1526],),
        ([3 + 0xC3],),
        ([],),
        (None,),
    ]
    actual = (
        spark.createDataFrame(rows, "ids array<bigint>")
        .select(codec.decode("ids"))
        .collect()
    )
    assert [row[0] for row in actual] == ["Hello world", "world", "\ufffd", "", None]
