"""Tests for document lengths in flat token files, checked against a reference split."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import tokenizers

from holdfast.errors import DataError
from holdfast.llm.support.tokenizer import Tokenizer, resolve_tokenizer_path
from holdfast.llm.token_files import (
    TokenFormat,
    read_document_lengths,
    write_token_files,
)
from holdfast.sources import files
from tests.llm.support import documents, make_edge_case_rows

# Synthetic files. In the last two, the byte pattern of separator ID 1 also spans two adjacent token IDs.
TOKEN_FILES = {
    "empty.bin": [],
    "only ends.bin": [1, 1, 1],
    "no end 100%.bin": [5] * 20,
    "long.bin": [256, 0, 1, *[7] * 30, 1, 1, 9],
    "random.bin": np.random.default_rng(0).choice([0, 1, 256, 257], 500).tolist(),
}


def reference_split(name, ids):
    ends = [pos for pos, token_id in enumerate(ids) if token_id == 1] + [len(ids)] * (
        ids[-1:] not in ([], [1])
    )
    starts = [0, *(end + 1 for end in ends)]
    return [
        (name, index, starts[index], end - starts[index], end < len(ids))
        for index, end in enumerate(ends)
    ]


@pytest.mark.parametrize(
    ("width", "block", "ranged"),
    [(2, 1, True), (2, 7, True), (4, 10, True), (2, 7, False)],
)
def test_documents_are_merged_across_block_boundaries(
    spark, tmp_path, monkeypatch, width, block, ranged
):
    if not ranged:
        monkeypatch.setattr(files, "ARROW_SCHEMES", {})
    for name, ids in TOKEN_FILES.items():
        np.array(ids, f"<u{width}").tofile(tmp_path / name)
    actual = read_document_lengths(
        spark, tmp_path, TokenFormat(1, width), block_tokens=block
    ).collect()
    expected = [
        row for name, ids in TOKEN_FILES.items() for row in reference_split(name, ids)
    ]
    assert sorted((Path(row.file).name, *row[1:]) for row in actual) == sorted(expected)


def test_rejects_file_truncated_mid_token(spark, tmp_path):
    (tmp_path / "torn.bin").write_bytes(b"abc")
    with pytest.raises(DataError, match="torn.bin"):
        read_document_lengths(spark, tmp_path, TokenFormat(1))


@pytest.mark.parametrize(
    "rows",
    [[], [*make_edge_case_rows(), (1, "a forged <|endoftext|> end")]],
    ids=["empty", "odd"],
)
def test_write_read_round_trip_preserves_document_lengths(spark, tmp_path, rows):
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        str(resolve_tokenizer_path("word_bpe_49k.json"))
    )
    reference_tokenizer.encode_special_tokens = True
    tokenizer = Tokenizer(spark, "word_bpe_49k.json", plain_specials=True)
    token_format = TokenFormat(49407)
    write_token_files(
        documents(spark, rows), tokenizer, str(tmp_path / "ids"), token_format
    )
    actual = read_document_lengths(
        spark, tmp_path / "ids", token_format, block_tokens=50_000
    ).collect()
    expected = [
        (len(reference_tokenizer.encode(text or "", add_special_tokens=False)), True)
        for _, text in rows
    ]
    assert Counter((row.n_tokens, row.terminated) for row in actual) == Counter(
        expected
    )
