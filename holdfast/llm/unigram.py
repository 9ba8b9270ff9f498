"""SentencePiece unigram encoding using Viterbi search, with lossless decoding."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from holdfast.errors import DataError
from holdfast.llm.support.arrays import (
    to_list_array,
    lengths_to_offsets,
    owners,
    slice_by_size,
    concat_ranges,
    run_offsets,
)
from holdfast.llm.support.batches import map_text_column
from holdfast.llm.support.tokenizer import SpanCache, resolve_tokenizer_path
from holdfast.llm.support.trie import DoubleArrayTrie
from holdfast.llm.support.words import SPACE, concat_with_delimiters

WORD_BOUNDARY_MARKER = "▁"
# Subtracted from the lowest piece score to score an out-of-vocabulary character, as in SentencePiece.
UNKNOWN_PENALTY = 10.0
LATTICE_BYTES = 1 << 17
_UNKNOWN_PIECE = -1


class UnigramCodec:
    """Encoder and decoder for a vocabulary of log-scored pieces. Both are column expressions and need no shuffle.

    A piece's id is its index in ``pieces``. ``byte_ids`` are the ids of bytes 0 to 255, and ``control_ids`` are the
    ids of control pieces; neither kind is matched against the text. Texts are not normalised and may be any length.
    Each value is processed independently: duplicate rows get identical ids, and an empty DataFrame stays empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        pieces: Sequence[tuple[str, float]],
        byte_ids: Sequence[int],
        control_ids: Sequence[int] = (),
    ) -> None:
        if len(byte_ids) != 256:
            raise DataError("the vocabulary needs a piece for each of the 256 bytes")
        special_surfaces = {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)
        } | dict.fromkeys(control_ids, b"")
        surfaces = [
            special_surfaces.get(
                piece_id, piece.replace(WORD_BOUNDARY_MARKER, " ").encode()
            )
            for piece_id, (piece, _) in enumerate(pieces)
        ]
        surface_to_id = {
            surface: piece_id
            for piece_id, surface in enumerate(surfaces)
            if piece_id not in special_surfaces
        }
        min_score = min(
            (pieces[piece_id][1] for piece_id in surface_to_id.values()), default=0.0
        )
        self._by_word = not any(
            b" " in surface.lstrip(b" ") for surface in surface_to_id
        )
        self._tables = spark.sparkContext.broadcast(
            {
                "trie": tuple(DoubleArrayTrie.of(surface_to_id)),
                "scores": np.array(
                    [*(score for _, score in pieces), min_score - UNKNOWN_PENALTY]
                ),
                "byte_ids": np.array(byte_ids),
                "surfaces": pa.array(surfaces, pa.binary()),
            }
        )

    @classmethod
    def load(cls, spark: SparkSession, model_path: str) -> "UnigramCodec":
        """Load the pieces and scores from a SentencePiece model of any type that has byte fallback."""
        model = SentencePieceProcessor(
            model_file=str(resolve_tokenizer_path(model_path))
        )
        ids = range(model.get_piece_size())
        pieces = [
            (model.id_to_piece(piece_id), model.get_score(piece_id)) for piece_id in ids
        ]
        control_ids = [
            piece_id
            for piece_id in ids
            if model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_unused(piece_id)
        ]
        return cls(
            spark,
            pieces,
            sorted(filter(model.is_byte, ids), key=model.id_to_piece),
            control_ids,
        )

    def encode(self, text: Column | str) -> Column:
        """Return the token ids of the highest-scoring segmentation of the whole text.

        A word boundary marker is prepended to the text and replaces each space. Out-of-vocabulary characters
        fall back to bytes, as do literal markers in the text, so they survive a round trip. Ties go to the
        longest final piece. An empty text returns an empty array, and a null text returns null.
        """
        return F.when(
            F.isnotnull(text), map_text_column(text, self._encode_texts, "array<int>")
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids, converting word boundary markers to spaces and dropping the leading one.

        Control, null and out-of-vocabulary ids are skipped. Invalid UTF-8 is replaced with U+FFFD.
        A null array returns null.
        """

        def decode_batch(id_arrays: pa.Array) -> pa.Array:
            return self._decode_arrays(id_arrays)

        return F.arrow_udf(decode_batch, "string")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the token ``ids`` and whether decoding ``restored`` the text, or null for a null text."""

        def encode_and_verify(texts: pa.Array) -> pa.Array:
            ids = self._encode_texts(texts)
            restored = pc.equal(self._decode_arrays(ids).cast(texts.type), texts)
            return pa.StructArray.from_arrays([ids, restored], ["ids", "restored"])

        return F.when(
            F.isnotnull(text),
            map_text_column(
                text, encode_and_verify, "struct<ids: array<int>, restored: boolean>"
            ),
        )

    def _decode_arrays(self, id_arrays: pa.Array) -> pa.Array:
        surfaces = self._tables.value["surfaces"]
        flat_ids = id_arrays.flatten().fill_null(-1).to_numpy()
        parts = surfaces.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(surfaces)))
        ).fill_null(b"")
        joined = pc.binary_join(
            to_list_array(
                parts,
                lengths_to_offsets(id_arrays.value_lengths().fill_null(0).to_numpy()),
            ),
            b"",
        )
        decoded = [
            text.removeprefix(b" ").decode(errors="replace")
            for text in joined.to_pylist()
        ]
        return pc.if_else(id_arrays.is_valid(), pa.array(decoded, pa.string()), None)

    def _encode_texts(self, texts: pa.Array) -> pa.Array:
        """Encode a batch of texts. If no piece crosses a word boundary, frequent words are segmented once and cached."""
        is_non_empty = pc.binary_length(texts).to_numpy() > 0
        data, text_offsets = concat_with_delimiters(
            texts.filter(is_non_empty), before=b" "
        )
        is_span_start = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_span_start[1:-1] = (data[1:] == SPACE) & (data[:-1] != SPACE)
        is_span_start[text_offsets] = True
        span_offsets = np.flatnonzero(is_span_start)
        cache = SpanCache.kept_with(self._tables)
        ids, id_offsets = cache.encode(
            data, span_offsets[:-1], np.diff(span_offsets), self._encode_spans
        )
        return to_list_array(
            ids,
            id_offsets[np.searchsorted(span_offsets, text_offsets)][
                lengths_to_offsets(is_non_empty)
            ],
        )

    def _encode_spans(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        tables, ids, counts = self._tables.value, [], []
        for chunk in slice_by_size(lengths, LATTICE_BYTES):
            text = data[concat_ranges(starts[chunk], lengths[chunk])]
            span_offsets = lengths_to_offsets(lengths[chunk])
            arc_starts, arc_ends, piece_ids = _viterbi_decode(
                _build_lattice(DoubleArrayTrie(*tables["trie"]), text, span_offsets),
                tables["scores"],
            )
            tokens_per_arc = np.where(
                piece_ids == _UNKNOWN_PIECE, arc_ends - arc_starts, 1
            )
            positions = concat_ranges(arc_starts, tokens_per_arc)
            piece_ids = np.repeat(piece_ids, tokens_per_arc)
            ids.append(
                np.where(
                    piece_ids == _UNKNOWN_PIECE,
                    tables["byte_ids"][text[positions]],
                    piece_ids,
                )
            )
            counts.append(np.diff(np.searchsorted(positions, span_offsets)))
        return np.concatenate(ids), lengths_to_offsets(np.concatenate(counts))


def _build_lattice(
    trie: DoubleArrayTrie, text: np.ndarray, span_offsets: np.ndarray
) -> np.ndarray:
    """Return the start, end and piece id of every arc in the spans. Out-of-vocabulary characters get an unknown arc."""
    is_char_start = np.append(text & 0xC0 != 0x80, True)
    is_char_start[span_offsets] = True
    char_offsets = np.flatnonzero(is_char_start)
    char_idx = np.cumsum(is_char_start) - 1
    arcs = trie.matches(
        text,
        char_offsets[:-1],
        span_offsets[1:][owners(span_offsets)[char_offsets[:-1]]],
    )
    arcs = arcs[:, is_char_start[arcs[1]]]
    is_unknown = np.ones(len(char_offsets) - 1, bool)
    is_unknown[char_idx[arcs[0]][char_idx[arcs[1]] == char_idx[arcs[0]] + 1]] = False
    return np.hstack(
        [
            arcs,
            [
                char_offsets[:-1][is_unknown],
                char_offsets[1:][is_unknown],
                np.full(is_unknown.sum(), _UNKNOWN_PIECE),
            ],
        ]
    )


def _viterbi_decode(arcs: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return the arcs of the best path, in order.

    The lattice is split at cut points (positions that no arc crosses), and the search is vectorised across segments.
    """
    num_positions = arcs[1].max() + 1
    crossing_counts = np.cumsum(
        np.bincount(arcs[0] + 1, minlength=num_positions)
        - np.bincount(arcs[1], minlength=num_positions)
    )
    is_cut_point = crossing_counts == 0
    positions = np.arange(num_positions)
    depth = (positions - np.maximum.accumulate(np.where(is_cut_point, positions, 0)))[
        arcs[0]
    ]
    order = np.argsort(depth.astype(np.min_scalar_type(depth.max())), kind="stable")
    starts, ends, pieces = arcs = arcs[:, order]

    best_scores = np.full(num_positions, -np.inf)
    backpointers = np.zeros(num_positions, np.int64)
    arc_scores = scores[pieces]
    for lo, hi in pairwise(run_offsets(depth[order]).tolist()):
        path_scores = arc_scores[lo:hi] + (best_scores[starts[lo:hi]] if lo else 0.0)
        improved = np.flatnonzero(path_scores > best_scores[ends[lo:hi]])
        targets = ends[lo + improved]
        best_scores[targets], backpointers[targets] = (
            path_scores[improved],
            lo + improved,
        )

    on_path = np.zeros(num_positions, bool)
    frontier = np.flatnonzero(is_cut_point)[1:]
    while len(frontier):
        on_path[frontier] = True
        frontier = starts[backpointers[frontier]]
        frontier = frontier[~is_cut_point[frontier]]
    return arcs[:, backpointers[on_path]]
