"""Batch tokenization with a per-word cache, so frequent words are not re-encoded."""

import os
from collections.abc import Callable
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from holdfast.llm.support.arrays import lengths_to_offsets, concat_ranges
from holdfast.llm.support.words import Words, join_with_spaces, hash_spans

CACHE_BITS = 21
CACHED_IDS = 8_000_000
WORD_BATCH_SIZE = 256
SpanEncoder = Callable[
    [np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
]
_CACHE_ENTRY_DTYPE = np.dtype([("key", "u8"), ("first", "i4"), ("count", "i4")])
# If encoding this text whole and word by word gives the same ids, the tokenizer ignores whitespace.
_PROBE_TEXT = "  One two,\tthree.\n\nIt's   4 five 's \r\n"


def resolve_tokenizer_path(name: str) -> Path:
    """Resolve a tokenizer file path, either absolute or relative to the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), name)


class SpanCache:
    """A fixed-size, direct-mapped cache from byte spans to token ids. A slot collision evicts the older entry.

    The cache is cleared once it has stored more than ``CACHED_IDS`` ids.
    """

    def __init__(self) -> None:
        self._clear()

    @classmethod
    def kept_with(cls, broadcast: Broadcast) -> "SpanCache":
        """Get or create the cache in a broadcast dict. Workers retain the dict, so the cache persists across tasks."""
        if "cache" not in broadcast.value:
            broadcast.value["cache"] = cls()
        return broadcast.value["cache"]

    def encode(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        encoder: SpanEncoder,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and offsets of the spans, calling ``encoder`` to compute them for cache misses."""
        if self._stored > CACHED_IDS:
            self._clear()
        keys = hash_spans(data, starts, lengths) | 1
        slots = (keys >> 64 - CACHE_BITS).view(np.int64)
        entries = self._table.take(slots)
        if len(misses := np.flatnonzero(entries["key"] != keys)):
            _, first_indices, inverse = np.unique(
                keys[misses], return_index=True, return_inverse=True
            )
            unique_misses = misses[first_indices]
            self._table[slots[unique_misses]] = new_entries = self._store(
                keys[unique_misses],
                *encoder(data, starts[unique_misses], lengths[unique_misses]),
            )
            entries[misses] = new_entries[inverse]
        return self._ids[
            concat_ranges(entries["first"], entries["count"])
        ], lengths_to_offsets(entries["count"])

    def _store(
        self, keys: np.ndarray, ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        entries = np.empty(len(keys), _CACHE_ENTRY_DTYPE)
        end = self._stored + len(ids)
        entries["key"], entries["first"], entries["count"] = (
            keys,
            self._stored + offsets[:-1],
            np.diff(offsets),
        )
        if end > len(self._ids):
            self._ids = np.resize(self._ids, end)
        self._ids[self._stored : end], self._stored = ids, end
        return entries

    def _clear(self) -> None:
        self._table, self._ids, self._stored = (
            np.zeros(1 << CACHE_BITS, _CACHE_ENTRY_DTYPE),
            np.empty(2 * CACHED_IDS, np.int32),
            0,
        )


class Tokenizer:
    """A ``tokenizers`` definition, loaded on the driver and broadcast to executors. Adds no special tokens.

    With ``plain_specials``, special token strings are encoded as ordinary text, so input cannot inject them.
    """

    def __init__(
        self, spark: SparkSession, file: str, *, plain_specials: bool = False
    ) -> None:
        definition = resolve_tokenizer_path(file).read_text("utf-8")
        engine = tokenizers.Tokenizer.from_str(definition)
        full_text_ids, *per_word_ids = (
            engine.encode(text, add_special_tokens=False).ids
            for text in [_PROBE_TEXT, *_PROBE_TEXT.split()]
        )
        self.size = engine.get_vocab_size()
        self.special_ids = {
            token.content: token_id
            for token_id, token in engine.get_added_tokens_decoder().items()
        }
        self._by_word = full_text_ids == list(chain(*per_word_ids))
        self._plain_specials = plain_specials
        self._kept = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize whole texts given as bytes, returning flat token ids and per-text offsets."""
        if not self._by_word:
            decoded = (text.decode(errors="replace") for text in texts.to_pylist())
            ids = pa.array(
                [
                    self._engine().encode(text, add_special_tokens=False).ids
                    for text in decoded
                ]
            )
            return ids.flatten().cast(
                pa.int32()
            ).to_numpy(), ids.offsets.to_numpy().astype(np.int64)
        words = Words.of(texts)
        cache = SpanCache.kept_with(self._kept)
        ids, offsets = cache.encode(
            words.data, words.starts, words.lengths, self._encode_words
        )
        return ids, offsets[words.bounds]

    def _encode_words(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        engine, ids, counts = self._engine(), [], []
        for words in batched(
            join_with_spaces(data, starts, lengths)[:-1]
            .decode(errors="replace")
            .split(" "),
            WORD_BATCH_SIZE,
        ):
            encoded = engine.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, np.int32))
            counts.append(
                np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(words))
            )
        return np.concatenate(ids), lengths_to_offsets(np.concatenate(counts))

    def _engine(self) -> tokenizers.Tokenizer:
        worker_state = self._kept.value
        if "engine" not in worker_state:
            worker_state["engine"] = engine = tokenizers.Tokenizer.from_str(
                worker_state["definition"]
            )
            engine.encode_special_tokens = self._plain_specials
            engine.no_truncation()
            engine.no_padding()
        return worker_state["engine"]
