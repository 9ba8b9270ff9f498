"""Document keys, and helpers for applying a sparse set of per-document decisions to a full corpus.

A document's key is ``doc``, its id with nulls sorting last, plus ``digest``, a hash of its text. Rows with
the same id but different texts are therefore distinct documents, while duplicate rows count as one.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.support.arrays import to_list_array, lengths_to_offsets, owners
from holdfast.llm.support.batches import checkpoint_and_free_shuffle, encode_utf8
from holdfast.llm.support.sieve import split_by_bloom_filter
from holdfast.llm.support.words import Words

DOC_KEY_COLUMNS = ("doc", "digest")
POSITION_COLUMNS = (*DOC_KEY_COLUMNS, "start")
SPANS_SCHEMA = "doc bigint, digest bigint, start int, end int"
_NULL_ID_SENTINEL = 2**63 - 1
_REMOVED_SPANS_TYPE = "array<struct<start: int, end: int>>"


def encode_nullable_id(name: str) -> Column:
    """Cast an id column to bigint, replacing nulls with a sentinel that sorts last."""
    return F.coalesce(F.col(name).cast("bigint"), F.lit(_NULL_ID_SENTINEL))


def decode_nullable_id(name: str) -> Column:
    """Reverse ``encode_nullable_id`` by converting the sentinel back to null."""
    return F.nullif(F.col(name), F.lit(_NULL_ID_SENTINEL))


def build_doc_key() -> tuple[Column, Column]:
    """Return the document key columns, ``doc`` and ``digest``."""
    return encode_nullable_id("doc_id").alias("doc"), F.xxhash64("text").alias("digest")


def get_unused_column_name(df: DataFrame, prefix: str) -> str:
    """Return a column name that is not already in the DataFrame, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix_length in count()
        if (name := prefix + "_" * suffix_length) not in existing_names
    )


def to_span_columns(
    batch: pa.RecordBatch, words: Words, starts: np.ndarray, ends: np.ndarray
) -> tuple:
    """Convert batch-relative word ranges to ``SPANS_SCHEMA`` columns with document-relative word offsets."""
    text_indices = words.text_of(starts)
    text_starts = words.bounds[text_indices]
    return (
        batch["doc"].take(text_indices),
        batch["digest"].take(text_indices),
        starts - text_starts,
        ends - text_starts,
    )


def split_and_join_decisions(
    docs: DataFrame, decisions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents into those that may match the materialised ``decisions``, left-joined to them, and the rest.

    Both outputs hold the input row in the struct column ``row``. Only the first is shuffled.
    """
    key = F.xxhash64(*DOC_KEY_COLUMNS).alias("key")
    keyed_docs = docs.select(F.struct("*").alias("row"), *build_doc_key()).select(
        "*", key
    )
    candidates, unmatched = split_by_bloom_filter(keyed_docs, decisions.select(key))
    return candidates.join(decisions, list(DOC_KEY_COLUMNS), "left"), unmatched


def remove_spans(docs: DataFrame, spans: DataFrame, output_col: str) -> DataFrame:
    """Remove word spans from the texts and record the merged, sorted spans in ``output_col``.

    Whitespace is kept on one side of a removed span, preferring a side with a line break, and on neither side
    if the span is at the start or end of a text. Texts without spans, including nulls, are unchanged.
    """
    spans_by_doc = checkpoint_and_free_shuffle(
        spans.groupBy(*DOC_KEY_COLUMNS).agg(
            F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
        )
    )
    candidates, unmatched = split_and_join_decisions(docs, spans_by_doc)
    empty_spans = F.array().cast(_REMOVED_SPANS_TYPE)
    remove_spans_udf = F.arrow_udf(
        _remove_spans_from_texts,
        f"struct<text: binary, removed: {_REMOVED_SPANS_TYPE}>",
    )
    edited = candidates.select(
        "row",
        remove_spans_udf(
            encode_utf8("row.text"), F.coalesce("spans", empty_spans)
        ).alias("cut"),
    )
    text = F.when(F.col("row.text").isNotNull(), F.col("cut.text").cast("string"))
    updated = edited.select(
        F.col("row")
        .withField("text", text)
        .withField(output_col, F.col("cut.removed"))
        .alias("row")
    )
    return updated.select("row.*").union(
        unmatched.select("row.*").withColumn(output_col, empty_spans)
    )


def _remove_spans_from_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words, text_indices = Words.of(texts), owners(
        lengths_to_offsets(spans.value_lengths().to_numpy())
    )
    starts, ends = (
        spans.flatten().field(name).to_numpy() + words.bounds[text_indices]
        for name in ("start", "end")
    )
    running_max_end = np.maximum.accumulate(ends)
    is_new_span = np.ones(len(text_indices), bool)
    is_new_span[1:] = (starts[1:] > running_max_end[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    text_indices, starts, ends = (
        text_indices[is_new_span],
        starts[is_new_span],
        running_max_end[np.roll(is_new_span, -1)],
    )
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    output_texts = texts.to_pylist()
    text_byte_offsets = lengths_to_offsets(
        np.array([len(text) + 1 for text in output_texts])
    )[text_indices]
    byte_ranges = np.stack(
        [
            words.starts[starts] - text_byte_offsets,
            words.ends[ends - 1] - text_byte_offsets,
        ],
        axis=1,
    )
    for row in np.unique(text_indices):
        output_texts[row] = b"".join(
            _iter_kept_parts(
                output_texts[row], byte_ranges[offsets[row] : offsets[row + 1]]
            )
        )
    removed = pa.StructArray.from_arrays(
        [starts - words.bounds[text_indices], ends - words.bounds[text_indices]],
        ["start", "end"],
    )
    return pa.StructArray.from_arrays(
        [pa.array(output_texts), to_list_array(removed, offsets)], ["text", "removed"]
    )


def _iter_kept_parts(text: bytes, removed_ranges: np.ndarray) -> Iterator[bytes]:
    boundaries = [0, *removed_ranges.ravel().tolist(), len(text)]
    parts = [
        text[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
    ]
    trailing = None
    for index, part in enumerate(parts):
        if not (body := part.strip()):
            continue
        leading = part[: len(part) - len(part.lstrip())]
        if trailing is not None:
            yield trailing if b"\n" in trailing else leading
        elif index == 0:
            yield leading
        yield body
        trailing = part[len(leading) + len(body) :]
    if parts[-1].strip():
        yield trailing
