"""Write flat, unindexed token files and count the tokens in their documents.

A token file contains only little-endian unsigned token ids, with a separator id after each document.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.errors import DataError
from holdfast.llm.support.arrays import to_binary_array, to_list_array
from holdfast.llm.support.batches import (
    map_batches,
    checkpoint_and_free_shuffle,
    map_text_column,
)
from holdfast.llm.support.tokenizer import Tokenizer
from holdfast.operators.frames import get_num_partitions
from holdfast.sources.files import resolve_arrow_path, is_arrow_readable
from holdfast.sources.folders import Folder

BLOCK_TOKENS = 1 << 22
_BLOCKS_SCHEMA = "file string, first bigint, tokens bigint, ends array<bigint>"


@dataclass(frozen=True)
class TokenFormat:
    """The binary format of a token file: the document separator id and the id width in bytes."""

    separator: int
    width: int = 2

    def __post_init__(self) -> None:
        if self.width not in (1, 2, 4) or not 0 <= self.separator < 256**self.width:
            raise ValueError("ids have 1, 2 or 4 bytes, which must hold the separator")

    @property
    def dtype(self) -> str:
        """The NumPy dtype of a token id."""
        return f"<u{self.width}"


def write_token_files(
    docs_df: DataFrame, tokenizer: Tokenizer, path: str, token_format: TokenFormat
) -> None:
    """Tokenize all texts into a new directory, one file per partition, in row order and without a shuffle.

    Each row becomes one document, with no truncation or deduplication. Null texts are treated as empty, and
    other columns are ignored. An empty DataFrame produces an empty file. The job fails if a tokenized text
    contains the separator id.
    """
    if tokenizer.size > 256**token_format.width:
        raise ValueError(f"{tokenizer.size} ids do not fit {token_format.width} bytes")

    def encode_to_bytes(texts: pa.Array) -> pa.Array:
        ids, offsets = tokenizer.encode(texts)
        if (ids == token_format.separator).any():
            raise DataError(f"a text holds the separator id {token_format.separator}")
        return to_binary_array(ids.astype(token_format.dtype), offsets)

    # The text sink writes value bytes unchanged, and Latin-1 allows any bytes as the line separator.
    line_sep = token_format.separator.to_bytes(token_format.width, "little").decode(
        "latin-1"
    )
    lines_df = docs_df.select(
        map_text_column("text", encode_to_bytes, "binary").cast("string")
    )
    lines_df.write.options(
        lineSep=line_sep, encoding="ISO-8859-1", compression="none"
    ).text(path)


def read_document_lengths(
    spark: SparkSession,
    path: str,
    token_format: TokenFormat,
    *,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Scan the token files under ``path`` for separators and return one row per document.

    The columns are ``file``, ``document`` (zero-based index in the file), ``start`` (token offset), ``n_tokens``
    (excluding the separator) and ``terminated``, which is false for tokens after a file's last separator.
    Consecutive separators delimit an empty document. An empty file has no documents, and a file truncated
    mid-id raises ``DataError``.

    Blocks are scanned independently, so even a single large file uses the whole cluster. A prefix scan over
    per-block summaries then finds the start of each block's first document, however many blocks it spans.
    """
    block_ranges_df = _list_blocks(spark, path, token_format, block_tokens)
    blocks_df = checkpoint_and_free_shuffle(
        map_batches(
            block_ranges_df,
            lambda batch: _find_document_ends(batch, token_format),
            _BLOCKS_SCHEMA,
        )
    )
    blocks_df = blocks_df.withColumn("block", F.struct("file", "first"))
    preceding_window = (
        Window.partitionBy("block.file")
        .orderBy("block.first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries_df = blocks_df.select(
        "block",
        F.size("ends").alias("documents"),
        F.element_at("ends", -1).alias("last_end"),
    )
    offsets_df = summaries_df.select(
        "block",
        F.coalesce(F.sum("documents").over(preceding_window), F.lit(0)).alias(
            "documents_before"
        ),
        F.coalesce(F.max("last_end").over(preceding_window), F.lit(-1)).alias(
            "end_before"
        ),
    )
    joined_df = blocks_df.join(offsets_df, "block").withColumn(
        "previous", F.expr("array_prepend(ends, end_before)")
    )
    boundaries_expr = "posexplode(arrays_zip(previous, ends)) AS (k, edge)"
    exploded_df = joined_df.selectExpr(
        "file", "tokens", "documents_before", boundaries_expr
    )
    return exploded_df.filter("edge.ends IS NOT NULL").selectExpr(
        "file",
        "documents_before + k AS document",
        "edge.previous + 1 AS start",
        "edge.ends - edge.previous - 1 AS n_tokens",
        "edge.ends < tokens AS terminated",
    )


def _list_blocks(
    spark: SparkSession, path: str, token_format: TokenFormat, block_tokens: int
) -> DataFrame:
    """List the blocks to scan. If Arrow cannot read the filesystem, each file (up to 2 GB) is a single block."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(str(path))
        .filter("length > 0")
    )
    if (
        truncated_file := files_df.filter(f"length % {token_format.width} != 0")
        .select("path")
        .first()
    ):
        raise DataError(
            f"{truncated_file.path} ends within an id of {token_format.width} bytes"
        )
    files_df = files_df.selectExpr(
        "path AS file", f"length div {token_format.width} AS tokens", "content"
    )
    if not is_arrow_readable(Folder(spark, str(path)).uri()):
        return files_df.selectExpr("*", "0L AS first", "tokens AS last")
    blocks_df = files_df.selectExpr(
        "file", "tokens", f"explode(sequence(0, tokens - 1, {block_tokens})) AS first"
    )
    blocks_df = blocks_df.selectExpr(
        "*", f"least(first + {block_tokens}, tokens) AS last"
    )
    return blocks_df.repartition(get_num_partitions(spark), "file", "first")


def _find_document_ends(
    batch: pa.RecordBatch, token_format: TokenFormat
) -> Iterator[tuple]:
    for block in batch.to_pylist():
        start, stop = block["first"], block["last"]
        content = block.get("content") or _read_byte_range(
            block["file"],
            start * token_format.width,
            (stop - start) * token_format.width,
        )
        ids = np.frombuffer(content, token_format.dtype)
        doc_ends = start + np.flatnonzero(ids == token_format.separator)
        if stop == block["tokens"] and ids[-1] != token_format.separator:
            doc_ends = np.append(doc_ends, stop)
        if len(doc_ends):
            yield [block["file"]], [start], [block["tokens"]], to_list_array(
                doc_ends, np.array([0, len(doc_ends)])
            )


def _read_byte_range(uri: str, offset: int, size: int) -> bytes:
    filesystem, path = resolve_arrow_path(uri)
    with filesystem.open_input_file(path) as source:
        return source.read_at(size, offset)
