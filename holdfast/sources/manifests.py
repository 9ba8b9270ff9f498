"""Manifests of source file sizes and SHA-256 checksums, used to detect modified or missing files."""

import hashlib
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.errors import DataError
from holdfast.operators.fingerprints import content_fingerprint
from holdfast.operators.frames import materialize_df, create_local_df
from holdfast.sources.files import resolve_arrow_path, is_arrow_readable
from holdfast.sources.folders import Folder, read_json_document

MAX_IN_MEMORY_FILE_BYTES = 256 << 20
_FILE_DIGESTS_SCHEMA = "path string, bytes bigint, sha256 string"


def compute_file_digests(
    spark: SparkSession, root: str, max_in_memory_bytes: int = MAX_IN_MEMORY_FILE_BYTES
) -> DataFrame:
    """Return the relative ``path``, ``bytes`` and ``sha256`` of every file under ``root``, hashed on the executors.

    Files too large to hold in memory are streamed if Arrow supports the file system. Spark returns no row for
    an empty file, so the set of files comes from its file listing.
    """
    folder = Folder(spark, str(root))
    if not folder.exists():
        return create_local_df(spark, [], _FILE_DIGESTS_SCHEMA)

    @F.pandas_udf("string")
    def sha256_udf(uris: pd.Series) -> pd.Series:
        return uris.map(_stream_sha256)

    files_df = spark.read.load(folder.path, "binaryFile", recursiveFileLookup=True)
    prefix_len = len(folder.uri()) + 1
    relative_path = F.substr("path", F.lit(prefix_len + 1))
    is_large = F.col("length") > max_in_memory_bytes
    should_stream = is_large & F.lit(is_arrow_readable(folder.uri()))
    in_memory_df = files_df.where(~should_stream).select(
        relative_path, "length", F.sha2("content", 256)
    )
    digests_df = in_memory_df.union(
        files_df.where(should_stream).select(
            relative_path, "length", sha256_udf("path")
        )
    )
    paths = (
        (unquote(uri).replace(":///", ":/", 1)[prefix_len:],)
        for uri in files_df.inputFiles()
    )
    listing_df = create_local_df(spark, paths, "path string").join(
        digests_df.toDF("path", "bytes", "sha256"), "path", "left"
    )
    return listing_df.fillna({"bytes": 0, "sha256": hashlib.sha256().hexdigest()})


def record_sources(
    spark: SparkSession, root: str, manifest_path: str, data_version: str
) -> bool:
    """Record any number of files under ``root`` in a manifest, preserving its other sections.

    The write is skipped if the files and data version are unchanged. Returns whether the manifest was written.
    """
    (folder, name), digests_df = Folder.of_file(spark, manifest_path), materialize_df(
        compute_file_digests(spark, root)
    )
    manifest = folder.read_json(name, {})
    section = {"data_version": data_version, "content": content_fingerprint(digests_df)}
    if section.items() <= manifest.get("sources", {}).items():
        return False
    entry, _ = folder.write_rows("sources", digests_df.orderBy("path"))
    folder.write_json(name, manifest | {"sources": section | {"files": entry}})
    return True


def check_sources(spark: SparkSession, root: str, manifest_path: str) -> DataFrame:
    """Verify files under ``root``, returning ``expected``, ``found``, ``present`` and ``conform`` per manifest entry."""
    section = read_json_document(spark, manifest_path).get("sources")
    if section is None:
        raise DataError(f"{manifest_path} records no source files")
    expected_df = Folder.of_file(spark, manifest_path)[0].read_rows(
        section["files"], _FILE_DIGESTS_SCHEMA
    )
    actual_df = compute_file_digests(spark, root).selectExpr("path", "sha256 AS found")
    joined_df = expected_df.withColumnRenamed("sha256", "expected").join(
        actual_df, "path", "left"
    )
    return joined_df.selectExpr(
        "*", "found IS NOT NULL AS present", "found <=> expected AS conform"
    )


def _stream_sha256(uri: str) -> str:
    fs, path = resolve_arrow_path(uri)
    with fs.open_input_stream(path, compression=None) as stream:
        return hashlib.file_digest(stream, "sha256").hexdigest()
