"""File access from within tasks via Arrow, for cases where Spark's readers would load a whole file."""

from urllib.parse import quote

from pyarrow.fs import FileSystem

# Spark URI schemes that Arrow also supports, mapped to their Arrow equivalents.
ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}


def is_arrow_readable(uri: str) -> bool:
    """Return whether Arrow supports the scheme of a Spark file URI."""
    return uri.partition(":")[0] in ARROW_SCHEMES


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark file URI to an Arrow file system and path."""
    scheme, _, location = uri.partition(":")
    return FileSystem.from_uri(f"{ARROW_SCHEMES[scheme]}:{quote(location, safe='/:@')}")
