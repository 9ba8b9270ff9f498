"""Folder operations and I/O for small JSON documents, on any file system that Spark supports."""

import json
import uuid
from dataclasses import dataclass
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from holdfast.errors import DataError, IntegrityError
from holdfast.operators.frames import collect_if_small, create_local_df
from holdfast.session import materialise, get_checkpoint_dir


@dataclass(frozen=True)
class Folder:
    """A directory on HDFS, an object store or a local disk, created on first write."""

    spark: SparkSession
    path: str

    @classmethod
    def of_file(cls, spark: SparkSession, path: str) -> tuple["Folder", str]:
        """Split a file path into its parent folder and file name."""
        parent, _, name = str(path).rpartition("/")
        return cls(spark, parent or "."), name

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, self.locate(name))

    def locate(self, name: str) -> str:
        """Return the path of an entry in this folder."""
        return f"{str(self.path).rstrip('/')}/{name}"

    def uri(self) -> str:
        """Return the folder's fully qualified URI, in the format Spark uses for file paths."""
        fs, path = self._resolve("")
        return fs.makeQualified(path).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether an entry (by default, the folder itself) exists."""
        fs, path = self._resolve(name)
        return fs.exists(path)

    def is_file(self) -> bool:
        """Return whether the path points to a file rather than a directory."""
        fs, path = self._resolve("")
        return fs.isFile(path)

    def names(self) -> list[str]:
        """List the folder's entry names in sorted order, excluding hidden entries."""
        fs, path = self._resolve("")
        entries = fs.listStatus(path) if fs.exists(path) else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def next_numbered(self, prefix: str) -> "Folder":
        """Return the first unused subfolder ``<prefix>-001``, ``<prefix>-002``, ..., so reruns overwrite nothing."""
        existing = set(self.names())
        return self / next(
            name
            for number in count(1)
            if (name := f"{prefix}-{number:03d}") not in existing
        )

    def size(self, name: str = "") -> int:
        """Return the total size of an entry in bytes."""
        fs, path = self._resolve(name)
        return fs.getContentSummary(path).getLength()

    def delete(self, name: str) -> None:
        """Delete an entry recursively."""
        fs, path = self._resolve(name)
        fs.delete(path, True)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        fs, path = self._resolve(name)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str, *, replace: bool = True) -> None:
        """Write a small file to a hidden temporary path, then rename it, so readers never see a partial write."""
        fs, target_path = self._resolve(name)
        _, temp_path = self._resolve(f".{name}.{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not fs.exists(target_path) and fs.rename(temp_path, target_path):
            return
        if not replace:
            raise IntegrityError(
                f"{self.locate(name)} was already written by another run"
            )
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        overwrite = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        overwrite[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
            temp_path, target_path, overwrite
        )

    def read_json(self, name: str, default: Any = None) -> Any:
        """Read a JSON document, or return ``default`` if the file does not exist."""
        return json.loads(self.read_text(name)) if self.exists(name) else default

    def write_json(self, name: str, document: Any, *, replace: bool = True) -> None:
        """Write a JSON document, with dates as ISO strings."""
        self.write_text(name, serialize_json(document), replace=replace)

    def write_report(
        self, name: str, summary_df: DataFrame, /, **context: Any
    ) -> DataFrame:
        """Write summary rows and their context to ``<name>.json``, and return the materialised DataFrame."""
        entry, materialised_df = self.write_rows(name, summary_df)
        self.write_json(f"{name}.json", {**context, "rows": entry})
        return materialised_df

    def write_rows(self, name: str, df: DataFrame) -> tuple[list | dict, DataFrame]:
        """Return an entry representing ``df`` in a JSON document in this folder, and the materialised DataFrame.

        Small results are inlined. Large ones are written as JSON Lines, and the entry references their subfolder.
        """
        if (table := collect_if_small(df)) is not None:
            return table.to_pylist(), self.spark.createDataFrame(table, df.schema)
        materialised_df = materialise(df)
        subfolder = f"{name}-rows-{uuid.uuid4().hex[:12]}"
        materialised_df.write.json(self.locate(subfolder))
        return {"folder": subfolder}, materialised_df

    def read_rows(self, entry: list | dict, schema: str) -> DataFrame:
        """Load the DataFrame for an entry returned by ``write_rows``."""
        if isinstance(entry, list):
            return create_local_df(self.spark, entry, schema)
        return self.spark.read.json(self.locate(entry["folder"]), schema)

    def _resolve(self, name: str) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.locate(name))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def serialize_json(document: Any) -> str:
    """Return the JSON string used to store a document."""
    return json.dumps(document, indent=1, ensure_ascii=False, default=str) + "\n"


def read_json_document(spark: SparkSession, path: str) -> Any:
    """Read the JSON document at ``path``, raising ``DataError`` if it does not exist."""
    folder, name = Folder.of_file(spark, path)
    if not folder.exists(name):
        raise DataError(f"there is no file at {path}")
    return folder.read_json(name)


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> Folder:
    """Return a job's output folder: ``output`` if given, otherwise a new one under the checkpoint directory."""
    if output:
        return Folder(spark, str(output))
    return (
        Folder(spark, get_checkpoint_dir(spark))
        / "holdfast"
        / f"{job_name}-{uuid.uuid4().hex[:12]}"
    )
