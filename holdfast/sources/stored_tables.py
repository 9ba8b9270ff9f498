"""Versioned Parquet tables with atomic commits and writes that are safe to retry.

Each write is staged in a new folder, then committed by a numbered JSON file listing the table's data
folders. A job that fails before the commit leaves the table unchanged. Only ``expire`` deletes data.
"""

import uuid
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from holdfast.errors import DataError
from holdfast.operators.frames import with_sql_columns, distinct_values, create_local_df
from holdfast.sources.folders import Folder

VERSIONS_DIR = "_versions"
MAX_FOLDERS = 8
_SINGLE_PARTITION_EXPR = "'all'"


class StoredTable:
    """A table stored in a folder, optionally partitioned by a SQL expression such as the month.

    Partition values must be valid folder names. An instance reads the snapshot taken when it was
    opened, plus its own commits. A commit fails if another writer has committed in the meantime.
    """

    def __init__(self, folder: Folder, part: str = _SINGLE_PARTITION_EXPR):
        self.folder = folder
        self._part = f"string({part})"
        self._is_split = part != _SINGLE_PARTITION_EXPR
        self._own_paths: set[str] = set()
        self._retired: set[str] = set()
        self._versions = folder / VERSIONS_DIR
        version_files = self._versions.names()
        initial_state = {
            "version": 0,
            "schema": None,
            "parts": {},
            "written": [],
            "notes": {},
        }
        self._state = (
            self._versions.read_json(version_files[-1])
            if version_files
            else initial_state
        )

    @property
    def exists(self) -> bool:
        """Whether any version has been committed, even an empty one."""
        return self._state["schema"] is not None

    @property
    def parts(self) -> list[str]:
        """The names of the non-empty partitions."""
        return sorted(self._state["parts"])

    @property
    def notes(self) -> dict[str, Any]:
        """Metadata committed with the data, such as the last micro-batch applied."""
        return self._state["notes"]

    def paths(self, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the Parquet folder paths of the given partitions (all by default)."""
        selected = self.parts if partitions is None else partitions
        return [
            self.folder.locate(path)
            for part in selected
            for path in self._state["parts"].get(part, [])
        ]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default). Other partitions are pruned without listing their files."""
        return self._rows(self.paths(partitions))

    def last_written(self) -> DataFrame:
        """Read the rows written by the latest commit."""
        return self._rows([self.folder.locate(path) for path in self._state["written"]])

    def parts_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``."""
        return distinct_values(df, self._part)

    def stage(self, df: DataFrame) -> dict[str, str]:
        """Write rows without committing them, and return the staged folder for each partition."""
        staging_dir = f"data-{uuid.uuid4().hex[:12]}"
        keyed_df = with_sql_columns(df, part=self._part)
        # Rebalance to avoid small files: otherwise every task would write a file to every partition.
        output_df = keyed_df.hint("rebalance", "part") if self._is_split else keyed_df
        output_df.write.partitionBy("part").parquet(self.folder.locate(staging_dir))
        staged = {
            name.removeprefix("part="): f"{staging_dir}/{name}"
            for name in (self.folder / staging_dir).names()
        }
        self._own_paths.update(staged.values())
        return staged

    def publish(
        self,
        staged: dict[str, str],
        schema: StructType,
        replacing: Iterable[str] = (),
        notes: dict | None = None,
    ) -> None:
        """Commit staged folders, superseding the partitions or individual folders listed in ``replacing``."""
        replaced = set(replacing)
        retained = {
            part: [path for path in paths if path not in replaced]
            for part, paths in self._state["parts"].items()
        }
        partitions = {
            part: paths
            for part, paths in retained.items()
            if paths and part not in replaced
        }
        partitions |= {
            part: [*partitions.get(part, []), path] for part, path in staged.items()
        }
        state = {
            "version": self._state["version"] + 1,
            "schema": schema.toNullable().jsonValue(),
            "parts": partitions,
            "written": sorted(staged.values()),
            "notes": self.notes | (notes or {}),
        }
        self._versions.write_json(f"{state['version']:010d}.json", state, replace=False)
        self._state = state

    def append(self, df: DataFrame, notes: dict | None = None) -> None:
        """Append rows to the table."""
        self.publish(self.stage(df), df.schema, notes=notes)

    def replace_parts(
        self, df: DataFrame, emptied: Iterable[str] = (), notes: dict | None = None
    ) -> None:
        """Overwrite the partitions present in ``df`` or listed in ``emptied``, leaving the others unchanged."""
        staged = self.stage(df)
        self.publish(staged, df.schema, [*staged, *emptied], notes)

    def compact(self, merge: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Compact the newest folders of each partition that has reached ``MAX_FOLDERS``, applying ``merge`` if given.

        To limit write amplification, an older folder is included only once the newer ones add up to its size.
        """
        to_compact = []
        for paths in (
            paths
            for paths in self._state["parts"].values()
            if len(paths) >= MAX_FOLDERS
        ):
            sizes = [self.folder.size(path) for path in paths]
            to_compact += paths[
                next(
                    (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
                    -2,
                ) :
            ]
        if to_compact:
            df = self._rows(list(map(self.folder.locate, to_compact)))
            self.publish(self.stage(merge(df) if merge else df), df.schema, to_compact)

    def expire(self) -> None:
        """Delete folders written by this instance that were already superseded at the previous ``expire`` call.

        This gives readers a grace period between two calls to finish. Data from earlier runs is never deleted.
        """
        for path in self._retired:
            self.folder.delete(path)
        self._own_paths -= self._retired
        self._retired = self._own_paths - {
            path for paths in self._state["parts"].values() for path in paths
        }

    def _rows(self, paths: list[str]) -> DataFrame:
        if not self.exists:
            raise DataError(f"no table was written to {self.folder.path}")
        spark = self.folder.spark
        schema = StructType.fromJson(self._state["schema"])
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_df(spark, [], schema)
        )


def write_table(folder: Folder, df: DataFrame) -> DataFrame:
    """Overwrite the whole table in ``folder`` with ``df``, and return the stored rows."""
    table = StoredTable(folder)
    table.replace_parts(df, emptied=table.parts)
    return table.read()
