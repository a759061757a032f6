"""Versioned Parquet tables with atomic updates.

Overwriting a folder in place loses data if the job fails mid-write, and cannot atomically record that a change
has been applied. Instead, each update writes new data files and then commits a small manifest listing the table's
current folders and applied changes. The update is not visible until that manifest exists.
"""

import json
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.functions.columns import ColumnOrName
from tickloom.functions.times import utc_date
from tickloom.sources.storage import StoragePath, ManagedFolder

_WHOLE_TABLE = ""
_SMALL_DAY_COUNT = 16


class ChangeId(NamedTuple):
    """Identifies an update by its writer and a per-writer sequence number."""

    writer: str
    number: int = 0


def collect_distinct_days(df: DataFrame, timestamp_col: ColumnOrName) -> set[str]:
    """Collect the distinct UTC dates in `timestamp_col` as ISO strings, as expected by `SnapshotTable.read`."""
    days = (
        df.select(utc_date(timestamp_col).alias("day"))
        .distinct()
        .select(F.col("day").cast("string"))
    )
    return {day for (day,) in days.collect()}


class SnapshotTable:
    """A table with atomic updates, applied at most once per `ChangeId`. Concurrent writers are not supported.

    If the table is partitioned, the first partition column identifies a day or part of a day, and an update
    overwrites only the partitions it has rows for. With `keep_versions`, files written by this instance are deleted
    once unreferenced for that many versions. Otherwise nothing is deleted, and previously read DataFrames stay valid.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        keep_versions: int | None = None,
    ):
        self.spark = spark
        self.partition_by = list(partition_by)
        self.file_format = file_format
        self.keep_versions = keep_versions
        self._data = StoragePath(spark, f"{path}/data")
        self._manifests = StoragePath(spark, f"{path}/versions")
        self._version = 0
        self._last_used: dict[ManagedFolder, int] = {}

    def version(self) -> int:
        """Return the current version, which equals the number of committed updates."""
        # Versions are contiguous, so exponential search finds the latest without listing every manifest.
        while self._manifest_file(self._version + 1).exists():
            step = 1
            while self._manifest_file(self._version + 2 * step).exists():
                step *= 2
            self._version += step
        return self._version

    def has(self, change_id: ChangeId) -> bool:
        return self._manifest()["changes"].get(change_id.writer, -1) >= change_id.number

    def folders(self) -> dict[str, str]:
        """Return the current data folder for each day partition."""
        return {
            day: f"{self._data.path}/{folder}"
            for day, folder in self._manifest()["folders"].items()
        }

    def unused_folders(self) -> list[str]:
        """List folders orphaned by earlier or failed updates, safe to expire once no reader or writer is active."""
        folders = [self._data / name for name in self._data.names()]
        if self.partition_by:
            folders = [folder / day for folder in folders for day in folder.names()]
        return sorted(
            {folder.path for folder in folders} - set(self.folders().values())
        )

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the ISO dates in `days`."""
        if not self.version():
            raise FileNotFoundError(f"no table has been written to {self._data.path}")
        schema = StructType.fromJson(self._manifest()["schema"])
        folders = [
            folder
            for day, folder in self.folders().items()
            if days is None or day in days
        ]
        reader = (
            self.spark.read.format(self.file_format)
            .schema(schema)
            .option("basePath", self._data.path)
        )
        return reader.load(folders).select(*schema.names)

    def write(
        self,
        df: DataFrame,
        change_id: ChangeId | None = None,
        days: Collection[str] | None = None,
    ) -> None:
        """Overwrite the table, or the day partitions present in `df`, unless `change_id` was already applied.

        Rows are first rebalanced by the partition columns, splitting large partitions, to avoid writing one file
        per task per day. The shuffle is skipped if the caller passes a small set of `days`.
        """
        if change_id is not None and self.has(change_id):
            return
        manifest = self._manifest()
        version = self._version + 1
        folder = ManagedFolder.within(self._data, f"update=v{version}-")
        needs_rebalance = self.partition_by and (
            days is None or len(days) > _SMALL_DAY_COUNT
        )
        output_df = df.hint("rebalance", *self.partition_by) if needs_rebalance else df
        output_df.write.format(self.file_format).partitionBy(*self.partition_by).save(
            folder.path
        )

        folder_name = folder.path.rpartition("/")[2]
        if self.partition_by:
            manifest["folders"].update(
                {
                    day.partition("=")[2]: f"{folder_name}/{day}"
                    for day in folder.names()
                }
            )
        else:
            manifest["folders"] = {_WHOLE_TABLE: folder_name}
        if change_id is not None:
            manifest["changes"][change_id.writer] = change_id.number
        manifest["schema"] = df.schema.jsonValue()
        self._manifest_file(version).write_text(json.dumps(manifest, indent=1))

        if self.keep_versions is not None:
            self._last_used[folder] = version
            self._remove_own_unused_folders(version)

    def _remove_own_unused_folders(self, version: int) -> None:
        referenced_paths = self.folders().values()
        for folder, last_used_version in list(self._last_used.items()):
            if any(path.startswith(folder.path) for path in referenced_paths):
                self._last_used[folder] = version
            elif version - last_used_version >= self.keep_versions:
                folder.remove()
                del self._last_used[folder]

    def _manifest(self) -> dict:
        version = self.version()
        return (
            json.loads(self._manifest_file(version).read_text())
            if version
            else {"folders": {}, "changes": {}}
        )

    def _manifest_file(self, version: int) -> StoragePath:
        return self._manifests / f"{version:012d}.json"
