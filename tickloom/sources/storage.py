"""Path utilities for any Spark-accessible file system, and temporary workspaces on shared storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
DRAFT_PREFIX = "_draft-"


class StoragePath:
    """A file or folder, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def names(self) -> list[str]:
        """List this folder's entry names in sorted order, excluding those Spark treats as hidden."""
        statuses = self._files.listStatus(self._path) if self.exists() else []
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def has_match(self, pattern: str) -> bool:
        """Return whether any entry in this folder matches the glob pattern."""
        return bool(self._files.globStatus((self / pattern)._path))

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Atomically create a text file. The file must not already exist."""
        staging = self.draft()
        stream = self._files.create(staging._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        staging.move_to(self)

    def write_once(self, write_fn: Callable[[str], None]) -> ManagedFolder | None:
        """Atomically create a folder with `write_fn(path)` and return it, or return None if it already exists."""
        if self.exists():
            return None
        staging = self.draft()
        write_fn(staging.path)
        staging.move_to(self)
        return ManagedFolder(self.spark, self.path)

    def draft(self) -> StoragePath:
        """Return a unique sibling staging path that Spark readers ignore."""
        return StoragePath(
            self.spark, f"{self._path.getParent()}/{DRAFT_PREFIX}{uuid.uuid4().hex}"
        )

    def move_to(self, target: StoragePath) -> None:
        if target.exists():
            raise FileExistsError(target.path)
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")


class ManagedFolder(StoragePath):
    """A folder created by this process. These are the only paths the library ever deletes."""

    @classmethod
    def within(cls, parent: StoragePath, prefix: str) -> ManagedFolder:
        """Return a new, unique folder path under `parent`."""
        return cls(parent.spark, f"{parent.path}/{prefix}{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self.make_folder()
        self._files.deleteOnExit(self._path)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Falls back to a temporary folder only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
    return sc.getCheckpointDir()


def create_workspace(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder on shared storage that is deleted when the application exits."""
    folder = ManagedFolder.within(
        StoragePath(spark, get_shared_folder(spark)), f"tickloom-{purpose}-"
    )
    folder.remove_at_exit()
    return folder.path


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    folder = get_shared_folder(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return df.checkpoint()
