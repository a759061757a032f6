"""Cross-batch state stored alongside the checkpoint, for cases where keyed state would be skewed onto one task."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.sources.storage import StoragePath, ManagedFolder

# Compaction interval. A batch reads at most this many `ChangeJournal` entries.
_FOLD_EVERY = 16
# Sentinel for the current batch. Using the real ID in a query plan would trigger code generation for every batch.
LATEST_BATCH_ID = 2**62

DraftReader = Callable[[DataFrame], None]


class Journal:
    """A Parquet table with one atomically written partition per batch."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._folder = StoragePath(spark, path)
        self._folder.make_folder()
        self._schema = f"{schema}, batch_no bigint"
        self._written: dict[int, ManagedFolder] = {}

    def has(self, batch_id: int) -> bool:
        return self._entry(batch_id).exists()

    def latest(self) -> int:
        """Return the latest batch ID, or -1 if the journal is empty."""
        return max(
            (int(name.partition("=")[2]) for name in self._folder.names()), default=-1
        )

    def write(
        self, batch_id: int, df: DataFrame, *pre_commit_hooks: DraftReader
    ) -> None:
        """Write a batch's rows unless an earlier attempt already committed them.

        Each hook is called with the staged data. The batch is committed only after all hooks have returned.
        """

        def stage_batch(path: str) -> None:
            df.write.parquet(path)
            for hook in pre_commit_hooks:
                hook(df.sparkSession.read.schema(df.schema).parquet(path))

        if folder := self._entry(batch_id).write_once(stage_batch):
            self._written[batch_id] = folder

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), including their `batch_no`. Negative IDs are ignored."""
        folders = (
            [self._folder]
            if batch_ids is None
            else [self._entry(batch_id) for batch_id in batch_ids if batch_id >= 0]
        )
        reader = self._folder.spark.read.schema(self._schema).option(
            "basePath", self._folder.path
        )
        return reader.parquet(*(folder.path for folder in folders))

    def forget_before(self, batch_id: int) -> None:
        """Delete the batches before `batch_id` that were written by this instance."""
        for expired_id in [
            written_id for written_id in self._written if written_id < batch_id
        ]:
            self._written.pop(expired_id).remove()

    def _entry(self, batch_id: int) -> StoragePath:
        return self._folder / f"batch_no={batch_id}"


class ChangeJournal(Journal):
    """A journal that stores a delta per batch and periodically compacts all entries into a snapshot."""

    def before(self, batch_id: int) -> DataFrame:
        """Read the state preceding a batch: the last snapshot and all subsequent deltas."""
        return self.read(range(self._last_fold(batch_id), batch_id))

    def note(
        self,
        batch_id: int,
        changes: DataFrame,
        compact: Callable[[DataFrame], DataFrame],
        *pre_commit_hooks: DraftReader,
    ) -> None:
        """Store a batch's changes via `write`. `compact` takes rows with a `batch_no` and returns those to retain."""
        state = changes.withColumn("batch_no", F.lit(LATEST_BATCH_ID))
        if batch_id % _FOLD_EVERY == 0:
            state = state.unionByName(self.before(batch_id))
        self.write(batch_id, compact(state).drop("batch_no"), *pre_commit_hooks)
        self.forget_before(self._last_fold(batch_id))

    @staticmethod
    def _last_fold(batch_id: int) -> int:
        return (batch_id - 1) // _FOLD_EVERY * _FOLD_EVERY
