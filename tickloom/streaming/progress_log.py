"""A durable log of streaming batches.

Uses a listener, which is notified of every batch. Polling a query's last progress skips some and repeats others.
"""

import json
import logging
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from tickloom.sources.storage import StoragePath

log = logging.getLogger(__name__)

_ENTRY_SCHEMA = (
    "processor string, batch_id bigint, messages_processed bigint, total_time double, finished_at double, "
    "late_rows bigint"
)
_CLOSE_TIMEOUT_SECONDS = 60


class ProgressLog(StreamingQueryListener):
    """Writes one small JSON file per batch for each tracked query."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = StoragePath(spark, path)
        self._folder.make_folder()
        self._processors: dict[str, str] = {}
        self._changed = threading.Condition()
        self._listening = True
        spark.streams.addListener(self)

    @contextmanager
    def following(
        self, processor: str
    ) -> Iterator[Callable[[StreamingQuery], StreamingQuery]]:
        """Yield a function that registers a new query. Events are blocked until the context exits so none is missed."""

        def track_query(query: StreamingQuery) -> StreamingQuery:
            self._processors[query.runId] = processor
            return query

        with self._changed:
            yield track_query

    def close(self) -> None:
        """Wait for the final events and remove the listener. Call this after stopping the queries."""
        if self._listening:
            with self._changed:
                if not self._changed.wait_for(
                    lambda: not self._processors, _CLOSE_TIMEOUT_SECONDS
                ):
                    log.warning(
                        "the last batches of %s may be missing",
                        sorted(self._processors.values()),
                    )
            self._folder.spark.streams.removeListener(self)
            self._listening = False

    def batches(self) -> DataFrame:
        """Return all logged batches, including those from previous runs.

        `late_rows` is Spark's count of rows dropped by the watermark. It is measured after ticks are aggregated
        into windows, so it shows whether ticks were dropped but not how many.
        """
        return self._folder.spark.read.schema(_ENTRY_SCHEMA).json(self._folder.path)

    def batch_log(self) -> DataFrame:
        """Return the batches in the schema expected by the performance metrics, using the processor name as its ID."""
        return self.batches().select(
            F.col("processor").alias("processor_id"),
            F.col("batch_id").alias("batch_no"),
            "messages_processed",
            "total_time",
        )

    def record(
        self,
        processor: str,
        batch_id: int,
        message_count: int,
        duration: float,
        finished_at: float,
        late_rows: int = 0,
    ) -> None:
        """Log a completed batch. `duration` is in seconds and `finished_at` is in Unix epoch seconds."""
        entry = {
            "processor": processor,
            "batch_id": batch_id,
            "messages_processed": message_count,
            "total_time": duration,
            "finished_at": finished_at,
            "late_rows": late_rows,
        }
        (self._folder / f"{batch_id}-{uuid.uuid4().hex}.json").write_text(
            json.dumps(entry)
        )
        log.info(
            "%(processor)s batch %(batch_id)d: %(messages_processed)d messages in %(total_time).3f s",
            entry,
        )
        if late_rows:
            log.warning(
                "%(processor)s batch %(batch_id)d dropped late ticks for %(late_rows)d windows",
                entry,
            )

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        pass

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        with self._changed:
            processor = self._processors.get(str(progress.runId))
        # Idle queries also emit periodic progress events without running a batch.
        if processor is None or "addBatch" not in progress.durationMs:
            return
        duration = progress.durationMs["triggerExecution"] / 1000
        finished_at = datetime.fromisoformat(progress.timestamp).timestamp() + duration
        late_rows = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        self.record(
            processor,
            progress.batchId,
            progress.numInputRows,
            duration,
            finished_at,
            late_rows,
        )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        with self._changed:
            self._processors.pop(str(event.runId), None)
            self._changed.notify_all()
