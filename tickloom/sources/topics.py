"""Message topics that support publishing, batch reads and streaming reads.

Each message has a `seq` that defines arrival order, an `arrived_at`, a `message_key` and a JSON `payload`.
A topic is backed by either Kafka or a folder of Parquet files.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field
from decimal import Decimal
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

import pyspark
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.sources.storage import DRAFT_PREFIX, StoragePath
from tickloom.sources.tables import CAPTURED_MESSAGE_SCHEMA, SCHEMAS, table_path

MESSAGE_SCHEMA = f"{CAPTURED_MESSAGE_SCHEMA}, message_key string"

# A Kafka message's seq encodes its broker timestamp in milliseconds (14 digits), partition (5) and offset (19).
KAFKA_SEQ_TYPE = "decimal(38,0)"
KAFKA_MESSAGE_SCHEMA = MESSAGE_SCHEMA.replace("seq bigint", f"seq {KAFKA_SEQ_TYPE}")
KAFKA_CONNECTOR = f"org.apache.spark:spark-sql-kafka-0-10_2.13:{pyspark.__version__}"


class Topic(Protocol):
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""

    def stream(self, spark: SparkSession, fetch_size: int | None = None) -> DataFrame:
        """Stream messages, starting from the earliest.

        Kafka fetches about `fetch_size` messages per micro-batch. A folder topic ignores it, because its files are
        unordered. For exact batch sizes with either backend, see `tickloom.streaming.polls`.
        """

    def tail(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Stream only the messages published after the first subscription with this checkpoint."""

    def in_order(self, df: DataFrame) -> DataFrame:
        """Partition and sort `df` as needed so that publishing preserves `seq` order within each `symbol`."""

    def create(self, spark: SparkSession) -> None:
        """Initialize the topic so that it can be read before anything is published."""

    def publish(self, messages: DataFrame, delivery_name: str | None = None) -> None:
        """Publish a batch of messages. `delivery_name` identifies the batch so that `holds` can detect retries."""

    def holds(self, spark: SparkSession, delivery_name: str) -> bool:
        """Return whether the named batch is known to have been published."""


@dataclass(frozen=True)
class FolderTopic:
    """A folder-backed topic with one subfolder per delivery (published batch). Any Parquet table can be read as one.

    Each delivery is written to a hidden staging folder and then renamed, so publishing is atomic, ignores repeated
    deliveries, and takes a constant number of calls regardless of file count. With `files_per_batch`, a stream reads
    that many files per micro-batch in no guaranteed order, so use it only for order-independent jobs.
    """

    path: str
    schema: str = MESSAGE_SCHEMA
    files_per_batch: int | None = None

    def __str__(self) -> str:
        return self.path

    def read(self, spark: SparkSession) -> DataFrame:
        return (
            spark.read.schema(self.schema)
            .options(**self._listing(spark))
            .parquet(self.path)
        )

    def stream(self, spark: SparkSession, fetch_size: int | None = None) -> DataFrame:
        reader = spark.readStream.schema(self.schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        location = StoragePath(spark, self.path)
        if location.is_file():
            # The file stream source requires a folder or a glob, so pass a single file as a glob pattern.
            folder, slash, name = location.path.rpartition("/")
            return reader.parquet(f"{folder}{slash}{{{name}}}")
        if not location.exists():
            location.make_folder()
        return reader.options(**self._listing(spark)).parquet(location.path)

    def tail(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        messages = self.stream(spark)
        mtime = F.unix_millis("_metadata.file_modification_time")
        file_col = F.col("_metadata.file_path").alias("_file")
        subscription = StoragePath(spark, checkpoint) / "subscription.json"
        if not subscription.exists():
            files = (
                spark.read.format("binaryFile")
                .options(**self._listing(spark))
                .load(self.path)
            )
            (max_mtime,) = files.agg(F.max(mtime)).first()
            # A delivery still in staging may contain older files, and modification times may have only one-second
            # resolution. Existing files that the time cutoff cannot exclude are therefore recorded by path.
            cutoff = (
                0
                if StoragePath(spark, self.path).has_match(f"{DRAFT_PREFIX}*")
                else max_mtime or 0
            )
            skipped_folder = f"skipped-{uuid.uuid4().hex}"
            files.filter(mtime >= cutoff).select(file_col).write.parquet(
                f"{checkpoint}/{skipped_folder}"
            )
            subscription.write_text(json.dumps([cutoff, skipped_folder]))
        cutoff, skipped_folder = json.loads(subscription.read_text())
        skipped = spark.read.schema("_file string").parquet(
            f"{checkpoint}/{skipped_folder}"
        )
        # Filters on file metadata are pushed down to file listing, so older files are never opened.
        return (
            messages.filter(mtime >= cutoff)
            .select("*", file_col)
            .join(skipped, "_file", "left_anti")
            .drop("_file")
        )

    def in_order(self, df: DataFrame) -> DataFrame:
        """Return `df` unchanged, since consumers of a folder topic order messages by `seq`."""
        return df

    def create(self, spark: SparkSession) -> None:
        StoragePath(spark, self.path).make_folder()

    def publish(self, messages: DataFrame, delivery_name: str | None = None) -> None:
        if "payload" in messages.columns and "arrived_at" not in messages.columns:
            messages = messages.withColumn("arrived_at", F.current_timestamp())
        folder = StoragePath(
            messages.sparkSession, f"{self.path}/{delivery_name or uuid.uuid4().hex}"
        )
        folder.write_once(messages.write.parquet)

    def holds(self, spark: SparkSession, delivery_name: str) -> bool:
        return StoragePath(spark, f"{self.path}/{delivery_name}").exists()

    def _listing(self, spark: SparkSession) -> dict[str, bool]:
        """Return reader options that list subfolders recursively, unless they are Hive-style partitions."""
        return {
            "recursiveFileLookup": not StoragePath(spark, self.path).has_match("*=*")
        }


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once publishing. Requires the spark-sql-kafka connector.

    Kafka guarantees ordering only within a partition, so key the topic by symbol to preserve per-symbol order.
    """

    name: str
    servers: str = "localhost:9092"
    options: dict[str, str] = field(default_factory=dict, repr=False)

    def __str__(self) -> str:
        return f"kafka://{self.servers}/{self.name}"

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.read.format("kafka").options(**self.read_options()).load()
        )

    def stream(self, spark: SparkSession, fetch_size: int | None = None) -> DataFrame:
        options = self.read_options(fetch_size=fetch_size)
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def tail(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        options = self.read_options(start="latest")
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def in_order(self, df: DataFrame) -> DataFrame:
        return df.repartition("symbol").sortWithinPartitions("seq")

    def create(self, spark: SparkSession) -> None:
        """No-op: Kafka topics are created by the broker or an administrator."""

    def publish(self, messages: DataFrame, delivery_name: str | None = None) -> None:
        to_kafka_records(messages).write.format("kafka").options(
            **self.write_options()
        ).save()

    def holds(self, spark: SparkSession, delivery_name: str) -> bool:
        return False

    def read_options(
        self, start: str = "earliest", fetch_size: int | None = None
    ) -> dict[str, str]:
        rate_limit = (
            {} if fetch_size is None else {"maxOffsetsPerTrigger": str(fetch_size)}
        )
        return {
            **self._connection(),
            "subscribe": self.name,
            "startingOffsets": start,
            **rate_limit,
        }

    def write_options(self) -> dict[str, str]:
        return {**self._connection(), "topic": self.name}

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages whose `seq` sorts by broker timestamp, then partition and offset."""
    time_and_partition = F.unix_millis("timestamp").cast(
        "decimal(19,0)"
    ) * 10**5 + F.col("partition")
    return records.select(
        (time_and_partition * Decimal(10**19) + F.col("offset"))
        .cast(KAFKA_SEQ_TYPE)
        .alias("seq"),
        F.lit(None).cast("long").alias("run_id"),
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("offset_no"),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").cast("string").alias("payload"),
        F.col("key").cast("string").alias("message_key"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the binary key/value records expected by the Kafka sink."""
    return messages.select(
        F.col("message_key").cast("binary").alias("key"),
        F.col("payload").cast("binary").alias("value"),
    )


def stored_topic(
    data_dir: str, name: str, files_per_batch: int | None = None
) -> FolderTopic:
    """Expose a standard table as a topic with all of its messages already available."""
    return FolderTopic(table_path(data_dir, name), SCHEMAS[name], files_per_batch)


def open_topic(address: str) -> Topic:
    """Open a topic from a `kafka://host:port[,host:port]/name[?option=value]` URL or a folder path.

    Use `folder?origin=kafka` for a folder of messages captured from Kafka, which have a wider, decimal `seq`.
    """
    location, _, query = address.partition("?")
    options = dict(parse_qsl(query))
    parts = urlsplit(location)
    if parts.scheme == "kafka":
        return KafkaTopic(parts.path.lstrip("/"), parts.netloc, options)
    if options not in ({}, {"origin": "kafka"}):
        raise ValueError(f"a folder takes no option but origin=kafka: {address}")
    return FolderTopic(location, KAFKA_MESSAGE_SCHEMA if options else MESSAGE_SCHEMA)
