"""Offset analysis for partitioned topics: offset gaps, unread messages and consumer lag."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.series import Series, previous_non_null, running_max
from tickloom.operators.skew import join_lookup
from tickloom.sources.storage import checkpoint_dataframe

PARTITION_KEYS = ("run_id", "partition_no")
_WORD_BITS = 6
_WORD_SIZE = 2**_WORD_BITS


def partition_totals(messages: DataFrame) -> DataFrame:
    """Return each partition's message count, offset range and total payload size in bytes."""
    return messages.groupBy(*PARTITION_KEYS).agg(
        F.count("*").alias("messages"),
        F.min("offset_no").alias("first_offset"),
        (F.max("offset_no") + 1).alias("next_offset"),
        F.coalesce(F.sum(F.octet_length("payload")), F.lit(0)).alias("payload_bytes"),
    )


def find_offset_gaps(
    messages: DataFrame, partition_keys: Sequence[str] = PARTITION_KEYS
) -> DataFrame:
    """Return the ranges of missing offsets between 0 and each partition's maximum offset.

    Offsets are packed into 64-bit bitmaps before the shuffle. Only bitmaps that contain or follow a gap are
    unpacked again.
    """
    word_index, bitmap = F.col("word"), F.col("bits")
    offsets = messages.filter(F.col("offset_no") >= 0).select(
        *partition_keys,
        F.shiftright("offset_no", _WORD_BITS).alias("word"),
        "offset_no",
        F.expr(f"shiftleft(1L, cast(offset_no % {_WORD_SIZE} as int))").alias("bit"),
    )
    bitmaps = offsets.groupBy(*partition_keys, "word").agg(
        F.bit_or("bit").alias("bits"), F.max("offset_no").alias("greatest")
    )
    lagged = Series.of(bitmaps, partition_keys, ["word"], like=offsets).running(
        before=previous_non_null("greatest")
    )
    prev_max_offset = F.coalesce("before", F.lit(-1))
    candidates = F.sequence(word_index * _WORD_SIZE, "greatest")
    present_offsets = F.filter(
        candidates,
        lambda offset: F.getbit(bitmap, (offset % _WORD_SIZE).cast("int")) == 1,
    )
    gaps = F.zip_with(
        F.array_prepend("present", prev_max_offset),
        "present",
        lambda lower, upper: F.struct(
            (lower + 1).alias("first_missing"), (upper - 1).alias("last_missing")
        ),
    )
    return (
        lagged.result()
        .filter(F.col("greatest") - prev_max_offset > F.bit_count(bitmap))
        .withColumn("present", present_offsets)
        .select(*partition_keys, F.inline(gaps))
        .withColumn("missing", F.col("last_missing") - F.col("first_missing") + 1)
        .filter(F.col("missing") > 0)
    )


def unread_messages(
    processors: DataFrame, commits: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return the messages in each processor's run at or after its latest committed offset per partition.

    If a processor has no commit for a partition, all of that partition's messages are unread.
    """
    latest_offsets = (
        commits.groupBy("processor_id", "partition_no")
        .agg(F.max(F.struct("committed_at", "next_offset")).alias("latest"))
        .groupBy("processor_id")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("partition_no", "latest.next_offset"))
            ).alias("positions")
        )
    )
    consumers = checkpoint_dataframe(
        processors.select("processor_id", "run_id").join(
            latest_offsets, "processor_id", "left"
        )
    )
    committed_offset = F.try_element_at("positions", "partition_no")
    return (
        join_lookup(
            messages.select("seq", *PARTITION_KEYS, "offset_no"), consumers, "run_id"
        )
        .filter(committed_offset.isNull() | (F.col("offset_no") >= committed_offset))
        .select("processor_id", "seq", "partition_no", "offset_no")
    )


def lag_at_commits(
    processors: DataFrame, commits: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return each distinct commit with its partition's `end_offset` and the consumer lag at commit time.

    Commits and messages are sorted into one timeline per partition, which avoids a range join on time.
    """

    def to_timeline(
        df: DataFrame, ts_col: str, is_commit: bool, offset_col: str, id_col: str
    ) -> DataFrame:
        return df.select(
            *PARTITION_KEYS, ts_col, F.lit(is_commit), offset_col, id_col
        ).toDF(*PARTITION_KEYS, *order_by)

    order_by = ["time", "is_commit", "offset_no", "owner"]
    run_commits = join_lookup(
        commits.distinct(), processors.select("processor_id", "run_id"), "processor_id"
    )
    events = to_timeline(
        checkpoint_dataframe(run_commits),
        "committed_at",
        True,
        "next_offset",
        "processor_id",
    ).union(to_timeline(messages, "arrived_at", False, "offset_no", "seq"))
    with_max_offset = Series.of(events, PARTITION_KEYS, order_by).running(
        newest=running_max(F.when(~F.col("is_commit"), F.col("offset_no")))
    )
    end_offset = F.coalesce(F.col("newest") + 1, F.lit(0))
    return (
        with_max_offset.result()
        .filter("is_commit")
        .select(
            F.col("owner").alias("processor_id"),
            "partition_no",
            F.col("time").alias("committed_at"),
            F.col("offset_no").alias("next_offset"),
            end_offset.alias("end_offset"),
            (end_offset - F.col("offset_no")).alias("lag_messages"),
        )
    )
