"""Data quality audits of raw topics: message counts, duplicates, and checks against configuration and data contracts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.defaults import QUOTE_SPREAD
from tickloom.functions.columns import all_not_null
from tickloom.functions.frames import tagged_union
from tickloom.functions.numbers import exceeds_threshold, ratio_or_zero
from tickloom.functions.payloads import explode_field_types
from tickloom.functions.times import seconds_between
from tickloom.operators.decoding import decode, valid_ticks, with_fields, with_stamp
from tickloom.operators.series import Series, running_count, running_max, running_sum
from tickloom.sources.storage import checkpoint_dataframe

DEFAULT_IDENTITY = ("timestamp",)
# Allowed deviation from the spread rule, since both the quote and the price are rounded to cents.
QUOTE_TOLERANCE = 0.011
# Limits up to this size use a single-task top-k. Larger limits number the whole feed.
_SMALL_LIMIT = 10_000


def get_first_messages(messages: DataFrame, limit: int | None = None) -> DataFrame:
    """Return the first `limit` messages in arrival order, numbered from 1 in `message_no`. None or 0 returns all."""
    if limit and limit <= _SMALL_LIMIT:
        # Find the cutoff from the seq column alone, so that the scan can skip nearly all payloads.
        (max_seq,) = (
            messages.select("seq").orderBy("seq").limit(limit).agg(F.max("seq")).first()
        )
        head = messages.filter(F.col("seq") <= max_seq).orderBy("seq").limit(limit)
        return head.withColumn(
            "message_no", F.row_number().over(Window.orderBy("seq")).cast("long")
        )
    numbered = (
        Series.of(messages, [], ["seq"]).running(message_no=running_count()).result()
    )
    return numbered.filter(F.col("message_no") <= limit) if limit else numbered


def summarize_feed(
    messages: DataFrame,
    by: Sequence[str] = (),
    identity: Sequence[str] = DEFAULT_IDENTITY,
    limit: int | None = None,
) -> DataFrame:
    """Summarize a feed's total, unique and duplicate message counts, its rate, and its first and latest message.

    The payload fields in `identity` form the deduplication key, with missing fields comparing equal to each
    other. Returns one row per group of the `by` columns. If `limit` is set, only the first `limit` messages
    of the feed are audited.
    """
    if limit:
        messages = get_first_messages(messages, limit)
    unique_counts = _count_identities(messages, by, identity)
    # Aggregate separately from the unique counts, so that only one payload per task and group is shuffled.
    traffic_stats = messages.groupBy(*by).agg(
        F.count("*").alias("messages"),
        seconds_between(F.min("arrived_at"), F.max("arrived_at")).alias("elapsed"),
        F.max_by("payload", "seq").alias("payload"),
    )
    # Merge with a union and an aggregation, because there is no join key when `by` is empty.
    unioned = traffic_stats.unionByName(unique_counts, allowMissingColumns=True)
    merged = unioned.groupBy(*by).agg(
        *(F.max(name).alias(name) for name in unioned.columns if name not in by)
    )
    return with_stamp(merged).select(
        *by,
        "messages",
        "unique_messages",
        (F.col("messages") - F.col("unique_messages")).alias("duplicates"),
        ratio_or_zero("messages", "elapsed").alias("messages_per_second"),
        "first_stamp",
        F.col("stamp").alias("latest_stamp"),
        F.col("payload").alias("latest_payload"),
    )


def _count_identities(
    messages: DataFrame, by: Sequence[str], identity: Sequence[str]
) -> DataFrame:
    """Count distinct deduplication keys and find the first non-empty timestamp, parsing each payload once."""
    key_fields = {
        "stamp" if name == "timestamp" else f"_field_{i}": name
        for i, name in enumerate(identity)
    }
    stamped_seq = F.when(F.col("stamp") != "", F.col("seq"))
    per_key_aggs = [F.min(stamped_seq).alias("stamped_seq")]
    if "stamp" not in key_fields:
        per_key_aggs.append(F.min_by("stamp", stamped_seq).alias("stamp"))
    return (
        with_fields(messages, {"stamp": "timestamp", **key_fields})
        .groupBy(*by, *key_fields)
        .agg(*per_key_aggs)
        .groupBy(*by)
        .agg(
            F.count("*").alias("unique_messages"),
            F.min_by("stamp", "stamped_seq").alias("first_stamp"),
        )
    )


def flag_duplicates(messages: DataFrame) -> DataFrame:
    """Flag each message whose timestamp has been seen before, and add the feed's running totals.

    An aggregation finds each timestamp's first `seq`, and these are sorted into the feed as marker rows. This
    avoids a join on the timestamp, where a hot key would send much of the feed to a single task.
    """
    timestamps = checkpoint_dataframe(
        with_stamp(messages).select("seq", F.lit(True).alias("is_message"), "stamp")
    )
    markers = (
        timestamps.groupBy("stamp")
        .agg(F.min("seq").alias("seq"))
        .select("seq", F.lit(False).alias("is_message"))
    )
    timeline = timestamps.unionByName(markers, allowMissingColumns=True)
    is_message = F.col("is_message")
    running_totals = Series.of(
        timeline, [], ["seq", "is_message"], like=timestamps
    ).running(
        messages_so_far=running_sum(is_message.cast("int")),
        unique_so_far=running_sum((~is_message).cast("int")),
        last_marked=running_max(F.when(~is_message, F.col("seq"))),
    )
    return (
        running_totals.result()
        .filter(is_message)
        .select(
            "seq",
            "stamp",
            (F.col("last_marked") < F.col("seq")).alias("is_duplicate"),
            "messages_so_far",
            "unique_so_far",
            (F.col("messages_so_far") - F.col("unique_so_far")).alias(
                "duplicates_so_far"
            ),
        )
    )


def profile_fields(messages: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the message count and the first and last `seq` for each top-level field and JSON type."""
    return (
        explode_field_types(messages)
        .groupBy(*by, "field_name", "json_type")
        .agg(
            F.count("*").alias("messages"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )


def audit_quotes(
    messages: DataFrame,
    spread: float = QUOTE_SPREAD,
    tolerance: float = QUOTE_TOLERANCE,
) -> DataFrame:
    """Count each symbol's quotes that are crossed, locked or not offset from the price by the fraction `spread`."""
    bid = F.col("bid")
    ask = F.col("ask")
    price = F.col("price")
    violates_spread = exceeds_threshold(
        bid - price * (1 - spread), tolerance
    ) | exceeds_threshold(ask - price * (1 + spread), tolerance)
    return (
        valid_ticks(messages, ["bid", "ask"])
        .filter(bid.isNotNull() & ask.isNotNull())
        .groupBy("symbol")
        .agg(
            F.count("*").alias("quotes"),
            F.count_if(bid > ask).alias("crossed"),
            F.count_if(bid == ask).alias("locked"),
            F.count_if(violates_spread).alias("off_rule"),
            F.max(ask - bid).alias("max_spread"),
        )
    )


def compute_feed_coverage(runs: DataFrame, messages: DataFrame) -> DataFrame:
    """Compare each run's messages with its configured symbols and tick rate."""
    symbols = F.array_distinct(F.array_compact("symbols"))
    total_seconds = F.col("warmup_seconds").cast("long") + F.col("duration_seconds")
    expected_counts = runs.select(
        "run_id",
        (total_seconds * F.col("ticks_per_second") * F.size(symbols)).alias("planned"),
    )
    run_symbols = tagged_union(
        {
            "configured": runs.select("run_id", F.explode(symbols).alias("symbol")),
            "received": decode(messages).select("run_id", "symbol"),
        },
        "origin",
    )
    received = F.col("received")
    is_configured = F.col("configured")
    is_invalid = F.col("symbol").isNull()
    actual_counts = (
        run_symbols.groupBy("run_id", "symbol")
        .agg(
            F.count_if(F.col("origin") == "received").alias("received"),
            F.bool_or(F.col("origin") == "configured").alias("configured"),
        )
        .groupBy("run_id")
        .agg(
            F.sum(received).alias("messages"),
            F.sum(F.when(is_invalid, received)).alias("invalid"),
            F.sum(F.when(~is_invalid & ~is_configured, received)).alias("stray"),
            F.count_if(received == 0).alias("silent_symbols"),
        )
    )
    return expected_counts.join(actual_counts, "run_id", "left").fillna(0)


def with_tick_identity(messages: DataFrame, answers: bool = False) -> DataFrame:
    """Add `symbol` and `stamp`, the key matching an average to its tick, and `identified`, true if both are non-null.

    If `answers` is true, `identified` also requires a non-null `sma`.
    """
    required_fields = {"symbol": "symbol", "stamp": "timestamp"} | (
        {"sma": "sma"} if answers else {}
    )
    return (
        with_fields(messages, required_fields)
        .withColumn("identified", all_not_null(*required_fields))
        .drop("sma")
    )


def reconcile(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """For each run, count input ticks with zero, one or multiple output averages, and averages with no matching input."""
    unioned = tagged_union(
        {
            "in": with_tick_identity(inputs),
            "out": with_tick_identity(outputs, answers=True),
        },
        "side",
    )
    is_identified = F.col("identified")
    is_input = F.col("is_input")
    output_count = F.col("answers")
    return (
        unioned.groupBy("run_id", "symbol", "stamp")
        .agg(
            F.bool_or(is_identified & (F.col("side") == "in")).alias("is_input"),
            F.count_if(is_identified & (F.col("side") == "out")).alias("answers"),
        )
        .groupBy("run_id")
        .agg(
            F.count_if(is_input).alias("inputs"),
            F.count_if(is_input & (output_count == 0)).alias("unanswered"),
            F.count_if(is_input & (output_count == 1)).alias("answered_once"),
            F.count_if(is_input & (output_count > 1)).alias("answered_more"),
            F.count_if(~is_input & (output_count > 0)).alias("orphans"),
        )
    )
