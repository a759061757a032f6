"""An incrementally loaded tick archive."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import utc_date
from tickloom.operators.ticks import TICK_IDENTITY, is_usable, usable
from tickloom.sources.snapshots import ChangeId, SnapshotTable
from tickloom.sources.storage import StoragePath

log = logging.getLogger(__name__)


class TickArchive:
    """Stores deduplicated ticks partitioned by UTC event date, each with its minimum `seq` and number of `copies`.

    Rows that are not usable ticks are written unchanged to a sibling quarantine directory.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = SnapshotTable(spark, f"{path}/ticks", partition_by=["event_date"])
        self._quarantine = StoragePath(spark, f"{path}/quarantine")

    def read(self) -> DataFrame:
        return self.table.read()

    def quarantined(self) -> DataFrame:
        return self.table.spark.read.option("recursiveFileLookup", True).parquet(
            self._quarantine.path
        )

    def load(self, df: DataFrame) -> None:
        """Merge incoming rows into the affected date partitions.

        Loads are idempotent and identified by their set of `seq` values. Distinct loads must not
        overlap, or their shared rows are counted as additional copies.
        """
        load_id, event_dates = _get_load_id_and_dates(df)
        if self.table.has(ChangeId(load_id)):
            log.info("%s is already in the archive", load_id)
            return
        (self._quarantine / load_id).write_once(df.filter(~is_usable()).write.parquet)
        ticks = usable(df).select(
            "seq",
            utc_date("event_ts").alias("event_date"),
            *TICK_IDENTITY,
            F.lit(1).cast("long").alias("copies"),
        )
        if self.table.version():
            ticks = ticks.unionByName(self.table.read(event_dates))
        merged_df = ticks.groupBy("event_date", *TICK_IDENTITY).agg(
            F.min("seq").alias("seq"), F.sum("copies").alias("copies")
        )
        self.table.write(
            merged_df.select(*ticks.columns), ChangeId(load_id), event_dates
        )


def _get_load_id_and_dates(df: DataFrame) -> tuple[str, set[str]]:
    """Return a deterministic load ID derived from the `seq` values, and the event dates of the usable ticks."""
    row_count, checksum, event_dates = df.agg(
        F.count("*"),
        F.hex(F.zeroifnull(F.bit_xor(F.xxhash64("seq")))),
        F.collect_set(F.when(is_usable(), utc_date("event_ts"))).cast("array<string>"),
    ).first()
    return f"load-{row_count}-{checksum}", set(event_dates)
