"""SparkSession setup. The library works with any session; these defaults are for the CLI and tests."""

from collections.abc import Mapping

from pyspark.sql import SparkSession


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a UTC session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tickloom").config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def shuffle_parallelism(spark: SparkSession) -> int:
    """Return the target number of shuffle tasks: the larger of the shuffle partition count and the core count."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), core_count(spark))
