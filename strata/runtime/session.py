"""Spark session defaults, library settings, and concurrent job execution."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 12

# Performance tuning only. Job results do not depend on these settings.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # AQE prefers a shuffled hash join to a sort-merge join when every partition of one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Multi-table loads reuse far more generated code than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@dataclass(frozen=True)
class Setting:
    """An integer setting that can be overridden in the Spark configuration."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Input up to this size fits in one task regardless of skew, and is cheaper to re-read than to stage.
SMALL_INPUT_BYTES = Setting("spark.strata.smallInputBytes", 16 * 1024 * 1024)

# Hot key threshold. A key with up to this many rows is never worth splitting across tasks.
HOT_KEY_ROWS = Setting("spark.strata.hotKeyRows", 50_000)

# Target bytes per bucket, used to choose the bucket count when a table is replaced or compacted.
# Each bucket is sorted by one task, and its rows are 10 to 20 times larger in memory than in Parquet.
BUCKET_BYTES = Setting("spark.strata.bucketBytes", 32 * 1024 * 1024)

# Minimum input bytes per output file for joined rows to be written to buckets without another shuffle.
MIN_FILE_BYTES = Setting("spark.strata.minFileBytes", 256 * 1024)

# Target input bytes per task for aggregations over high-cardinality keys.
TASK_BYTES = Setting("spark.strata.taskBytes", 8 * 1024 * 1024)

# Target rows per bucket for a selection's history. Byte size is a poor guide, since aggregates
# compress to a fraction of the size of their versioned rows.
SELECTION_BUCKET_ROWS = Setting("spark.strata.selectionBucketRows", 200_000)


def build_session(
    app_name: str = "strata",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library's defaults. If ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent jobs concurrently and return their results in submission order.

    All jobs finish before the first failure is raised, so no writes are still in progress
    when the caller sees the error.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
