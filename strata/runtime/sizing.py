"""DataFrame size estimates based on file sizes alone, without triggering a Spark job.

Total input size is used as an upper bound, which suits filters, aggregations and lookups but not
operations that multiply rows. A source of unknown size is treated as large.
"""

from __future__ import annotations

import math

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from strata.runtime.session import SMALL_INPUT_BYTES, TASK_BYTES, get_shuffle_partitions

MAX_TASKS = 100_000


def estimate_input_bytes(df: DataFrame) -> int:
    return sum(_get_input_sizes(df))


def get_input_bytes_if_known(df: DataFrame) -> int | None:
    """Return :func:`estimate_input_bytes`, or None if the size of any input is unknown."""
    size = estimate_input_bytes(df)
    return size if size < _get_default_size_bytes(df) else None


def get_min_input_bytes(df: DataFrame) -> int:
    """Return the total bytes of the inputs whose size is known."""
    default_size = _get_default_size_bytes(df)
    return sum(size for size in _get_input_sizes(df) if size < default_size)


def estimate_partition_count(df: DataFrame) -> int:
    """Return the session's shuffle partition count, increased if needed to limit input bytes per partition."""
    spark = df.sparkSession
    return max(
        get_shuffle_partitions(spark),
        min(math.ceil(get_min_input_bytes(df) / TASK_BYTES.of(spark)), MAX_TASKS),
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the input is small enough for a single task."""
    return estimate_input_bytes(df) <= SMALL_INPUT_BYTES.of(df.sparkSession)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the files, or the columns read from them, are within ``spark.sql.autoBroadcastJoinThreshold``."""
    limit = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        estimate_input_bytes(df) <= limit
        or _get_plan_size_bytes(df._jdf.queryExecution().optimizedPlan()) <= limit
    )


def _get_input_sizes(df: DataFrame) -> list[int]:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [_get_plan_size_bytes(leaves.apply(i)) for i in range(leaves.size())]


def _get_default_size_bytes(df: DataFrame) -> int:
    return df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()


def _get_plan_size_bytes(plan: JavaObject) -> int:
    return int(str(plan.stats().sizeInBytes()))
