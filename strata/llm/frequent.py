"""Broadcast the most frequent entries of a count table, so only the long tail needs a join."""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVELS_PER_DOUBLING = 4


def broadcast_most_frequent(counts_df: DataFrame, max_rows: int) -> Broadcast[pa.Table]:
    """Broadcast at most ``max_rows`` rows with the highest ``count``, excluding those with a count of 1.

    The cutoff comes from a histogram of at most 256 buckets, so no task has to merge every partition's top rows.
    """
    repeated_df = counts_df.where("count > 1")
    log_bucket = F.floor(F.log2("count") * LEVELS_PER_DOUBLING)
    histogram = dict(
        sorted(repeated_df.groupBy(log_bucket).count().collect(), reverse=True)
    )
    top_buckets = [
        bucket
        for bucket, total_rows in zip(histogram, accumulate(histogram.values()))
        if total_rows <= max_rows
    ]
    return counts_df.sparkSession.sparkContext.broadcast(
        repeated_df.where(log_bucket.isin(top_buckets)).toArrow()
    )
