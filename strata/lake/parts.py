"""A table's Parquet data folders, bucketed and sorted by key using Spark's ``bucketBy``.

Spark reads bucketing metadata only from the catalog, so a bucketed folder is temporarily
registered as an external table while it is being written or its scan is being planned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.operators.frames import empty_frame
from strata.runtime.files import HadoopDirectory, OwnedDirectory
from strata.runtime.session import (
    BUCKET_BYTES,
    SMALL_INPUT_BYTES,
    get_shuffle_partitions,
)
from strata.runtime.sizing import get_input_bytes_if_known, get_min_input_bytes

MAX_BUCKETS = 100_000


@dataclass(frozen=True)
class Part:
    """A data folder, bucketed by ``keys`` or stored as plain Parquet if ``buckets`` is 0."""

    folder: str
    rows: int
    keys: list[str] = field(default_factory=list)
    buckets: int = 0


def estimate_bucket_count(rows: DataFrame) -> int:
    """Estimate the buckets needed to utilise the cluster and bound bucket size; 0 if the input fits in one task."""
    spark = rows.sparkSession
    input_bytes = get_input_bytes_if_known(rows)
    if input_bytes is None:
        return max(
            get_shuffle_partitions(spark),
            min(
                math.ceil(get_min_input_bytes(rows) / BUCKET_BYTES.of(spark)),
                MAX_BUCKETS,
            ),
        )
    parallelism = min(
        input_bytes / max(SMALL_INPUT_BYTES.of(spark), 1), get_shuffle_partitions(spark)
    )
    bucket_count = math.ceil(max(parallelism, input_bytes / BUCKET_BYTES.of(spark)))
    return min(bucket_count, MAX_BUCKETS) if bucket_count > 1 else 0


def repartition_by_bucket(
    rows: DataFrame, keys: Sequence[str], buckets: int
) -> DataFrame:
    """Repartition to one partition per bucket; a no-op if ``buckets`` is 0."""
    return rows.repartition(buckets, *keys) if buckets else rows


def write_part(
    folder: OwnedDirectory,
    rows: DataFrame,
    keys: list[str],
    buckets: int,
    **count_conditions: Column,
) -> tuple[Part, dict[str, int]]:
    """Write one file per partition and bucket, and count the rows matching each of ``count_conditions``."""
    observation = Observation()
    # Collect metrics in the write stage, where a retried task is counted only once.
    counts = [
        F.count("*").alias("rows"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
    ]
    try:
        writer = folder.dense_writer(rows.observe(observation, *counts))
        if buckets:
            with _temporary_table_name(rows.sparkSession) as name:
                writer.bucketBy(buckets, keys).sortBy(keys).saveAsTable(name)
        else:
            writer.save()
    except BaseException:
        folder.remove()
        raise
    metrics = dict(observation.get)
    return (
        Part(folder.name, metrics.pop("rows"), keys if buckets else [], buckets),
        metrics,
    )


def scan_parts(
    spark: SparkSession,
    table_dir: HadoopDirectory,
    parts: Sequence[Part],
    schema: StructType,
) -> DataFrame:
    """Read the given parts. A single bucketed part can be joined or grouped by its keys without a shuffle."""
    paths = [table_dir.join(part.folder) for part in parts]
    if len(parts) != 1 or not parts[0].buckets:
        return (
            spark.read.schema(schema).parquet(*paths)
            if parts
            else empty_frame(spark, schema)
        )
    keys = ", ".join(f"`{key}`" for key in parts[0].keys)
    with _temporary_table_name(spark) as name:
        spark.sql(
            f"""CREATE TABLE {name} ({schema.toDDL()}) USING parquet
            CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {parts[0].buckets} BUCKETS LOCATION :path""",
            {"path": paths[0]},
        )
        return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, leaving its data files intact."""
    name = f"strata_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
