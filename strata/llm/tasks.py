"""Helpers for running NumPy code in Spark tasks, on blocks of rows small enough to keep memory usage bounded."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from io import BytesIO
from pathlib import Path
from threading import Lock
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strata.llm.arrays import lengths_to_offsets, find_runs
from strata.runtime.files import HadoopDirectory
from strata.runtime.scratch import get_shared_dir

BLOCK_SIZE = 1 << 20

# Use smaller Arrow batches: Spark's default 64 MB batches are held in multiple copies, off-heap and in Python.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"

Columns = Sequence[np.ndarray | pa.Array | list]

_ship_lock = Lock()
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: StructType | str,
    sized_by: str = "text",
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Apply ``func`` to each block of rows and build a DataFrame from the columns it returns; see :func:`iter_blocks`."""
    return map_partitions(
        df,
        lambda batches: map(func, iter_blocks(batches, sized_by, block_size)),
        schema,
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches and build a DataFrame from the columns it yields."""
    arrow_schema = _prepare_arrow_task(df, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            pa.record_batch(list(columns), arrow_schema) for columns in func(batches)
        )
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group and build a DataFrame from the result. The caller must bound the group sizes."""
    arrow_schema = _prepare_arrow_task(df, schema)

    def process_group(group):
        _release_memory()
        return pa.table(
            list(func(pa.concat_batches(group.to_batches()))), schema=arrow_schema
        )

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def iter_blocks(
    batches: Iterable[pa.RecordBatch],
    sized_by: str = "text",
    block_size: int = BLOCK_SIZE,
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``block_size`` bytes or list elements in column ``sized_by``. Rows are never split."""
    for batch in coalesce_batches(batches, block_size):
        column = batch[sized_by]
        sizes = (
            column.value_lengths()
            if pa.types.is_list(column.type)
            else pc.binary_length(column)
        )
        offsets = lengths_to_offsets(sizes.fill_null(0).to_numpy())
        for start, count in zip(
            *find_runs(
                offsets[:-1] * round(offsets[-1] / block_size) // (offsets[-1] + 1)
            )
        ):
            yield batch.slice(start, count)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches so that all but the last have at least ``min_bytes``. Empty batches are skipped."""
    pending, pending_bytes = [], 0
    for batch in filter(len, batches):
        pending.append(batch)
        pending_bytes += batch.nbytes
        if pending_bytes >= min_bytes:
            combined = pa.concat_batches(pending)
            pending = []
            pending_bytes = 0
            yield combined
    if pending:
        yield pa.concat_batches(pending)


def _prepare_arrow_task(df: DataFrame, schema: StructType | str) -> pa.Schema:
    spark = df.sparkSession
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    with _ship_lock:
        if spark.sparkContext not in _shipped_contexts:
            _ship_library(spark)
            _shipped_contexts.add(spark.sparkContext)
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def _release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks, and their allocators would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _ship_library(spark: SparkSession) -> None:
    """Zip this package and ship it to the executors via the shared directory, unless it was loaded from an archive."""
    package_dir = Path(__file__).parents[1]
    zip_buffer = BytesIO()
    if not package_dir.is_dir():
        return
    with ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    shared_dir = HadoopDirectory(spark, get_shared_dir(spark))
    archive_name = f"strata-{uuid4().hex}.zip"
    shared_dir.publish(archive_name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(shared_dir.join(archive_name))
