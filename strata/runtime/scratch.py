"""Staging of intermediate results in shared storage, so that they survive executor loss."""

from __future__ import annotations

from functools import cache
from tempfile import TemporaryDirectory
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from strata.errors import ConfigurationError
from strata.runtime.files import HadoopDirectory, OwnedDirectory
from strata.runtime.sizing import is_small

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_shared_dir_lock = Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    context = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
    with _shared_dir_lock:
        if context.getCheckpointDir() is None:
            if not configured_dir and not context.master.startswith("local"):
                raise ConfigurationError(
                    f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors can reach"
                )
            context.setCheckpointDir(configured_dir or _get_process_temp_dir().name)
    return configured_dir or context.getCheckpointDir()


def new_staging_dir(spark: SparkSession, label: str) -> OwnedDirectory:
    """Return a unique staging location under the shared directory."""
    return HadoopDirectory(spark, get_shared_dir(spark)).new_subfolder(
        f"strata-{label}-"
    )


def stage(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared directory and read it back. The files are not cleaned up."""
    return _materialise_to_parquet(rows, new_staging_dir(rows.sparkSession, "staged"))


def stable(rows: DataFrame) -> DataFrame:
    """Stage a DataFrame that will be read more than once, unless its input files are small.

    Staging also gives a filtered or aggregated DataFrame accurate size statistics, so that it can be
    broadcast if it is small. A database table has no known size and is therefore always staged.
    """
    return rows if is_small(rows) else stage(rows)


class StagingArea:
    """Context manager that deletes its staged data on exit. Only for jobs that return no lazy result."""

    def __init__(self) -> None:
        self._made: list[OwnedDirectory] = []

    def __enter__(self) -> StagingArea:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        for staging_dir in self._made:
            staging_dir.remove()

    def stage(self, rows: DataFrame) -> DataFrame:
        staging_dir = new_staging_dir(rows.sparkSession, "scratch")
        self._made.append(staging_dir)
        return _materialise_to_parquet(rows, staging_dir)

    def stable(self, rows: DataFrame) -> DataFrame:
        return rows if is_small(rows) else self.stage(rows)


@cache
def _get_process_temp_dir() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="strata-", ignore_cleanup_errors=True)


def _materialise_to_parquet(rows: DataFrame, staging_dir: OwnedDirectory) -> DataFrame:
    staging_dir.write(rows)
    return rows.sparkSession.read.schema(rows.schema).parquet(staging_dir.path)
