"""File utilities for any file system that Spark is configured for (HDFS, S3, local)."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API, so that executors see the same files."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        # Qualify relative paths, which the catalog would otherwise resolve against the warehouse directory.
        if not self._to_path(self.path).isAbsolute():
            self.path = self._fs.makeQualified(self._to_path(self.path)).toString()

    def join(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._fs.exists(self._to_path(self.join(name)))

    def find(self, pattern: str) -> list[list[str]]:
        """Return the relative paths that match a glob pattern, each as a list of path components."""
        statuses = self._fs.globStatus(self._to_path(self.join(pattern))) or ()
        depth = pattern.count("/") + 1
        return sorted(
            status.getPath().toString().split("/")[-depth:] for status in statuses
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._to_path(self.join(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> bool:
        """Write a file atomically by renaming a temporary file. Return False if it already exists."""
        temp_path = self._to_path(self.join(f"{name}.{uuid4().hex}.draft"))
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self.has(name) and self._fs.rename(
            temp_path, self._to_path(self.join(name))
        ):
            return True
        self._fs.delete(temp_path, False)
        return False

    def new_subfolder(self, prefix: str) -> OwnedDirectory:
        return OwnedDirectory(self, prefix)


class OwnedDirectory:
    """A randomly named subdirectory owned by this run, and therefore the only kind that is safe to delete."""

    def __init__(self, parent: HadoopDirectory, prefix: str):
        self.name = f"{prefix}{uuid4().hex}"
        self.path = parent.join(self.name)
        self._parent = parent

    def write(self, df: DataFrame) -> None:
        self.writer(df).save()

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a Parquet writer that skips dictionary encoding for high-cardinality IDs and source timestamps."""
        high_cardinality = (
            name
            for name, dtype in df.dtypes
            if name.endswith("_id") or dtype == "timestamp_ntz"
        )
        encoding_options = {
            f"parquet.enable.dictionary#{name}": False for name in high_cardinality
        }
        return df.write.format("parquet").options(path=self.path, **encoding_options)

    def dense_writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a :meth:`writer` for long-lived files, using Zstandard and delta-encoded IDs and timestamps."""
        # Spark's reader cannot skip rows in delta-encoded high-precision decimals.
        writer_version = (
            "v1" if any("decimal" in dtype for _, dtype in df.dtypes) else "v2"
        )
        return (
            self.writer(df)
            .option("compression", "zstd")
            .option("parquet.writer.version", writer_version)
        )

    def remove(self) -> None:
        self._parent._fs.delete(self._parent._to_path(self.path), True)
