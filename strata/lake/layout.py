"""Directory layout of a lake's tables."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from strata.errors import ConfigurationError
from strata.lake.table import Table
from strata.runtime.files import HadoopDirectory
from strata.runtime.scratch import new_staging_dir


class Lake:
    """A directory of tables organised by layer: ``<root>/<layer>/<table>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._tables: dict[tuple[str, str], Table] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the cluster's shared staging directory."""
        return cls(spark, new_staging_dir(spark, "lake").path)

    def table(self, layer: str, name: str) -> Table:
        """Return the table with this exact name; wildcards are not supported."""
        for identifier in (layer, name):
            if not re.fullmatch(r"[A-Za-z]\w*", identifier):
                raise ConfigurationError(
                    f"{identifier!r} is not a name: use a letter, then letters, digits and underscores"
                )
        return self._tables.setdefault(
            (layer, name), Table(self.spark, f"{self.root}/{layer}/{name}")
        )

    def bronze(self, name: str) -> Table:
        """Return the raw copy of a source table."""
        return self.table("bronze", name)

    def silver(self, name: str) -> Table:
        """Return a cleaned table, usually a history table."""
        return self.table("silver", name)

    def mart(self, name: str) -> Table:
        """Return a derived table for analytics."""
        return self.table("marts", name)

    def quality(self, name: str) -> Table:
        """Return a table of data-quality check results."""
        return self.table("quality", name)

    def set_aside(self, name: str) -> Table:
        """Return the quarantine table for rows rejected from the table ``name``."""
        return self.table("set_aside", name)

    def tables(self, dropped: bool = False) -> dict[tuple[str, str], Table]:
        """Return existing tables keyed by layer and name, including dropped tables if ``dropped`` is set."""
        version_dirs = HadoopDirectory(self.spark, self.root).find("*/*/versions")
        tables = {
            (layer, name): self.table(layer, name) for layer, name, _ in version_dirs
        }
        return {
            table_id: table
            for table_id, table in tables.items()
            if dropped or table.exists()
        }

    def create_views(self) -> None:
        """Register the current version of each table as the temporary view ``<layer>_<name>``."""
        for (layer, name), table in self.tables().items():
            table.read().createOrReplaceTempView(f"{layer}_{name}")

    def stream_progress(self, job_name: str) -> str:
        """Return the checkpoint location of a streaming job."""
        return f"{self.root}/streams/{job_name}"
