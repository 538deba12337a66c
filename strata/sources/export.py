"""A Parquet export of the database, with its subsequent change logs.

Each log record is the full row image after an insert or update. ``change_id`` is its log sequence number,
and records with the same ``change_id`` are duplicates.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.functions.times import timestamp_ntz_literal
from strata.operators.frames import Transform
from strata.operators.latest import earliest_per_key, latest_per_key
from strata.operators.membership import prefilter_by_keys, anti_join
from strata.operators.merge import upsert
from strata.operators.skew import lookup
from strata.runtime.scratch import stable
from strata.sources.base import ChangeWindow, Source
from strata.sources.shop import (
    CHANGE_ID,
    COMMITTED_AT,
    FOREIGN_KEYS,
    SHOP_SYSTEM,
    SHOP_TABLES,
    SourceTable,
)


class Export(Source):
    """Reads exported tables, each stored as a ``<name>.parquet`` file or directory."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: Iterable[SourceTable] = SHOP_TABLES,
        system: str = SHOP_SYSTEM,
    ):
        super().__init__(spark, tables, system)
        self.folder = str(folder).rstrip("/")
        self._declared = {table.name: table.schema for table in self.tables.values()}
        self._declared |= {
            table.log: table.log_schema for table in self.tables.values() if table.log
        }
        self._found: dict[str, StructType] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(
            self._declared.get(name) or self.found_schema(name)
        ).parquet(self.path(name))

    def found_schema(self, name: str) -> StructType:
        if name not in self._found:
            self._found[name] = self.spark.read.parquet(self.path(name)).schema
        return self._found[name]

    def log(
        self,
        table: SourceTable,
        since: datetime | None = None,
        before: datetime | None = None,
    ) -> DataFrame:
        """Read the table's raw change log, optionally filtered to records committed in ``[since, before)``."""
        df = self.read(table.log)
        if since is not None:
            df = df.where(F.col(COMMITTED_AT) >= timestamp_ntz_literal(since))
        if before is not None:
            df = df.where(F.col(COMMITTED_AT) < timestamp_ntz_literal(before))
        return df

    def states(self, table: SourceTable, before: datetime | None = None) -> DataFrame:
        """Return all known row versions: the log records, plus the exported rows with a null ``change_id``."""
        return self[table].unionByName(
            self.log(table, before=before), allowMissingColumns=True
        )

    def first_changes(self, table: SourceTable) -> DataFrame:
        """Return the earliest log record for each key."""
        return earliest_per_key(
            self.log(table).drop(COMMITTED_AT), table.key, CHANGE_ID
        )

    def last_changes(
        self, table: SourceTable, before: datetime | None = None
    ) -> DataFrame:
        """Return the latest log record for each key, optionally among those committed before a cutoff."""
        return latest_per_key(
            self.log(table, before=before).drop(COMMITTED_AT), table.key, CHANGE_ID
        )

    def replayed(self, before: datetime | None = None) -> Source:
        """Return a view of the database with the logs replayed up to ``before`` (exclusive), or in full if omitted."""
        return _ReplayedView(self, before)

    def at_start(self) -> Source:
        """Return a view of the database as of the start of the export.

        Tables are exported sequentially, so a table without a change log may contain rows whose parent
        was only inserted later. Those rows are excluded.
        """
        return _InitialView(self)


class _ExportView(Source):
    def __init__(self, export: Export):
        super().__init__(export.spark, export.tables.values(), export.system)
        self.export = export

    def found_schema(self, name: str) -> StructType:
        return self.export.found_schema(name)


class _ReplayedView(_ExportView):
    def __init__(self, export: Export, before: datetime | None):
        super().__init__(export)
        self.before = before

    def read(self, name: str) -> DataFrame:
        return self._with_log(name, self.export.read(name))

    def children_of_changed(
        self,
        name: str,
        key: str,
        parent_window: ChangeWindow,
        prefilter: Transform | None = None,
    ) -> DataFrame:
        """Prefilter only the exported rows, since a log record may reassign a row away from a changed parent."""
        return self._with_log(
            name, self.export.children_of_changed(name, key, parent_window, prefilter)
        )

    def keys_like(self, table: SourceTable) -> DataFrame:
        return self.export.states(table, self.before) if table.log else self[table]

    def known_keys(self, table: SourceTable) -> DataFrame:
        return (
            self.keys_like(table).select(table.key).distinct()
            if table.log
            else super().known_keys(table)
        )

    def changed(self, window: ChangeWindow) -> DataFrame:
        """Read changed rows. Exported rows outside the window cannot match, so drop them before merging the log."""
        table = self.tables.get(window.table)
        if table is None or table.log is None:
            return super().changed(window)
        in_window = window.condition(table.schema)
        versions_df = (
            self.export.states(table, self.before)
            .drop(COMMITTED_AT)
            .where(F.isnotnull(CHANGE_ID) | in_window)
        )
        return (
            latest_per_key(versions_df, table.key, CHANGE_ID)
            .drop(CHANGE_ID)
            .where(in_window)
        )

    def _with_log(self, name: str, exported_df: DataFrame) -> DataFrame:
        table = self.tables.get(name)
        if table is None or table.log is None:
            return exported_df
        return upsert(
            exported_df,
            self.export.last_changes(table, self.before).drop(CHANGE_ID),
            table.key,
        )


class _InitialView(_ExportView):
    def read(self, name: str) -> DataFrame:
        df = self.export.read(name)
        for fk in FOREIGN_KEYS:
            if fk.table.name == name and fk.parent.log and not fk.table.log:
                logged_keys = self.export.log(fk.parent).select(fk.column)
                exported_keys = prefilter_by_keys(
                    self.export[fk.parent].select(fk.column), logged_keys, fk.column
                )
                post_export_keys = stable(
                    anti_join(logged_keys.distinct(), exported_keys, fk.column)
                )
                df = lookup(df, post_export_keys, fk.column, fk.table.key, "left_anti")
        return df
