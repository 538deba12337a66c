"""Parallel JDBC reads from the operational database."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, IntegralType, StringType, StructType

from strata.errors import ConfigurationError
from strata.functions.times import to_naive_utc
from strata.operators.frames import Transform
from strata.sources.base import ChangeWindow, Source, apply_declared_schema
from strata.sources.export import Export
from strata.sources.shop import SHOP_SYSTEM, SHOP_TABLES, SourceTable

DEFAULT_CONNECTIONS = 8

# Without a fetch size, some databases load the entire result set into executor memory at once.
JDBC_DEFAULTS = {"fetchsize": "10000", "preferTimestampNTZ": "true"}

# Extra lookback when the database prefilters child rows, since it may interpret timestamps in its own time zone.
TIMEZONE_MARGIN = timedelta(hours=14)

TRUE_PREDICATE = "1 = 1"


class JdbcSource(Source):
    """Reads tables from a relational database over JDBC.

    Reads are partitioned into key ranges of equal row count, found in one pass of keyset pagination;
    incremental reads paginate only over changed rows. Gaps and clusters in the keys therefore don't skew
    the partitions, and string keys work too. Filters for changed rows and for children of changed parents
    are pushed down to the database, and child tables are partitioned by their parents' key ranges.

    options: JDBC properties, such as ``user`` and ``password``.
    table_names: maps lake table names to database table names, where they differ.
    split_columns: an immutable integer or string column to partition a table by, instead of its key.
    """

    is_remote = True

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        tables: Iterable[SourceTable] = SHOP_TABLES,
        system: str = SHOP_SYSTEM,
        *,
        options: Mapping[str, str] | None = None,
        connections: int = DEFAULT_CONNECTIONS,
        table_names: Mapping[str, str] | None = None,
        split_columns: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, tables, system)
        if connections < 1:
            raise ConfigurationError("a database is read by at least one connection")
        self.url = url
        self.connections = connections
        self._options = {**JDBC_DEFAULTS, **(options or {})}
        self._table_names = dict(table_names or {})
        self._split_columns = {
            name: table.key for name, table in self.tables.items()
        } | dict(split_columns or {})
        self._boundaries: dict[tuple[str, str, str], list[int | str]] = {}

    def divide_by(self, name: str, column: str) -> None:
        self._split_columns.setdefault(name, column)

    def read(self, name: str) -> DataFrame:
        return self._read_where(
            name,
            TRUE_PREDICATE,
            self._key_ranges(name, self._split_columns.get(name), TRUE_PREDICATE),
        )

    def changed(self, window: ChangeWindow) -> DataFrame:
        name = window.table
        window_filter = _build_window_predicate(window)
        df = self._read_where(
            name,
            TRUE_PREDICATE,
            self._key_ranges(name, self._split_columns.get(name), window_filter),
        )
        return df.where(window.condition(df.select(window.column).schema))

    def children_of_changed(
        self,
        name: str,
        key: str,
        parent_window: ChangeWindow,
        prefilter: Transform | None = None,
    ) -> DataFrame:
        window_filter = _build_window_predicate(parent_window)
        has_changed_parent = f"{key} IN (SELECT {key} FROM {self._relation(parent_window.table)} WHERE {window_filter})"
        return self._read_where(
            name,
            has_changed_parent,
            self._key_ranges(parent_window.table, key, window_filter),
        )

    def found_schema(self, name: str) -> StructType:
        return self._scan(self._relation(name)).schema

    def _read_where(
        self, name: str, condition: str, key_ranges: list[str]
    ) -> DataFrame:
        table = self.tables.get(name)
        predicates = [f"{key_range} AND {condition}" for key_range in key_ranges]
        if table is None:
            return self._scan(self._relation(name), predicates)
        # Spark cannot infer the scale of a decimal column that was created without one.
        decimal_fields = (
            f"{c} {dtype.simpleString()}"
            for c, dtype in table.columns.items()
            if isinstance(dtype, DecimalType)
        )
        return apply_declared_schema(
            self._scan(
                self._relation(name), predicates, customSchema=", ".join(decimal_fields)
            ),
            table,
        )

    def _relation(self, name: str) -> str:
        return self._table_names.get(name, name)

    def _key_ranges(self, name: str, column: str | None, condition: str) -> list[str]:
        """Return range predicates that cover all keys and evenly partition the rows matching the condition.

        ``column`` defaults to the table's first column. Only integer, decimal and string keys are partitioned.
        """
        df = self._scan(self._relation(name))
        column = column or df.columns[0]
        if not isinstance(
            df.select(column).schema[0].dataType,
            IntegralType | DecimalType | StringType,
        ):
            return [TRUE_PREDICATE]
        cache_key = (self._relation(name), column, condition)
        if cache_key not in self._boundaries:
            self._boundaries[cache_key] = self._walk(*cache_key)
        return build_range_predicates(column, self._boundaries[cache_key])

    def _walk(self, relation: str, column: str, condition: str) -> list[int | str]:
        """Find the inclusive upper bound of every key range except the last, using keyset pagination."""
        row_count = self._ask(
            f"SELECT COUNT(*) AS answer FROM {relation} WHERE {condition}"
        )
        rows_per_range = math.ceil(row_count / self.connections)
        boundaries: list[int | str] = []
        while rows_per_range and len(boundaries) < self.connections - 1:
            seek_predicate = (
                f"{column} > {_sql_literal(boundaries[-1])}"
                if boundaries
                else f"{column} IS NOT NULL"
            )
            boundary = self._ask(
                f"SELECT {column} FROM {relation} WHERE {condition} AND {seek_predicate} "
                f"ORDER BY {column} OFFSET {rows_per_range - 1} ROWS FETCH FIRST 1 ROW ONLY"
            )
            if boundary is None:
                break
            boundaries.append(boundary)
        return boundaries

    def _ask(self, query: str) -> int | str | None:
        """Run a scalar query and return its value, or None if it returns no rows."""
        rows = self._scan(f"({query}) asked").collect()
        return rows[0][0] if rows else None

    def _scan(
        self, relation: str, predicates: list[str] | None = None, **options: str
    ) -> DataFrame:
        return self.spark.read.jdbc(
            self.url,
            relation,
            predicates=predicates,
            properties=self._options | options,
        )


def build_range_predicates(column: str, boundaries: Sequence[int | str]) -> list[str]:
    """Build range predicates such that every row, including any written later, matches exactly one."""
    literals = [_sql_literal(boundary) for boundary in boundaries]
    if not literals:
        return [TRUE_PREDICATE]
    inner_ranges = [
        f"{column} > {low} AND {column} <= {high}"
        for low, high in zip(literals, literals[1:])
    ]
    return [
        f"({column} <= {literals[0]} OR {column} IS NULL)",
        *inner_ranges,
        f"{column} > {literals[-1]}",
    ]


def _build_window_predicate(window: ChangeWindow) -> str:
    """Build a SQL predicate that matches a superset of the rows in the window."""
    return f"{window.column} >= {{ts '{to_naive_utc(window.since) - TIMEZONE_MARGIN:%Y-%m-%d} 00:00:00'}}"


def _sql_literal(value: int | str) -> str:
    return (
        "'" + value.replace("'", "''") + "'" if isinstance(value, str) else str(value)
    )


def open_source(
    spark: SparkSession,
    location: str,
    tables: Iterable[SourceTable] = SHOP_TABLES,
    system: str = SHOP_SYSTEM,
    **connection: object,
) -> Source:
    """Return a :class:`JdbcSource` with ``connection`` settings for a ``jdbc:`` URL, else an :class:`Export`."""
    if str(location).startswith("jdbc:"):
        return JdbcSource(spark, location, tables, system, **connection)
    return Export(spark, location, tables, system)
