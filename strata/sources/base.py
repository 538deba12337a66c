"""The source interface that jobs read from."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from strata.errors import MissingTableError, SchemaError
from strata.functions.times import temporal_literal, to_utc_timestamp_ntz
from strata.operators.frames import Transform
from strata.sources.shop import SHOP_SYSTEM, SHOP_TABLES, SourceTable


@dataclass(frozen=True)
class ChangeWindow:
    """Selects rows of ``table`` whose change timestamp ``column`` is in ``[since, before)``. Nulls never match."""

    table: str
    column: str
    since: datetime
    before: datetime | None = None

    def condition(self, schema: StructType) -> Column:
        """Build the window filter, using literals of the column's own type to allow predicate pushdown."""
        changed_at = F.col(self.column)
        dtype = schema[self.column].dataType
        lower_bound = changed_at >= temporal_literal(self.since, dtype)
        return (
            lower_bound
            if self.before is None
            else lower_bound & (changed_at < temporal_literal(self.before, dtype))
        )


class Source(ABC):
    """A set of named tables. Declared ``tables`` use their declared schema; others use their actual schema.

    ``system`` is the value written to ``_source_system`` on loaded rows.
    """

    # Whether each read puts load on an external system, and so should not be repeated.
    is_remote = False

    # Whether large tables are already columnar files bucketed by primary key, so copying them has no benefit.
    is_bucketed = False

    def __init__(
        self,
        spark: SparkSession,
        tables: Iterable[SourceTable] = SHOP_TABLES,
        system: str = SHOP_SYSTEM,
    ):
        self.spark = spark
        self.tables = {table.name: table for table in tables}
        self.system = system

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read all rows of a table."""

    def divide_by(self, name: str, column: str) -> None:
        """Suggest a key column for partitioning reads of a table. File sources do not need one."""

    def keys(self, name: str, columns: list[str]) -> DataFrame:
        """Read only the key columns of all rows."""
        return self.read(name).select(*columns)

    def __getitem__(self, table: SourceTable) -> DataFrame:
        return self.read(table.name)

    def changed(self, window: ChangeWindow) -> DataFrame:
        """Read the rows that changed within the window."""
        return self.read(window.table).where(
            window.condition(self.schema(window.table))
        )

    def children_of_changed(
        self,
        name: str,
        key: str,
        parent_window: ChangeWindow,
        prefilter: Transform | None = None,
    ) -> DataFrame:
        """Return a superset of the rows whose ``key`` references a changed parent; by default, all rows.

        prefilter: drops most unrelated rows, for sources that cannot filter the child rows themselves.
        """
        return prefilter(self.read(name)) if prefilter else self.read(name)

    def keys_like(self, table: SourceTable) -> DataFrame:
        """Return a cheap-to-read approximation of the table for hot key detection."""
        return self[table]

    def schema(self, name: str) -> StructType:
        """Return the schema produced by reading the table."""
        return (
            self.tables[name].schema if name in self.tables else self.found_schema(name)
        )

    def found_schema(self, name: str) -> StructType:
        """Return the table's actual schema in the source."""
        return self.read(name).schema

    def known_keys(self, table: SourceTable) -> DataFrame:
        """Return the distinct primary keys that a foreign key may reference."""
        return self[table].select(table.key)

    def check(self, name: str) -> None:
        """Raise :class:`SchemaError` if a declared column is missing or has an incompatible type.

        Without this, a column dropped in the source would silently be loaded as nulls.
        """
        if name not in self.tables:
            return
        actual_types = {
            column.name.lower(): column.dataType for column in self.found_schema(name)
        }
        errors = []
        for column, declared in self.tables[name].columns.items():
            actual = actual_types.get(column.lower())
            if actual is None:
                errors.append(f"{column} is missing")
            elif not _is_compatible_type(actual, declared):
                errors.append(
                    f"{column} is {actual.simpleString()}, not {declared.simpleString()}"
                )
        if errors:
            raise SchemaError(
                f"source table {name} differs from its declaration: {'; '.join(errors)}"
            )


class DataFrameSource(Source):
    """A source backed by named DataFrames, for tables in any other format or catalog that Spark can read."""

    def __init__(
        self,
        spark: SparkSession,
        dataframes: Mapping[str, DataFrame],
        tables: Iterable[SourceTable] = SHOP_TABLES,
        system: str = SHOP_SYSTEM,
    ):
        super().__init__(spark, tables, system)
        self._frames = dict(dataframes)

    def read(self, name: str) -> DataFrame:
        return (
            apply_declared_schema(self._given(name), self.tables[name])
            if name in self.tables
            else self._given(name)
        )

    def found_schema(self, name: str) -> StructType:
        return self._given(name).schema

    def _given(self, name: str) -> DataFrame:
        if name not in self._frames:
            raise MissingTableError(f"the source has no table {name}")
        return self._frames[name]


def apply_declared_schema(df: DataFrame, table: SourceTable) -> DataFrame:
    """Select the declared columns in order and cast them to their types. Conversion to TIMESTAMP_NTZ uses UTC."""
    ltz_columns = {
        column.name.lower()
        for column in df.schema
        if column.dataType == TimestampType()
    }

    def cast_column(name: str, dtype: DataType) -> Column:
        return (
            to_utc_timestamp_ntz(name)
            if name.lower() in ltz_columns and dtype == TimestampNTZType()
            else F.col(name).cast(dtype)
        )

    return df.select(
        *(cast_column(name, dtype).alias(name) for name, dtype in table.columns.items())
    )


def _is_compatible_type(actual: DataType, declared: DataType) -> bool:
    families = (IntegralType, DecimalType, TimestampType | TimestampNTZType)
    return actual == declared or any(
        isinstance(actual, family) and isinstance(declared, family)
        for family in families
    )
