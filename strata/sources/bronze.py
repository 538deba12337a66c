"""The bronze layer as a source, so that every check and report can also run on loaded data."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType

from strata.lake.layout import Lake
from strata.sources.base import Source, apply_declared_schema
from strata.sources.shop import SHOP_TABLES, SourceTable


class BronzeSource(Source):
    """Reads a lake's bronze tables with their original source schemas.

    Money columns get one extra digit of precision, since the largest amounts round up when stored as doubles.
    """

    is_bucketed = True

    def __init__(self, lake: Lake, tables: Iterable[SourceTable] = SHOP_TABLES):
        super().__init__(lake.spark, map(_widen_money_columns, tables))
        self.lake = lake

    def read(self, name: str) -> DataFrame:
        df = self.lake.bronze(name).read()
        return (
            apply_declared_schema(df, self.tables[name]) if name in self.tables else df
        )


def _widen_money_columns(table: SourceTable) -> SourceTable:
    money_columns = {
        name: dtype
        for name, dtype in table.columns.items()
        if isinstance(dtype, DecimalType)
    }
    widened = {
        name: DecimalType(min(dtype.precision + 1, 38), dtype.scale)
        for name, dtype in money_columns.items()
    }
    return replace(table, columns={**table.columns, **widened})
