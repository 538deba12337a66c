"""Small helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Keys = str | Sequence[str]
Transform = Callable[[DataFrame], DataFrame]


def as_column_names(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def key_hash_sql(keys: Sequence[str]) -> str:
    """Return a SQL expression for a 64-bit hash of the key columns."""
    return f"xxhash64({', '.join(f'`{key}`' for key in keys)})"


def cast_keys_like(
    df: DataFrame, reference: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Cast the key columns to their types in ``reference``, since hashes only match when types do."""
    types = {key: reference.schema[key].dataType for key in keys}
    casts = {
        key: F.col(key).try_cast(dtype)
        for key, dtype in types.items()
        if df.schema[key].dataType != dtype
    }
    return df.withColumns(casts) if casts else df


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def from_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame with known size statistics from a few literal rows, such as seed data or a run report."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    return from_rows(spark, [], schema)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def with_label_columns(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal columns that identify the source of the rows after a union."""
    return df.select(*(F.lit(label).alias(name) for name, label in labels.items()), "*")


def explode_by_label(
    df: DataFrame, label_column: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Emit each row once per matching condition, with the condition's label in ``label_column``."""
    labels = F.array(
        *(F.when(condition, label) for label, condition in conditions.items())
    )
    return df.select(F.explode(labels).alias(label_column), "*").where(
        F.isnotnull(label_column)
    )
