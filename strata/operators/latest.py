"""Deduplicate to one row per key, using aggregation so that hot keys are reduced before the shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.frames import Keys, as_column_names, alias_columns


def latest_per_key(
    df: DataFrame, keys: Keys, order_by: Keys, **aggregates: Column
) -> DataFrame:
    """Return the last row per key by ``order_by`` (nulls first), plus any per-key ``aggregates``."""
    return _select_row_per_key(
        df, as_column_names(keys), as_column_names(order_by), F.max_by, aggregates
    )


def earliest_per_key(
    df: DataFrame, keys: Keys, order_by: Keys, **aggregates: Column
) -> DataFrame:
    """Return the first row per key by ``order_by`` (nulls first), plus any per-key ``aggregates``."""
    return _select_row_per_key(
        df, as_column_names(keys), as_column_names(order_by), F.min_by, aggregates
    )


def _select_row_per_key(
    df: DataFrame,
    keys: list[str],
    order_by: list[str],
    agg_func: Callable,
    aggregates: dict[str, Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    # Order by a struct because max_by and min_by skip rows whose ordering value is null.
    selected_row = agg_func(F.struct(*value_columns), F.struct(*order_by)).alias(
        "_chosen"
    )
    grouped = df.groupBy(*keys).agg(selected_row, *alias_columns(aggregates))
    return grouped.select(
        *(name if name in keys else f"_chosen.`{name}`" for name in df.columns),
        *aggregates,
    )
