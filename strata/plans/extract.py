"""Extract source rows in the bronze schema: raw values, parent change timestamps and two audit columns."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from strata.functions.times import timestamp_literal
from strata.operators.frames import Transform
from strata.operators.membership import thinned
from strata.operators.skew import lookup
from strata.plans.entries import TableConfig
from strata.runtime.scratch import stable
from strata.sources.base import ChangeWindow, Source

INGESTED_AT = "_ingested_at"
SOURCE_SYSTEM = "_source_system"
AUDIT_COLUMNS = (INGESTED_AT, SOURCE_SYSTEM)


def extract_all(
    source: Source, config: TableConfig, load_time: datetime, tasks: int = 0
) -> DataFrame:
    """Extract the full table. Parent columns are null for rows with no matching parent.

    tasks: the number of join partitions when the parent is too large to broadcast. By default the session decides.
    """
    rows = source.read(config.name)
    if config.parent:
        rows = _join_parent(
            rows, source.read(config.parent.name), config, "left", tasks
        )
    return _to_bronze(rows, source, config, load_time)


def extract_changed(
    source: Source,
    config: TableConfig,
    load_time: datetime,
    since: datetime,
    before: datetime | None = None,
    pin: Transform = stable,
) -> DataFrame:
    """Extract rows with a change timestamp in ``[since, before)``. Null timestamps are excluded.

    Changed parent rows are read first and materialised by ``pin``, so their size is known before the join.
    """
    if not config.parent:
        changed = source.changed(
            ChangeWindow(config.name, config.change_column, since, before)
        )
        return _to_bronze(changed, source, config, load_time)
    window = ChangeWindow(config.parent.name, config.change_column, since, before)
    parents = pin(select_parent_columns(source.changed(window), config))
    return extract_children(source, config, window, parents, load_time)


def extract_children(
    source: Source,
    config: TableConfig,
    window: ChangeWindow,
    parents: DataFrame,
    load_time: datetime,
) -> DataFrame:
    """Extract the child rows of the ``parents`` changed in ``window``. Most others are filtered out before any shuffle."""
    prefilter = partial(thinned, batch=parents, key=config.parent.key)
    rows = source.children_of_changed(config.name, config.parent.key, window, prefilter)
    return _to_bronze(
        _join_parent(rows, parents, config, "inner"), source, config, load_time
    )


def select_parent_columns(parents: DataFrame, config: TableConfig) -> DataFrame:
    """Select the join key and the configured parent columns."""
    return parents.select(config.parent.key, *config.parent.columns)


def _join_parent(
    rows: DataFrame, parents: DataFrame, config: TableConfig, how: str, tasks: int = 0
) -> DataFrame:
    children = rows.select(*config.columns) if config.columns else rows
    return lookup(
        children,
        select_parent_columns(parents, config),
        config.parent.key,
        config.key or children.columns,
        how,
        tasks=tasks,
    )


def _to_bronze(
    rows: DataFrame, source: Source, config: TableConfig, load_time: datetime
) -> DataFrame:
    if config.columns:
        rows = rows.select(
            *config.columns, *(config.parent.columns if config.parent else ())
        )
    decimal_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, DecimalType)
    ]
    casts = {
        name: F.col(name).cast("double")
        for name in decimal_columns
        if config.money_as_double
    }
    return rows.withColumns(
        {
            **casts,
            INGESTED_AT: timestamp_literal(load_time),
            SOURCE_SYSTEM: F.lit(source.system),
        }
    )
