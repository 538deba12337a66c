"""Load the silver layer: cleaned history tables for orders, order items and shipments, built from stored bronze.

Ids are cast to strings and never truncated, since truncated keys collide and break joins.
Descriptive text is truncated to its column width.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.errors import ConfigurationError
from strata.functions.money import zero_if_null
from strata.functions.text import clean_text, truncate_text
from strata.functions.times import to_utc_timestamp_ntz
from strata.lake.derived import get_pending_changes
from strata.lake.histories import snapshot
from strata.lake.layout import Lake
from strata.lake.parts import MAX_BUCKETS
from strata.lake.versions import Version
from strata.operators.frames import Keys, Transform, as_column_names
from strata.operators.membership import anti_join
from strata.plans import entries
from strata.plans.entries import TableConfig
from strata.plans.extract import INGESTED_AT, SOURCE_SYSTEM
from strata.plans.runs import (
    SNAPSHOT,
    LoadReport,
    build_load_metadata,
    write_idempotent,
)
from strata.plans.selections import Statement, select
from strata.runtime.scratch import StagingArea
from strata.runtime.session import SELECTION_BUCKET_ROWS, run_concurrently
from strata.sources.shop import ORDER_ITEMS, SHIPPING, UPDATED_AT

# Widths of silver's text columns, in characters.
LABEL_WIDTH = 15
TRACKING_NUMBER_WIDTH = 15
SOURCE_SYSTEM_WIDTH = 100


@dataclass(frozen=True)
class Fact:
    """A silver history table (SCD Type 2), versioned by its bronze table's key and change timestamp.

    conform: cleans the bronze rows one-to-one, preserving the key and change timestamp.
    close_deleted: close the versions of rows deleted from bronze. Requires a full scan of the bronze table.
    """

    name: str
    bronze: TableConfig
    conform: Transform
    close_deleted: bool = False


@dataclass(frozen=True)
class SqlModel:
    """A silver history table defined by ``select``: SQL, as a string or lines, over ``bronze_<name>`` tables.

    The query must return one row per ``key``, and may join and aggregate. It is fully recomputed on every load.
    With ``close_deleted``, versions are closed for keys that are no longer in the result.
    """

    name: str
    select: Statement
    key: Keys
    change_column: str
    close_deleted: bool = False

    def rows(self, lake: Lake) -> DataFrame:
        df = select(self.select, lake=lake)
        required_columns = [
            *(as_column_names(self.key) or ["for its key"]),
            self.change_column,
        ]
        if missing_columns := [
            name for name in required_columns if name not in df.columns
        ]:
            raise ConfigurationError(
                f"the selection of {self.name} has no column {', '.join(missing_columns)}"
            )
        return df


def clean_orders(orders_df: DataFrame) -> DataFrame:
    """Normalise order statuses and replace null amounts with 0."""
    amount = zero_if_null("total_amount").cast("double")
    return orders_df.withColumns(
        {"order_status": clean_text("order_status"), "total_amount": amount}
    )


def clean_shipments(shipments_df: DataFrame) -> DataFrame:
    """Normalise courier names and shipping statuses."""
    return shipments_df.withColumns(
        {name: clean_text(name) for name in ("courier_name", "shipping_status")}
    )


def cast_shipments(shipments_df: DataFrame) -> DataFrame:
    """Clean shipments and apply silver's column types and widths."""
    return clean_shipments(shipments_df).withColumns(
        {
            "courier_name": truncate_text("courier_name", LABEL_WIDTH),
            "tracking_number": truncate_text("tracking_number", TRACKING_NUMBER_WIDTH),
            "shipping_cost": F.col("shipping_cost").cast("double"),
            "shipping_status": truncate_text("shipping_status", LABEL_WIDTH),
        }
    )


def conform_orders(bronze: DataFrame) -> DataFrame:
    cleaned_df = clean_orders(bronze).withColumn(
        "order_status", truncate_text("order_status", LABEL_WIDTH)
    )
    return _select_fact_columns(
        cleaned_df, entries.ORDERS.columns, integer_ids=("user_id", "address_id")
    )


def conform_order_items(bronze: DataFrame) -> DataFrame:
    return _select_fact_columns(
        bronze, ORDER_ITEMS.columns, integer_ids=("item_id", "product_id")
    )


def conform_shipping(bronze: DataFrame) -> DataFrame:
    return _select_fact_columns(
        cast_shipments(bronze), SHIPPING.columns, integer_ids=("shipping_id",)
    )


def _select_fact_columns(
    df: DataFrame, columns: Iterable[str], integer_ids: Sequence[str]
) -> DataFrame:
    """Select a fixed set of columns, so that new bronze columns do not affect the history table."""
    fact_columns = dict.fromkeys([*columns, UPDATED_AT])
    return df.select(
        *(
            F.col(name).cast("string") if name in integer_ids else name
            for name in fact_columns
        ),
        to_utc_timestamp_ntz(INGESTED_AT).alias(INGESTED_AT),
        truncate_text(SOURCE_SYSTEM, SOURCE_SYSTEM_WIDTH).alias(SOURCE_SYSTEM),
    )


FACT_ORDERS = Fact("fact_orders", entries.ORDERS, conform_orders)
FACT_ORDER_ITEMS = Fact("fact_order_items", entries.ORDER_ITEMS, conform_order_items)
FACT_SHIPPING = Fact("fact_shipping", entries.SHIPPING, conform_shipping)

SHOP_FACTS = (FACT_ORDERS, FACT_ORDER_ITEMS, FACT_SHIPPING)


def load_silver(
    lake: Lake, load_time: datetime, facts: Iterable[Fact | SqlModel] = SHOP_FACTS
) -> list[LoadReport]:
    """Update the history tables, loading each :class:`Fact` from the bronze rows written since its last checkpoint.

    A row with a null change timestamp cannot be versioned. It stays in the fact's quarantine table
    (``lake.set_aside``) until a later load supplies a timestamp.
    """
    facts = list(facts)
    snapshot_handlers = {Fact: _snapshot_fact, SqlModel: _snapshot_sql_model}
    snapshot_tasks = [
        partial(snapshot_handlers[type(fact)], lake, fact, load_time) for fact in facts
    ]
    quarantine_tasks = [
        partial(_quarantine_null_change_times, lake, fact)
        for fact in facts
        if isinstance(fact, Fact)
    ]
    return run_concurrently(lake.spark, [*snapshot_tasks, *quarantine_tasks])[
        : len(snapshot_tasks)
    ]


def _snapshot_fact(lake: Lake, fact: Fact, load_time: datetime) -> LoadReport:
    history = lake.silver(fact.name)
    config = fact.bronze
    bronze = lake.bronze(config.name)

    def write() -> Version:
        changes = get_pending_changes(bronze, history)
        reason = (
            "incremental" if changes.seen and not fact.close_deleted else "whole_table"
        )
        return snapshot(
            history,
            fact.conform(bronze.read() if fact.close_deleted else changes.rows),
            config.key,
            config.change_column,
            close_missing_at=load_time if fact.close_deleted else None,
            unique=config.unique,
            marks={**changes.marks, **build_load_metadata(load_time, SNAPSHOT, reason)},
            is_stored=True,
            min_buckets=bronze.version().buckets_by(as_column_names(config.key)),
        )

    return write_idempotent(history, fact.name, load_time, write)


def _snapshot_sql_model(
    lake: Lake, selection: SqlModel, load_time: datetime
) -> LoadReport:
    history = lake.silver(selection.name)
    change_column = selection.change_column

    def write() -> Version:
        metadata = build_load_metadata(load_time, SNAPSHOT, "whole_table")
        close_missing_at = load_time if selection.close_deleted else None
        with StagingArea() as staging:
            staged_df = staging.stage(selection.rows(lake))
            lake.set_aside(selection.name).replace(
                staged_df.where(F.isnull(change_column))
            )
            return snapshot(
                history,
                staged_df,
                selection.key,
                change_column,
                close_missing_at=close_missing_at,
                marks=metadata,
                is_stored=True,
                min_buckets=0 if history.exists() else _get_bucket_count(staged_df),
            )

    return write_idempotent(history, selection.name, load_time, write)


def _get_bucket_count(df: DataFrame) -> int:
    num_buckets = math.ceil(df.count() / SELECTION_BUCKET_ROWS.of(df.sparkSession))
    return min(num_buckets, MAX_BUCKETS) if num_buckets > 1 else 0


def _quarantine_null_change_times(lake: Lake, fact: Fact) -> None:
    quarantine = lake.set_aside(fact.name)
    config = fact.bronze
    bronze = lake.bronze(config.name)
    changes = get_pending_changes(bronze, quarantine)
    if changes.seen == bronze.version():
        return
    if changes.seen and not changes.deleted:
        unchanged_df = anti_join(quarantine.read(), changes.rows, config.key)
        candidates_df = unchanged_df.unionByName(changes.rows, allowMissingColumns=True)
    else:
        candidates_df = bronze.read()
    quarantine.replace(
        candidates_df.where(F.isnull(config.change_column)), changes.marks
    )
