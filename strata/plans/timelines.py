"""Build and query order and shipment history tables from the change logs.

A daily snapshot captures one state per row per day. The change logs contain every state, so they can
be used to backfill or rebuild a history table and to analyse changes between snapshots.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.money import TOTAL_TYPE, zero_if_null
from strata.functions.text import clean_text
from strata.functions.times import SECONDS_PER_HOUR, timestamp_ntz_literal
from strata.lake.histories import follow_journal
from strata.lake.table import Table
from strata.lake.versions import Version
from strata.operators.history import build_history_by_content, build_history_by_time
from strata.operators.latest import latest_per_key
from strata.operators.membership import anti_join
from strata.operators.temporal import (
    as_of_join,
    compute_daily_balances,
    overlap_join,
    get_state_transitions,
)
from strata.plans.silver import clean_orders, clean_shipments
from strata.runtime.session import run_concurrently
from strata.sources.base import apply_declared_schema
from strata.sources.export import Export
from strata.sources.shop import (
    CHANGE_ID,
    COMMITTED_AT,
    DELETION,
    OPERATION,
    ORDER_JOURNAL,
    ORDERS,
    SHIPPING,
    UPDATED_AT,
)


def build_order_versions(export: Export, *columns: str) -> DataFrame:
    """Return one version per order and update timestamp with the given raw columns, keeping the latest write."""
    states = export.states(ORDERS).select(ORDERS.key, UPDATED_AT, CHANGE_ID, *columns)
    return build_history_by_time(states, ORDERS.key, UPDATED_AT, CHANGE_ID).drop(
        UPDATED_AT, CHANGE_ID
    )


def backfill_order_history(export: Export, history: Table, quarantine: Table) -> None:
    """Backfill the cleaned order history and write records with a null update timestamp to ``quarantine``."""
    tracked_columns = (
        "user_id",
        "address_id",
        "order_date",
        "total_amount",
        "order_status",
    )
    versions = clean_orders(build_order_versions(export, *tracked_columns)).select(
        ORDERS.key,
        F.col("version_no").cast("int"),
        *tracked_columns,
        "valid_from",
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )
    invalid_rows = export.states(ORDERS).where(F.isnull(UPDATED_AT)).distinct()
    run_concurrently(
        export.spark,
        [partial(history.replace, versions), partial(quarantine.replace, invalid_rows)],
    )


def apply_order_journal(
    export: Export, history: Table, since: datetime | None, now: datetime
) -> Version:
    """Apply journal changes before ``now`` to the raw order history, including deletes and reinserts.

    Only orders whose latest journal row was committed in ``[since, now)`` are applied, or all if ``since`` is None.
    """
    journal = apply_declared_schema(export[ORDER_JOURNAL], ORDER_JOURNAL).where(
        F.col(COMMITTED_AT) < timestamp_ntz_literal(now)
    )
    latest = latest_per_key(journal, ORDERS.key, CHANGE_ID)
    if since is None:
        unchanged_orders = anti_join(export.replayed()[ORDERS], latest, ORDERS.key)
        updates = latest.unionByName(unchanged_orders, allowMissingColumns=True)
    else:
        updates = latest.where(F.col(COMMITTED_AT) >= timestamp_ntz_literal(since))
    return follow_journal(
        history,
        updates,
        ORDERS.key,
        UPDATED_AT,
        [*ORDERS.columns],
        F.col(OPERATION) == DELETION,
        now,
    )


def build_shipment_versions_by_content(
    export: Export, exported_at: datetime
) -> DataFrame:
    """Build the cleaned shipment history, adding a version only when a tracked column changes.

    Shipments have no update timestamp, so ``valid_from`` is the commit time, or the export time for exported rows.
    """
    tracked_columns = [name for name in SHIPPING.columns if name != SHIPPING.key]
    states = clean_shipments(_get_shipment_states(export, exported_at))
    versions = build_history_by_content(
        states, SHIPPING.key, CHANGE_ID, tracked_columns, COMMITTED_AT
    )
    return versions.select(
        SHIPPING.key,
        F.col("version_no").cast("int"),
        *tracked_columns,
        "valid_from",
        "valid_to",
    )


def get_order_state_at_shipment_changes(export: Export) -> DataFrame:
    """As-of join each distinct shipment change to the order version valid at its commit time."""
    changes = export.log(SHIPPING).select(
        CHANGE_ID, SHIPPING.key, ORDERS.key, COMMITTED_AT
    )
    states = export.states(ORDERS).select(
        ORDERS.key, UPDATED_AT, CHANGE_ID, "order_status", "total_amount"
    )
    return as_of_join(
        changes, states, ORDERS.key, COMMITTED_AT, CHANGE_ID, UPDATED_AT, CHANGE_ID
    ).select(
        *changes.columns,
        F.col("state")[UPDATED_AT].alias("order_valid_from"),
        "state.order_status",
        "state.total_amount",
    )


def build_combined_timeline(export: Export, exported_at: datetime) -> DataFrame:
    """Return each shipment's validity intervals with the raw shipment and order statuses."""
    columns = (SHIPPING.key, ORDERS.key, "shipping_status", COMMITTED_AT, CHANGE_ID)
    states = _get_shipment_states(export, exported_at).select(*columns)
    shipments = build_history_by_time(states, SHIPPING.key, COMMITTED_AT, CHANGE_ID)
    intervals = shipments.drop(COMMITTED_AT, CHANGE_ID, "version_no")
    overlaps = overlap_join(
        intervals,
        build_order_versions(export, "order_status"),
        ORDERS.key,
        SHIPPING.key,
    )
    return overlaps.select(
        SHIPPING.key,
        "valid_from",
        "valid_to",
        ORDERS.key,
        "order_status",
        "shipping_status",
    )


def summarise_status_transitions(export: Export) -> DataFrame:
    """Count transitions between cleaned order statuses and aggregate the hours spent in the previous status."""
    states = export.states(ORDERS).withColumn(
        "order_status", clean_text("order_status")
    )
    transitions = get_state_transitions(
        states, ORDERS.key, UPDATED_AT, CHANGE_ID, "order_status"
    )
    per_order = transitions.groupBy(ORDERS.key, "from_label", "to_label").agg(
        F.count("*").alias("moves"),
        F.sum("seconds").alias("seconds"),
        F.max("seconds").alias("longest"),
    )
    return per_order.groupBy(
        F.col("from_label").alias("from_status"), F.col("to_label").alias("to_status")
    ).agg(
        F.sum("moves").alias("transitions"),
        F.count("*").alias("order_count"),
        (F.sum("seconds").cast("double") / F.sum("moves") / SECONDS_PER_HOUR).alias(
            "avg_hours"
        ),
        (F.max("longest").cast("double") / SECONDS_PER_HOUR).alias("max_hours"),
    )


def count_daily_statuses(export: Export, first_day: date, last_day: date) -> DataFrame:
    """Return the end-of-day order count and total amount for each day and cleaned status."""
    versions = build_order_versions(export, "order_status", "total_amount")
    cleaned = versions.withColumn("order_status", clean_text("order_status"))
    return compute_daily_balances(
        cleaned,
        "order_status",
        first_day,
        last_day,
        amount=zero_if_null("total_amount"),
    ).select(
        F.col("day").alias("as_of_date"),
        "order_status",
        F.col("row_count").alias("order_count"),
        F.col("amount").cast(TOTAL_TYPE).alias("total_amount"),
    )


def _get_shipment_states(export: Export, exported_at: datetime) -> DataFrame:
    return export.states(SHIPPING).withColumn(
        COMMITTED_AT, F.coalesce(COMMITTED_AT, timestamp_ntz_literal(exported_at))
    )
