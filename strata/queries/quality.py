"""Data quality queries for uniqueness, referential integrity and business rules."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.errors import QualityError
from strata.lake.layout import Lake
from strata.plans import integrity, rules
from strata.plans.daily import run_daily_load
from strata.plans.quality import RESULTS_TABLE, quality_gate
from strata.plans.silver import SHOP_FACTS
from strata.queries import sql
from strata.queries.week import EXPORTED_AT
from strata.sources.export import Export
from strata.sources.shop import FOREIGN_KEYS, ForeignKey


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export with the quality gate, and return each check's stored result and whether silver was loaded."""
    lake = Lake.temporary(spark)
    try:
        run_daily_load(
            Export(spark, data_dir),
            lake,
            EXPORTED_AT,
            load_time=EXPORTED_AT,
            gate=quality_gate,
        )
    except QualityError as error:
        logging.getLogger(__name__).warning("silver is held back: %s", error)
    silver_loaded = all(lake.silver(fact.name).exists() for fact in SHOP_FACTS)
    return (
        lake.quality(RESULTS_TABLE)
        .read()
        .withColumn("silver_released", F.lit(silver_loaded))
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate values in columns that are declared or expected to be unique."""
    return integrity.find_unique_violations(Export(spark, data_dir))


KEY_VIOLATIONS_SQL = sql.union(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS key_value, count(*) AS row_count
    FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1"""
    for table, column in integrity.UNIQUE_COLUMNS
)


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that reference a missing parent, across all foreign keys."""
    return integrity.find_orphan_records(Export(spark, data_dir))


def _orphans_sql(link: ForeignKey) -> str:
    in_log = (
        f"{link.column} IN (SELECT {link.column} FROM {link.parent.log})"
        if link.parent.log
        else "false"
    )
    return f"""
        SELECT '{link.table.name}' AS table_name, '{link.column}' AS column_name, {link.table.key}::VARCHAR AS row_key,
            {link.column}::VARCHAR AS missing_value, {in_log} AS arrives_later
        FROM {link.table.name} ANTI JOIN {link.parent.name} USING ({link.column}) WHERE {link.column} IS NOT NULL"""


FOREIGN_KEY_ORPHANS_SQL = sql.union(map(_orphans_sql, FOREIGN_KEYS))


def order_fulfilment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cancelled orders that have a payment or shipment, and other orders that are missing either."""
    return rules.find_fulfilment_violations(Export(spark, data_dir))


ORDER_FULFILMENT_CHECK_SQL = f"""
    WITH counted AS (
        SELECT order_id, {sql.folded("order_status")} IS NOT DISTINCT FROM 'cancelled' AS cancelled,
            (SELECT count(*) FROM payments AS p WHERE p.order_id = o.order_id) AS payment_count,
            (SELECT count(*) FROM shipping AS s WHERE s.order_id = o.order_id) AS shipment_count
        FROM shop_orders AS o)
    """ + sql.union(
    f"SELECT order_id, '{rule}' AS rule_name, payment_count, shipment_count FROM counted WHERE {is_violation}"
    for rule, is_violation in {
        "cancelled_with_payment": "cancelled AND payment_count > 0",
        "cancelled_with_shipment": "cancelled AND shipment_count > 0",
        "missing_payment": "NOT cancelled AND payment_count = 0",
        "missing_shipment": "NOT cancelled AND shipment_count = 0",
    }.items()
)


def shipping_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipments whose status, courier or tracking number is inconsistent with the order status."""
    return rules.find_shipping_violations(Export(spark, data_dir))


SHIPPING_RULE_CHECK_SQL = f"""
    WITH checked AS (
        SELECT shipping_id, order_id, {sql.folded("shipping_status")} AS status,
            if({sql.folded("order_status")} = 'completed', 'Delivered', 'Packed') AS expected_status,
            trim(coalesce(tracking_number, ''), ' ') != '' AS has_tracking,
            trim(coalesce(courier_name, ''), ' ') != '' AS has_courier
        FROM shipping JOIN shop_orders USING (order_id) WHERE {sql.folded("order_status")} IS DISTINCT FROM 'cancelled')
    """ + sql.union(
    f"SELECT shipping_id, '{rule}' AS rule_name, order_id, expected_status FROM checked WHERE {is_violation}"
    for rule, is_violation in {
        "wrong_status": "status IS DISTINCT FROM lower(expected_status)",
        "missing_tracking": "expected_status = 'Delivered' AND NOT has_tracking",
        "missing_courier": "expected_status = 'Delivered' AND NOT has_courier",
        "early_tracking": "expected_status = 'Packed' AND has_tracking",
    }.items()
)


def time_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find update and payment timestamps outside their allowed window after the order was placed."""
    return rules.find_deadline_violations(Export(spark, data_dir))


TIME_ORDER_CHECK_SQL = sql.union(
    f"""SELECT '{table}' AS table_name, {key}::VARCHAR AS row_key, order_id,
        CASE WHEN {ts_col} IS NULL OR order_date IS NULL THEN 'missing_time' WHEN {ts_col} <= order_date THEN 'not_after'
            WHEN {ts_col} > order_date + INTERVAL {max_delay} THEN 'too_late' END AS problem,
        {sql.seconds_between("order_date", ts_col)} AS gap_seconds
    FROM {relation} WHERE problem IS NOT NULL"""
    for table, key, ts_col, max_delay, relation in (
        ("shop_orders", "order_id", "updated_at", "24 HOUR", "shop_orders"),
        (
            "payments",
            "payment_id",
            "payment_date",
            "60 MINUTE",
            "payments JOIN shop_orders USING (order_id)",
        ),
    )
)


def value_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid costs, quantities, line counts and statuses, and store the failing rows."""
    return rules.check_values(
        Export(spark, data_dir), Lake.temporary(spark).quality("value_offenders")
    )


_LINE_COUNTS = """shop_orders LEFT JOIN (
    SELECT order_id, count(*) AS lines FROM (SELECT DISTINCT * EXCLUDE (item_id) FROM order_items) GROUP BY order_id
) USING (order_id)"""

VALUE_RANGE_CHECK_SQL = sql.union(
    f"""SELECT '{rule}' AS rule_name, count(*) AS checked, count(*) - count(v) AS null_values,
        count(*) FILTER (NOT ({is_valid})) AS violations
    FROM (SELECT {value_expr} AS v FROM {relation})"""
    for rule, relation, value_expr, is_valid in (
        (
            "shipping_cost",
            "shipping",
            "shipping_cost",
            "v BETWEEN 15000 AND 100000 AND v % 1000 = 0",
        ),
        ("quantity", "order_items", "quantity", "v IN (1, 2)"),
        ("lines_per_order", _LINE_COUNTS, "coalesce(lines, 0)", "v IN (1, 2, 3)"),
        (
            "order_status",
            "shop_orders",
            sql.folded("order_status"),
            "v IN ('completed', 'pending', 'cancelled')",
        ),
        (
            "shipping_status",
            "shipping",
            sql.folded("shipping_status"),
            "v IN ('delivered', 'packed')",
        ),
        ("payment_status", "payments", sql.folded("payment_status"), "v = 'success'"),
    )
)


def address_owner_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose delivery address is missing, unknown or not owned by the ordering user."""
    return rules.find_address_violations(Export(spark, data_dir))


ADDRESS_OWNER_CHECK_SQL = """
    SELECT order_id,
        CASE WHEN o.address_id IS NULL THEN 'no_address' WHEN a.address_id IS NULL THEN 'unknown_address'
            WHEN o.user_id IS NULL OR a.user_id IS NULL THEN 'unknown_owner'
            WHEN o.user_id != a.user_id THEN 'foreign_address' END AS problem,
        o.user_id, o.address_id, a.user_id AS owner_id,
        (SELECT count(*) FROM user_addresses AS own WHERE own.user_id = o.user_id) AS own_addresses
    FROM shop_orders AS o LEFT JOIN user_addresses AS a ON a.address_id = o.address_id WHERE problem IS NOT NULL"""
