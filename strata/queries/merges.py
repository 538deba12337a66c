"""Queries that update, append to and merge into stored tables."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.errors import DuplicateKeyError
from strata.functions.times import to_utc_timestamp_ntz, timestamp_ntz_literal
from strata.lake.layout import Lake
from strata.lake.statements import merge_into
from strata.lake.table import Table
from strata.operators.constraints import flag_known_keys
from strata.operators.frames import with_label_columns, union_all
from strata.operators.latest import latest_per_key
from strata.operators.merge import find_key_conflicts
from strata.operators.skew import repartition_unless_skewed
from strata.plans import bronze, entries, monitoring, orders
from strata.plans.extract import INGESTED_AT
from strata.plans.silver import clean_orders
from strata.queries import sql
from strata.queries.week import EXPORTED_AT, MIDWEEK, WEEK_END
from strata.sources.export import Export
from strata.sources.shop import (
    CHANGE_ID,
    COMMITTED_AT,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    SHIPPING,
    UPDATED_AT,
    USERS,
    SourceTable,
)

COMPLETION_TIME = datetime(2026, 3, 28, 12)
REPAIR_TIME = WEEK_END + timedelta(days=1)
LOOKBACK = bronze.Lookback(timedelta(hours=72))

_EXACT_ORDERS = replace(entries.ORDERS, money_as_double=False)

_UNKNOWN_USER = """user_id IS NOT NULL
    AND user_id NOT IN (SELECT user_id FROM users UNION SELECT user_id FROM user_changes)"""
_UNKNOWN_ADDRESS = "address_id IS NOT NULL AND address_id NOT IN (SELECT address_id FROM user_addresses)"


def complete_pending_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete the first 100 pending orders and return all orders, flagging updated rows with ``was_updated``."""
    table = Lake.temporary(spark).table("shop", ORDERS.name)
    initial_version = table.replace(Export(spark, data_dir)[ORDERS], keys=ORDERS.key)
    orders.complete_pending(table, COMPLETION_TIME)
    updated_keys = table.written_since(initial_version.number).select(ORDERS.key)
    return flag_known_keys(
        table.read(), ORDERS.key, updated_keys, ORDERS.key, "was_updated"
    )


COMPLETE_PENDING_ORDERS_SQL = f"""
    WITH chosen AS (
        SELECT order_id FROM shop_orders WHERE translate(order_status, 'PENDIG', 'pendig') LIKE '%pending%'
        ORDER BY order_id LIMIT 100)
    SELECT * REPLACE (
        if(was_updated, 'Completed', order_status) AS order_status,
        if(was_updated, TIMESTAMP '{COMPLETION_TIME}', updated_at) AS updated_at)
    FROM (SELECT *, order_id IN (FROM chosen) AS was_updated FROM shop_orders)"""


def append_orders_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each order's first change log record if it is valid, and report the outcome or rejection reason."""
    export = Export(spark, data_dir)
    lake = Lake.temporary(spark)
    table = lake.table("shop", ORDERS.name)
    table.create(ORDERS.schema)
    table.append(export[ORDERS])
    batch = export.first_changes(ORDERS)
    quarantine = lake.set_aside(ORDERS.name)
    orders.append_valid_orders(
        table, quarantine, batch, export.replayed(), batch_id=ORDERS.log
    )
    reasons = quarantine.read().select(ORDERS.key, "outcome")
    outcomes = (
        batch.select(ORDERS.key, CHANGE_ID)
        .join(reasons, ORDERS.key, "left")
        .fillna("appended", "outcome")
    )
    return flag_known_keys(
        outcomes, ORDERS.key, table.read().select(ORDERS.key), ORDERS.key, "in_target"
    )


APPEND_ORDERS_CHECKED_SQL = f"""
    SELECT *, outcome IN ('duplicate_key', 'appended') AS in_target FROM (
        SELECT order_id, change_id,
            CASE WHEN order_id IN (SELECT order_id FROM shop_orders) THEN 'duplicate_key'
                WHEN length(order_id) > 50 OR length(order_status) > 50 THEN 'too_long'
                WHEN {_UNKNOWN_USER} THEN 'unknown_user'
                WHEN {_UNKNOWN_ADDRESS} THEN 'unknown_address'
                ELSE 'appended' END AS outcome
        FROM {sql.first_row_per_key("order_changes", "order_id", "change_id")})"""


def assign_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential surrogate keys from 1 to the exported orders, then to new orders in the change log."""
    export = Export(spark, data_dir)
    table = Lake.temporary(spark).silver("order_keys")
    orders.assign_surrogate_keys(table, export[ORDERS], batch_no=1)
    orders.assign_surrogate_keys(table, export.first_changes(ORDERS), batch_no=2)
    return table.read().select(ORDERS.key, "order_key", "batch_no")


ASSIGN_ORDER_KEYS_SQL = f"""
    SELECT order_id, row_number() OVER (ORDER BY batch_no, order_date NULLS LAST, order_id) AS order_key, batch_no
    FROM (
        SELECT order_id, order_date, 1 AS batch_no FROM shop_orders
        UNION ALL
        SELECT order_id, order_date, 2 FROM {sql.first_row_per_key("order_changes", "order_id", "change_id")}
        ANTI JOIN shop_orders USING (order_id))"""


def latest_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each order by ``updated_at``, with the number of candidate records."""
    states = repartition_unless_skewed(
        Export(spark, data_dir).states(ORDERS).drop(COMMITTED_AT), ORDERS.key
    ).distinct()
    return latest_per_key(
        states, ORDERS.key, [UPDATED_AT, CHANGE_ID], candidates=F.count("*")
    )


LATEST_ORDER_ROWS_SQL = f"""
    SELECT * EXCLUDE (committed_at), count(*) OVER (PARTITION BY order_id) AS candidates FROM {sql.states(ORDERS)}
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, change_id DESC NULLS LAST) = 1"""


def merge_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that merging each change log would insert, modify, rewrite unchanged or leave untouched."""
    return monitoring.preview_log_merges(Export(spark, data_dir))


def _merge_counts_sql(table: SourceTable) -> str:
    is_identical = " AND ".join(
        f"t.{column} IS NOT DISTINCT FROM b.{column}" for column in table.columns
    )
    return f"""
        SELECT '{table.name}' AS table_name,
            count(*) FILTER (t.{table.key} IS NULL) AS inserted,
            count(*) FILTER (t.{table.key} = b.{table.key} AND NOT ({is_identical})) AS changed,
            count(*) FILTER ({is_identical}) AS identical,
            count(*) FILTER (b.{table.key} IS NULL) AS untouched
        FROM {table.name} AS t FULL JOIN {sql.first_row_per_key(table.log, table.key, "change_id DESC")} AS b
            ON t.{table.key} = b.{table.key}"""


MERGE_CHANGE_COUNTS_SQL = sql.union(map(_merge_counts_sql, (USERS, ORDERS, SHIPPING)))


def merge_listed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze shipments after a merge that writes only the source table's own columns."""
    export = Export(spark, data_dir)
    table = Lake.temporary(spark).bronze(SHIPPING.name)
    bronze.rebuild_table(export, table, entries.SHIPPING, EXPORTED_AT)
    bronze.merge_source_columns(
        export.replayed(), table, entries.SHIPPING, EXPORTED_AT, WEEK_END
    )
    return table.read()


MERGE_LISTED_COLUMNS_SQL = f"""
    WITH stored AS {sql.seen(SHIPPING, EXPORTED_AT, replay=False)},
    written AS (
        SELECT b.* EXCLUDE (updated_at, _ingested_at, _source_system), s.updated_at, s._ingested_at, s._source_system
        FROM {sql.seen(SHIPPING, WEEK_END)} AS b LEFT JOIN stored AS s ON s.shipping_id = b.shipping_id
        WHERE b.updated_at >= '{EXPORTED_AT}')
    SELECT * REPLACE (shipping_cost::DOUBLE AS shipping_cost) FROM {sql.upsert("stored", "written", "shipping_id")}"""


def merge_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to merge the order change log without deduplicating it, and return its duplicate merge keys."""
    export = Export(spark, data_dir)
    table = Lake.temporary(spark).table("shop", ORDERS.name)
    initial_version = table.replace(export[ORDERS])
    batch = export.log(ORDERS).where(
        F.col(UPDATED_AT) >= timestamp_ntz_literal(EXPORTED_AT)
    )
    try:
        merge_into(table, batch.select(*ORDERS.columns), ORDERS.key)
    except DuplicateKeyError as error:
        logging.getLogger(__name__).info("the merge was refused: %s", error)
    target = table.candidates(batch, ORDERS.key, initial_version)
    return find_key_conflicts(
        target, batch, ORDERS.key, distinct_changes=F.count_distinct(CHANGE_ID)
    )


MERGE_KEY_CONFLICTS_SQL = f"""
    SELECT order_id, count(*) AS batch_rows, count(DISTINCT change_id) AS distinct_changes,
        if(order_id IN (SELECT order_id FROM shop_orders), 'multi_match', 'double_insert') AS conflict
    FROM order_changes WHERE updated_at >= '{EXPORTED_AT}' GROUP BY order_id HAVING count(*) > 1"""


def merge_with_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze orders after two incremental loads, each with a 72-hour lookback from the high-water mark."""
    export = Export(spark, data_dir)
    table = Lake.temporary(spark).bronze(ORDERS.name)
    bronze.rebuild_table(export, table, _EXACT_ORDERS, EXPORTED_AT)
    bronze.merge_changes(
        export.replayed(before=MIDWEEK), table, _EXACT_ORDERS, LOOKBACK, MIDWEEK
    )
    bronze.merge_changes(export.replayed(), table, _EXACT_ORDERS, LOOKBACK, WEEK_END)
    return table.read().select(
        *ORDERS.columns, to_utc_timestamp_ntz(INGESTED_AT).alias("loaded_at")
    )


def _lookback_sql(
    target: str, last_load_time: datetime, rows: str, load_time: datetime
) -> str:
    lower_bound = f"(SELECT least(max(updated_at), TIMESTAMP '{last_load_time}') - INTERVAL 72 HOUR FROM {target})"
    batch = f"(SELECT *, TIMESTAMP '{load_time}' AS loaded_at FROM {rows} WHERE updated_at >= {lower_bound})"
    return sql.upsert(target, batch, "order_id")


MERGE_WITH_LOOKBACK_SQL = f"""
    WITH first AS (SELECT *, TIMESTAMP '{EXPORTED_AT}' AS loaded_at FROM shop_orders),
    second AS {_lookback_sql("first", EXPORTED_AT, sql.latest_state(ORDERS, MIDWEEK), MIDWEEK)}
    SELECT * FROM {_lookback_sql("second", MIDWEEK, sql.latest_state(ORDERS), WEEK_END)}"""


def consistent_cut_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows in a consistent snapshot of orders changed by midweek and their items, payments and shipments."""
    source = Export(spark, data_dir).replayed(before=MIDWEEK)
    children = [entries.ORDER_ITEMS, entries.PAYMENTS, entries.SHIPPING]
    extracts = bronze.extract_consistent_snapshot(
        source, Lake.temporary(spark), entries.ORDERS, children, EXPORTED_AT, MIDWEEK
    )

    def read_row_keys(name: str) -> DataFrame:
        row_key = F.col(source.tables[name].key).cast("string").alias("row_key")
        return with_label_columns(
            extracts[name].read().select(row_key, ORDERS.key, UPDATED_AT),
            table_name=name,
        )

    return union_all(map(read_row_keys, extracts))


CONSISTENT_CUT_EXTRACT_SQL = sql.union(
    f"""SELECT '{table.name}' AS table_name, r.{table.key}::VARCHAR AS row_key, o.order_id, o.updated_at
    FROM {sql.latest_state(table, MIDWEEK)} AS r JOIN {sql.latest_state(ORDERS, MIDWEEK)} AS o ON o.order_id = r.order_id
    WHERE o.updated_at >= '{EXPORTED_AT}' AND o.updated_at < '{MIDWEEK}'"""
    for table in (ORDERS, ORDER_ITEMS, PAYMENTS, SHIPPING)
)


def _orders_after_merge(export: Export) -> Table:
    table = Lake.temporary(export.spark).bronze(ORDERS.name)
    bronze.rebuild_table(export, table, _EXACT_ORDERS, EXPORTED_AT)
    bronze.merge_changes(export.replayed(), table, _EXACT_ORDERS, EXPORTED_AT, WEEK_END)
    return table


def bronze_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the week's changed orders into bronze, and return the orders missed by the ``updated_at`` filter."""
    export = Export(spark, data_dir)
    return monitoring.detect_bronze_drift(
        export.replayed(), _orders_after_merge(export), _EXACT_ORDERS
    )


_SOURCE_AND_BRONZE = f"""
    WITH source AS {sql.latest_state(ORDERS)}, changed AS (FROM source WHERE updated_at >= '{EXPORTED_AT}'),
    bronze AS {sql.upsert("shop_orders", "changed", "order_id")}"""
_DIFFERENCES = ", ".join(
    f"if(s.{name} IS DISTINCT FROM b.{name}, '{name}', NULL)"
    for name in sorted(ORDERS.columns)
)

BRONZE_DRIFT_AUDIT_SQL = f"""{_SOURCE_AND_BRONZE}
    SELECT s.order_id, if(b.order_id IS NULL, 'missing', 'stale') AS problem,
        [name FOR name IN [{_DIFFERENCES}] IF name IS NOT NULL AND b.order_id IS NOT NULL] AS differing_columns,
        if(s.updated_at IS NULL, 'null_time', 'late_time') AS cause, s.updated_at AS source_updated_at
    FROM source AS s LEFT JOIN bronze AS b ON b.order_id = s.order_id
    WHERE problem = 'missing' OR len(differing_columns) > 0"""


def bronze_checksum_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the week's changed orders into bronze, and reconcile it with the source using monthly checksums."""
    export = Export(spark, data_dir)
    return monitoring.compare_bronze_checksums(
        export.replayed(), _orders_after_merge(export), _EXACT_ORDERS
    )


BRONZE_CHECKSUM_AUDIT_SQL = f"""{_SOURCE_AND_BRONZE},
    sides AS (
        SELECT * EXCLUDE (side), count(*) FILTER (side = 1) AS in_source, count(*) FILTER (side = 2) AS in_bronze
        FROM (SELECT *, 1 AS side FROM source UNION ALL BY NAME SELECT *, 2 AS side FROM bronze) GROUP BY ALL)
    SELECT date_trunc('month', updated_at)::DATE AS change_month, sum(in_source)::BIGINT AS source_rows,
        sum(in_bronze)::BIGINT AS bronze_rows, bool_and(in_source = in_bronze) AS agrees
    FROM sides GROUP BY ALL"""


def bronze_drift_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze orders after the week's merge and a next-day repair of only the rows the merge missed."""
    export = Export(spark, data_dir)
    table = _orders_after_merge(export)
    bronze.repair_table(export.replayed(), table, _EXACT_ORDERS, REPAIR_TIME)
    return table.read().select(
        *ORDERS.columns, to_utc_timestamp_ntz(INGESTED_AT).alias("loaded_at")
    )


BRONZE_DRIFT_REPAIR_SQL = f"""{_SOURCE_AND_BRONZE}
    SELECT *, CASE WHEN updated_at >= '{EXPORTED_AT}' THEN TIMESTAMP '{WEEK_END}'
        WHEN order_id IN (SELECT order_id FROM (FROM source EXCEPT FROM bronze)) THEN TIMESTAMP '{REPAIR_TIME}'
        ELSE TIMESTAMP '{EXPORTED_AT}' END AS loaded_at
    FROM source"""


def validated_order_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the latest orders into valid and quarantine tables, and return all rows with any rejection reasons."""
    export = Export(spark, data_dir)
    lake = Lake.temporary(spark)
    valid_table = lake.silver("valid_orders")
    quarantine = lake.set_aside("valid_orders")
    orders.load_validated(export.replayed(), valid_table, quarantine)
    accepted, rejected = orders.read_validated(valid_table, quarantine)
    all_orders = accepted.withColumn(
        "reasons", F.array().cast("array<string>")
    ).unionByName(clean_orders(rejected))
    return all_orders.selectExpr(
        ORDERS.key,
        "size(reasons) = 0 AS accepted",
        "reasons",
        "order_status",
        "total_amount",
    )


VALIDATED_ORDER_LOAD_SQL = f"""
    WITH judged AS (
        SELECT *, [
            if(updated_at IS NULL, 'null_change_time', NULL),
            if(order_date IS NULL, 'null_order_date', NULL),
            if({_UNKNOWN_USER}, 'unknown_user', NULL),
            if({_UNKNOWN_ADDRESS}, 'unknown_address', NULL),
            if(trim(coalesce(order_status, ''), ' ') = '', 'missing_status', NULL)] AS found
        FROM {sql.latest_state(ORDERS)})
    SELECT order_id, list_count(found) = 0 AS accepted, [r FOR r IN found IF r IS NOT NULL] AS reasons,
        {sql.clean_text("order_status")} AS order_status, coalesce(total_amount, 0)::DOUBLE AS total_amount
    FROM judged"""
