"""Queries that build history tables from the change logs and analyse them."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.times import timestamp_ntz_literal
from strata.lake.histories import fold_in
from strata.lake.layout import Lake
from strata.lake.table import Table
from strata.operators.frames import with_label_columns
from strata.operators.history import build_history_by_time, snapshots_as_of
from strata.plans import monitoring, timelines
from strata.plans.erasure import erase_accounts
from strata.queries import sql
from strata.queries.week import EXPORTED_AT, MIDWEEK, SHOP_OPENED, WEEK_END
from strata.runtime.scratch import StagingArea
from strata.runtime.session import run_concurrently
from strata.sources.export import Export
from strata.sources.shop import (
    ADDRESSES,
    CHANGE_ID,
    ORDERS,
    SHIPPING,
    UPDATED_AT,
    USERS,
)


def order_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the cleaned order history from the export and the full change log."""
    lake = Lake.temporary(spark)
    history = lake.silver("order_history")
    timelines.backfill_order_history(
        Export(spark, data_dir), history, lake.set_aside("order_history")
    )
    return history.read()


ORDER_HISTORY_BACKFILL_SQL = f"""
    SELECT order_id, (row_number() OVER (PARTITION BY order_id ORDER BY valid_from))::INTEGER AS version_no,
        user_id, address_id, order_date, coalesce(total_amount, 0)::DOUBLE AS total_amount,
        {sql.clean_text("order_status")} AS order_status, valid_from, valid_to, valid_to IS NULL AS is_current
    FROM {sql.versions(ORDERS)}"""


def orders_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read order snapshots from the history table as of the export, midweek and the present."""
    history = Lake.temporary(spark).silver("order_history")
    history.replace(
        timelines.build_order_versions(
            Export(spark, data_dir), "order_status", "total_amount"
        )
    )
    snapshot_times = {f"{as_of:%Y-%m-%d}": as_of for as_of in (EXPORTED_AT, MIDWEEK)}
    return snapshots_as_of(
        history.read().drop("version_no"), {**snapshot_times, "current": None}
    )


ORDERS_AS_OF_SQL = sql.union(
    f"""SELECT '{name}' AS view_name, order_id, order_status, total_amount, valid_from, valid_to
    FROM {sql.versions(ORDERS)} WHERE valid_from <= '{as_of}' AND (valid_to IS NULL OR valid_to > '{as_of}')"""
    for name, as_of in (
        (EXPORTED_AT.date(), EXPORTED_AT),
        (MIDWEEK.date(), MIDWEEK),
        ("current", "infinity"),
    )
)


def shipping_history_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the shipment history with one version per content change, ignoring no-op updates."""
    history = Lake.temporary(spark).silver("shipping_history")
    history.replace(
        timelines.build_shipment_versions_by_content(
            Export(spark, data_dir), EXPORTED_AT
        )
    )
    return history.read()


SHIPPING_HISTORY_BY_CONTENT_SQL = f"""
    WITH cleaned AS (
        SELECT * REPLACE (
            {sql.clean_text("courier_name")} AS courier_name, {sql.clean_text("shipping_status")} AS shipping_status,
            coalesce(committed_at, '{EXPORTED_AT}') AS committed_at)
        FROM {sql.states(SHIPPING)}),
    starts AS (
        SELECT *, (order_id, courier_name, tracking_number, shipping_cost, shipping_status) AS content FROM cleaned
        QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY shipping_id ORDER BY change_id NULLS FIRST))
    SELECT shipping_id, (row_number() OVER shipment)::INTEGER AS version_no,
        order_id, courier_name, tracking_number, shipping_cost, shipping_status,
        committed_at AS valid_from, lead(committed_at) OVER shipment AS valid_to
    FROM starts WINDOW shipment AS (PARTITION BY shipping_id ORDER BY change_id NULLS FIRST)"""


def snapshot_ignored_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find writes to users that a timestamp-based snapshot would miss, flagging those that changed the content."""
    return monitoring.find_writes_missed_by_snapshots(Export(spark, data_dir), USERS)


SNAPSHOT_IGNORED_CHANGES_SQL = f"""
    WITH compared AS (
        SELECT *, max(updated_at) OVER (account ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before,
            content IS DISTINCT FROM lag(content) OVER account AS content_changed
        FROM (SELECT *, (email, password_hash, phone_number, created_at) AS content FROM {sql.states(USERS)})
        WINDOW account AS (PARTITION BY user_id ORDER BY change_id NULLS FIRST))
    SELECT change_id, user_id, updated_at, newest_before,
        CASE WHEN updated_at IS NULL THEN 'null_time'
            WHEN updated_at = newest_before THEN 'same_time'
            WHEN updated_at < newest_before THEN 'older_time' END AS reason,
        content_changed
    FROM compared WHERE change_id IS NOT NULL AND reason IS NOT NULL"""


def history_late_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order history as known at midweek, merge the remaining changes, and return the affected versions."""
    export = Export(spark, data_dir)
    history = Lake.temporary(spark).silver("order_history")
    columns = (ORDERS.key, "order_status", UPDATED_AT, CHANGE_ID)
    initial_states = export.states(ORDERS, before=MIDWEEK)
    late_changes = export.log(ORDERS, since=MIDWEEK)
    initial_version = fold_in(
        history, initial_states.select(*columns), ORDERS.key, UPDATED_AT, CHANGE_ID
    )
    fold_in(history, late_changes.select(*columns), ORDERS.key, UPDATED_AT, CHANGE_ID)
    repaired = history.written_since(initial_version.number)
    return repaired.select(
        ORDERS.key, "valid_from", "valid_to", CHANGE_ID, "order_status", "effect"
    )


HISTORY_LATE_REPAIR_SQL = f"""
    SELECT r.order_id, r.valid_from, r.valid_to, r.change_id, r.order_status,
        CASE WHEN s.order_id IS NULL THEN 'insert'
            WHEN s.change_id IS DISTINCT FROM r.change_id THEN 'replace'
            WHEN s.valid_to IS DISTINCT FROM r.valid_to THEN 'reclose' END AS effect
    FROM {sql.versions(ORDERS)} AS r LEFT JOIN {sql.versions(ORDERS, MIDWEEK)} AS s
        ON s.order_id = r.order_id AND s.valid_from = r.valid_from
    WHERE effect IS NOT NULL"""


JOURNAL_RUNS = [WEEK_END + timedelta(days=days) for days in range(5)]


def history_key_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order history after five nightly runs over a journal containing deletes and reinserts."""
    export = Export(spark, data_dir)
    history = Lake.temporary(spark).silver("order_history")
    for since, now in pairwise([None, *JOURNAL_RUNS]):
        timelines.apply_order_journal(export, history, since, now)
    validity_columns = ("valid_from", "valid_to", "start_reason", "end_reason")
    return history.read().select(
        ORDERS.key,
        "version_no",
        "order_status",
        "total_amount",
        UPDATED_AT,
        *validity_columns,
    )


def _journal_run_sql(n: int, now: datetime) -> str:
    """Build the CTEs that derive ``versions<n + 1>`` from ``versions<n>`` with a full scan of the orders."""
    states = f"""(
        SELECT *, 1 AS stage FROM order_journal WHERE committed_at < '{now}'
        UNION ALL BY NAME SELECT *, 0 AS stage, 'insert' AS operation FROM logged)"""
    return f"""
        judged{n} AS MATERIALIZED (
            SELECT s.*, coalesce(v.version_no, 0) + 1 AS version_no,
                CASE WHEN operation = 'delete' OR s.updated_at IS NULL THEN NULL WHEN v.order_id IS NULL THEN 'first'
                    WHEN valid_to IS NOT NULL THEN 'returned' WHEN s.updated_at > v.updated_at THEN 'changed'
                    END AS why,
                CASE why WHEN 'first' THEN s.updated_at WHEN 'changed' THEN greatest(s.updated_at, valid_from)
                    WHEN 'returned' THEN if(s.updated_at > valid_to, s.updated_at, greatest(valid_to, '{now}'))
                    END AS starts
            FROM {sql.first_row_per_key(states, "order_id", "stage DESC, change_id DESC")} AS s
            LEFT JOIN {sql.first_row_per_key(f"versions{n}", "order_id", "version_no DESC")} AS v ON v.order_id = s.order_id),
        versions{n + 1} AS MATERIALIZED (
            SELECT v.* REPLACE (
                coalesce(valid_to, if(operation = 'delete', greatest(valid_from, '{now}'), starts)) AS valid_to,
                coalesce(end_reason, if(operation = 'delete', 'deleted', if(why = 'changed', 'replaced', NULL)))
                    AS end_reason)
            FROM versions{n} AS v JOIN judged{n} AS j ON j.order_id = v.order_id
            UNION ALL
            SELECT order_id, version_no, order_status, total_amount, updated_at, starts, NULL, why, NULL
            FROM judged{n} WHERE why IS NOT NULL)"""


HISTORY_KEY_RETURNS_SQL = f"""
    WITH logged AS {sql.latest_state(ORDERS)},
    versions0 AS (
        SELECT order_id, 0 AS version_no, order_status, total_amount, updated_at, updated_at AS valid_from,
            updated_at AS valid_to, '' AS start_reason, '' AS end_reason
        FROM shop_orders WHERE false),
    {",".join(_journal_run_sql(n, now) for n, now in enumerate(JOURNAL_RUNS))}
    SELECT * FROM versions{len(JOURNAL_RUNS)}"""


DORMANT_SINCE = datetime(2025, 4, 1)


def account_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase dormant accounts and return the ids remaining in users, addresses and order versions."""
    export = Export(spark, data_dir)
    lake = Lake.temporary(spark)
    users = lake.bronze(USERS.name)
    addresses = lake.bronze(ADDRESSES.name)
    fact_orders = lake.silver("fact_orders")
    with StagingArea() as staging:
        history = build_history_by_time(
            export.states(ORDERS), ORDERS.key, UPDATED_AT, CHANGE_ID, staging.stage
        )
        loads = {
            users: export[USERS],
            addresses: export[ADDRESSES],
            fact_orders: history,
        }
        run_concurrently(
            spark, (partial(table.replace, df) for table, df in loads.items())
        )
    erase_accounts(
        lake,
        export[USERS].where(F.col(UPDATED_AT) < timestamp_ntz_literal(DORMANT_SINCE)),
    )

    def read_ids(name: str, table: Table, key: str) -> DataFrame:
        df = with_label_columns(table.read(), table_name=name).withColumn(
            "row_key", F.col(key).cast("string")
        )
        output_columns = (
            "table_name",
            "row_key",
            "valid_from",
            USERS.key,
            ADDRESSES.key,
        )
        return df.select(
            *(
                column if column in df.columns else F.lit(None).alias(column)
                for column in output_columns
            )
        )

    bronze_ids = read_ids(USERS.name, users, USERS.key).union(
        read_ids(ADDRESSES.name, addresses, ADDRESSES.key)
    )
    return bronze_ids.union(read_ids("fact_orders", fact_orders, ORDERS.key))


ACCOUNT_ERASURE_SQL = f"""
    WITH erased AS (SELECT user_id FROM users WHERE updated_at < '{DORMANT_SINCE}'),
    removed AS (SELECT address_id FROM user_addresses SEMI JOIN erased USING (user_id))
    SELECT 'users' AS table_name, user_id::VARCHAR AS row_key, NULL::TIMESTAMP AS valid_from, user_id,
        NULL::BIGINT AS address_id
    FROM users ANTI JOIN erased USING (user_id)
    UNION ALL
    SELECT 'user_addresses', address_id::VARCHAR, NULL, user_id, address_id
    FROM user_addresses ANTI JOIN erased USING (user_id)
    UNION ALL
    SELECT 'fact_orders', order_id, valid_from, if(user_id IN (FROM erased), NULL, user_id),
        if(address_id IN (FROM removed), NULL, address_id)
    FROM {sql.versions(ORDERS)}"""


def shipment_change_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each shipment change to the order version valid at its commit time."""
    return timelines.get_order_state_at_shipment_changes(Export(spark, data_dir))


SHIPMENT_CHANGE_ORDER_STATE_SQL = f"""
    SELECT c.change_id, c.shipping_id, c.order_id, c.committed_at,
        v.valid_from AS order_valid_from, v.order_status, v.total_amount
    FROM (SELECT DISTINCT * FROM shipping_changes) AS c
    ASOF LEFT JOIN {sql.versions(ORDERS)} AS v ON v.order_id = c.order_id AND c.committed_at >= v.valid_from"""


def order_shipping_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a timeline per shipment with the shipment and order statuses for each validity interval."""
    return timelines.build_combined_timeline(Export(spark, data_dir), EXPORTED_AT)


ORDER_SHIPPING_TIMELINE_SQL = f"""
    WITH started AS (SELECT *, coalesce(committed_at, '{EXPORTED_AT}') AS starts FROM {sql.states(SHIPPING)}),
    shipments AS (
        SELECT *, lead(starts) OVER (PARTITION BY shipping_id ORDER BY starts) AS ends
        FROM {sql.first_row_per_key("started", "shipping_id, starts", "change_id DESC NULLS LAST")})
    SELECT shipping_id, greatest(starts, v.valid_from) AS valid_from, least(ends, v.valid_to) AS valid_to,
        v.order_id, order_status, shipping_status
    FROM shipments AS s JOIN {sql.versions(ORDERS)} AS v ON v.order_id = s.order_id
    WHERE starts < coalesce(v.valid_to, 'infinity') AND v.valid_from < coalesce(ends, 'infinity')"""


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise order status transitions and the time spent in the previous status."""
    return timelines.summarise_status_transitions(Export(spark, data_dir))


ORDER_STATUS_TRANSITIONS_SQL = f"""
    WITH spells AS (
        SELECT order_id, valid_from, {sql.clean_text("order_status")} AS status FROM {sql.versions(ORDERS)}
        QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY valid_from)),
    moves AS (
        SELECT order_id, status AS from_status, lead(status) OVER later AS to_status,
            {sql.seconds_between("valid_from", "lead(valid_from) OVER later")} / 3600 AS hours
        FROM spells WINDOW later AS (PARTITION BY order_id ORDER BY valid_from))
    SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS order_count,
        avg(hours) AS avg_hours, max(hours) AS max_hours
    FROM moves WHERE to_status IS NOT NULL GROUP BY ALL"""


def order_status_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by status at the end of each day since the shop opened."""
    return timelines.count_daily_statuses(
        Export(spark, data_dir), SHOP_OPENED, WEEK_END.date()
    )


ORDER_STATUS_DAILY_COUNTS_SQL = f"""
    WITH spans AS (
        SELECT valid_from::DATE AS first_day, coalesce(valid_to::DATE, 'infinity') AS end_day,
            {sql.clean_text("order_status")} AS status, count(*) AS orders, sum(total_amount) AS amount
        FROM {sql.versions(ORDERS)} GROUP BY ALL)
    SELECT day::DATE AS as_of_date, status AS order_status, sum(orders)::BIGINT AS order_count,
        {sql.cast_money("coalesce(sum(amount), 0)")} AS total_amount
    FROM generate_series(DATE '{SHOP_OPENED}', DATE '{WEEK_END.date()}', INTERVAL 1 DAY) AS calendar(day)
    JOIN spans ON first_day <= day::DATE AND day::DATE < end_day GROUP BY ALL"""
