"""Queries that load source tables into the bronze and silver layers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from strata.lake.layout import Lake
from strata.operators.frames import from_rows
from strata.plans import entries, marts, silver
from strata.plans.bronze import load_table
from strata.plans.daily import backfill_daily_loads, run_daily_load
from strata.plans.runs import reports_to_dataframe
from strata.plans.selections import materialise_query
from strata.queries import sql
from strata.queries.week import EXPORTED_AT, MIDWEEK, WEEK_END
from strata.sources import shop
from strata.sources.database import open_source
from strata.sources.export import Export


def daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on the export and again a week later, and return per-table load metrics."""
    export = Export(spark, data_dir)
    lake = Lake.temporary(spark)
    reports = {
        1: run_daily_load(export, lake, EXPORTED_AT, load_time=EXPORTED_AT),
        2: run_daily_load(export.replayed(), lake, EXPORTED_AT, load_time=WEEK_END),
    }
    return reports_to_dataframe(spark, "run_no int", reports).drop(
        "reason", "inserted", "updated", "deleted"
    )


def two_loads_sql(table: shop.SourceTable, initial_filter: str = "true") -> str:
    """Build CTEs for an optionally filtered initial load, followed by an incremental load of the week's changes."""
    initial_rows = f"(FROM {sql.seen(table, EXPORTED_AT, replay=False)} AS first WHERE {initial_filter})"
    return sql.load_ctes(
        table.key, initial_rows, [(sql.seen(table, WEEK_END), EXPORTED_AT)]
    )


def _daily_report_sql(table: shop.SourceTable) -> str:
    def report_row_sql(
        run_no: int, table_name: str, mode: str, batch: str, target: str
    ) -> str:
        return f"""SELECT {run_no} AS run_no, '{table_name}' AS table_name, {mode} AS load_mode,
            (SELECT count(*) FROM {batch}) AS rows_written, (SELECT count(*) FROM {target}) AS row_count"""

    if table in (shop.BRANDS, shop.CATEGORIES, shop.PRODUCTS):
        return sql.union(
            report_row_sql(run_no, table.name, "'rebuild'", table.name, table.name)
            for run_no in (1, 2)
        )
    selects = [
        report_row_sql(1, table.name, "'rebuild'", "batch1", "bronze1"),
        report_row_sql(
            2,
            table.name,
            "if(EXISTS (FROM bronze1), 'merge', 'rebuild')",
            "batch2",
            "bronze2",
        ),
    ]
    facts = {
        shop.ORDERS: "fact_orders",
        shop.ORDER_ITEMS: "fact_order_items",
        shop.SHIPPING: "fact_shipping",
    }
    if table in facts:
        selects += [
            report_row_sql(n, facts[table], "'snapshot'", f"opened{n}", f"versions{n}")
            for n in (1, 2)
        ]
    return f"{two_loads_sql(table)} {sql.union(selects)}"


DAILY_LOAD_SQL = sql.union(map(_daily_report_sql, shop.SHOP_TABLES))


def daily_orders_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the orders load and snapshot for each midnight of the week, and return daily metrics."""
    export = Export(spark, data_dir)
    lake = Lake.temporary(spark)
    reports = backfill_daily_loads(
        lambda load_time: (
            export if load_time == EXPORTED_AT else export.replayed(before=load_time)
        ),
        lake,
        EXPORTED_AT.date(),
        WEEK_END.date(),
        entries=[entries.ORDERS],
        facts=[silver.FACT_ORDERS],
    )
    daily_metrics = [
        (
            run_date,
            load.inserted,
            load.updated,
            load.row_count,
            snapshot.inserted,
            snapshot.updated,
        )
        for run_date, (load, snapshot) in reports.items()
    ]
    count_columns = (
        "inserted",
        "updated",
        "bronze_rows",
        "versions_opened",
        "versions_closed",
    )
    return from_rows(
        spark,
        daily_metrics,
        ", ".join(["run_date date", *(f"{name} bigint" for name in count_columns)]),
    )


def _replay_sql() -> str:
    days = [EXPORTED_AT + timedelta(days=n) for n in range(8)]
    incremental_loads = [
        (sql.seen(shop.ORDERS, day, before=day), prev_day)
        for prev_day, day in zip(days, days[1:])
    ]
    selects = (
        f"""SELECT DATE '{day.date()}' AS run_date,
            (SELECT count(*) FROM batch{n} ANTI JOIN bronze{n - 1} USING (order_id)) AS inserted,
            (SELECT count(*) FROM batch{n} SEMI JOIN bronze{n - 1} USING (order_id)) AS updated,
            (SELECT count(*) FROM bronze{n}) AS bronze_rows,
            (SELECT count(*) FROM opened{n}) AS versions_opened,
            (SELECT count(*) FROM opened{n} SEMI JOIN versions{n - 1} USING (order_id)) AS versions_closed"""
        for n, day in enumerate(days, start=1)
    )
    return f"""{sql.load_ctes("order_id", sql.seen(shop.ORDERS, EXPORTED_AT, replay=False), incremental_loads)},
        bronze0 AS (FROM bronze1 WHERE false), versions0 AS (FROM bronze0)
        {sql.union(selects)}"""


DAILY_ORDERS_REPLAY_SQL = _replay_sql()


def source_database_extract(
    spark: SparkSession, location: str, **connection: object
) -> DataFrame:
    """Extract users into bronze in parallel, from a JDBC URL with its connection settings or from an export."""
    lake = Lake.temporary(spark)
    load_table(
        open_source(spark, location, **connection),
        lake,
        entries.USERS,
        EXPORTED_AT,
        load_time=EXPORTED_AT,
    )
    return lake.bronze(entries.USERS.name).read()


SOURCE_DATABASE_EXTRACT_SQL = (
    f"SELECT * FROM {sql.seen(shop.USERS, EXPORTED_AT, replay=False)}"
)


PAYMENTS_WITH_ORDER_STATES = """
    SELECT p.payment_id, p.order_id, now.order_status AS source_status, loaded.order_status AS bronze_status,
        version.total_amount AS silver_amount, version.valid_from AS silver_valid_from
    FROM source_payments AS p
    LEFT JOIN source_shop_orders AS now ON now.order_id = p.order_id
    LEFT JOIN bronze_shop_orders AS loaded ON loaded.order_id = p.order_id
    LEFT JOIN silver_fact_orders AS version ON version.order_id = p.order_id AND version.valid_to IS NULL"""


def sql_statement_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise a query joining each payment to its order in the source, bronze and silver, and return the result."""
    export = Export(spark, data_dir)
    lake = Lake.temporary(spark)
    run_daily_load(
        export,
        lake,
        EXPORTED_AT,
        EXPORTED_AT,
        entries=[entries.ORDERS],
        facts=[silver.FACT_ORDERS],
    )
    return materialise_query(
        PAYMENTS_WITH_ORDER_STATES, export.replayed(), lake, "payment_order_states"
    ).read()


SQL_STATEMENT_TO_TABLE_SQL = f"""
    SELECT payment_id, p.order_id, s.order_status AS source_status, b.order_status AS bronze_status,
        if(b.updated_at IS NULL, NULL, coalesce(b.total_amount, 0)::DOUBLE) AS silver_amount,
        b.updated_at AS silver_valid_from
    FROM payments AS p LEFT JOIN {sql.latest_state(shop.ORDERS)} AS s ON s.order_id = p.order_id
    LEFT JOIN shop_orders AS b ON b.order_id = p.order_id"""


def _bronze_after_two_loads(
    spark: SparkSession, data_dir: str, entry: entries.TableConfig
) -> DataFrame:
    export = Export(spark, data_dir)
    lake = Lake.temporary(spark)
    load_table(export.at_start(), lake, entry, EXPORTED_AT, load_time=EXPORTED_AT)
    load_table(export.replayed(), lake, entry, EXPORTED_AT, load_time=WEEK_END)
    return lake.bronze(entry.name).read()


def _bronze_sql(
    table: shop.SourceTable, columns: str = "*", parent: shop.SourceTable | None = None
) -> str:
    """Build the bronze query. With ``parent``, the initial load skips rows whose parent is only in the change log."""
    initial_filter = "true"
    if parent:
        in_table, in_log = (
            f"EXISTS (FROM {name} AS p WHERE p.{parent.key} = first.{parent.key})"
            for name in (parent.name, parent.log)
        )
        initial_filter = f"{in_table} OR NOT {in_log}"
    return f"{two_loads_sql(table, initial_filter)} SELECT {columns} FROM bronze2"


def _cast_double_sql(column: str) -> str:
    return f"* REPLACE ({column}::DOUBLE AS {column})"


def bronze_users_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze users after a full load and an upsert of the rows changed during the following week."""
    return _bronze_after_two_loads(spark, data_dir, entries.USERS)


BRONZE_USERS_LOAD_SQL = _bronze_sql(shop.USERS)


def bronze_user_addresses_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze addresses after a full load and an upsert of those whose user changed the following week."""
    return _bronze_after_two_loads(spark, data_dir, entries.ADDRESSES)


BRONZE_USER_ADDRESSES_LOAD_SQL = _bronze_sql(shop.ADDRESSES, parent=shop.USERS)


def bronze_orders_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze orders after a full load and an upsert of the rows changed during the following week."""
    return _bronze_after_two_loads(spark, data_dir, entries.ORDERS)


BRONZE_ORDERS_LOAD_SQL = _bronze_sql(
    shop.ORDERS,
    """user_id, order_id, total_amount::DOUBLE AS total_amount, address_id, order_date, order_status, updated_at,
    _ingested_at, _source_system""",
)


def bronze_order_items_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze order items after a full load and an upsert of those whose order changed the following week."""
    return _bronze_after_two_loads(spark, data_dir, entries.ORDER_ITEMS)


BRONZE_ORDER_ITEMS_LOAD_SQL = _bronze_sql(
    shop.ORDER_ITEMS, _cast_double_sql("unit_price_at_purchase"), shop.ORDERS
)


def bronze_payments_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze payments after a full load and an upsert of those whose order changed the following week."""
    return _bronze_after_two_loads(spark, data_dir, entries.PAYMENTS)


BRONZE_PAYMENTS_LOAD_SQL = _bronze_sql(shop.PAYMENTS, parent=shop.ORDERS)


def bronze_shipping_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze shipments after a full load and an upsert of those whose order changed the following week."""
    return _bronze_after_two_loads(spark, data_dir, entries.SHIPPING)


BRONZE_SHIPPING_LOAD_SQL = _bronze_sql(shop.SHIPPING, _cast_double_sql("shipping_cost"))


def bronze_products_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze products after two full refreshes."""
    return _bronze_after_two_loads(spark, data_dir, entries.PRODUCTS)


BRONZE_PRODUCTS_REBUILD_SQL = (
    f"SELECT {_cast_double_sql('base_price')} FROM {sql.seen(shop.PRODUCTS, WEEK_END)}"
)


def bronze_brands_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze brands after two full refreshes."""
    return _bronze_after_two_loads(spark, data_dir, entries.BRANDS)


BRONZE_BRANDS_REBUILD_SQL = f"SELECT * FROM {sql.seen(shop.BRANDS, WEEK_END)}"


def bronze_categories_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze categories after two full refreshes."""
    return _bronze_after_two_loads(spark, data_dir, entries.CATEGORIES)


BRONZE_CATEGORIES_REBUILD_SQL = f"SELECT * FROM {sql.seen(shop.CATEGORIES, WEEK_END)}"


def _lake_after_three_loads(
    spark: SparkSession, data_dir: str, *facts: silver.Fact
) -> Lake:
    export = Export(spark, data_dir)
    lake = Lake.temporary(spark)
    for source, interval_start, load_time in (
        (export, EXPORTED_AT, EXPORTED_AT),
        (export.replayed(before=MIDWEEK), EXPORTED_AT, MIDWEEK),
        (export.replayed(), MIDWEEK, WEEK_END),
    ):
        run_daily_load(
            source,
            lake,
            interval_start,
            load_time,
            entries=[fact.bronze for fact in facts],
            facts=facts,
        )
    return lake


def _silver_after_three_loads(
    spark: SparkSession, data_dir: str, fact: silver.Fact
) -> DataFrame:
    history = _lake_after_three_loads(spark, data_dir, fact).silver(fact.name)
    return history.read().drop("version_no", "start_reason", "end_reason")


def _silver_sql(table: shop.SourceTable, columns: str) -> str:
    increments = [
        (sql.seen(table, MIDWEEK, before=MIDWEEK), EXPORTED_AT),
        (sql.seen(table, WEEK_END), MIDWEEK),
    ]
    return f"""{sql.load_ctes(table.key, sql.seen(table, EXPORTED_AT, replay=False), increments)}
        SELECT {columns}, updated_at, make_timestamp(epoch_us(_ingested_at)) AS _ingested_at, _source_system,
            md5(concat({table.key}, '|', updated_at)) AS scd_id, updated_at AS valid_from,
            lead(updated_at) OVER (PARTITION BY {table.key} ORDER BY updated_at) AS valid_to
        FROM versions3"""


def silver_orders_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned SCD2 history of orders after loads at the start, middle and end of the week."""
    return _silver_after_three_loads(spark, data_dir, silver.FACT_ORDERS)


SILVER_ORDERS_SNAPSHOT_SQL = _silver_sql(
    shop.ORDERS,
    f"""user_id::VARCHAR AS user_id, order_id, coalesce(total_amount, 0)::DOUBLE AS total_amount,
    address_id::VARCHAR AS address_id, order_date, {sql.clean_text("order_status")}[:15] AS order_status""",
)


def silver_order_items_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD2 history of order items, versioned by their order's ``updated_at``, after three loads."""
    return _silver_after_three_loads(spark, data_dir, silver.FACT_ORDER_ITEMS)


SILVER_ORDER_ITEMS_SNAPSHOT_SQL = _silver_sql(
    shop.ORDER_ITEMS,
    """item_id::VARCHAR AS item_id, order_id, product_id::VARCHAR AS product_id, quantity,
    unit_price_at_purchase::DOUBLE AS unit_price_at_purchase""",
)


def silver_shipping_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned SCD2 history of shipments, versioned by their order's ``updated_at``, after three loads."""
    return _silver_after_three_loads(spark, data_dir, silver.FACT_SHIPPING)


SILVER_SHIPPING_SNAPSHOT_SQL = _silver_sql(
    shop.SHIPPING,
    f"""shipping_id::VARCHAR AS shipping_id, order_id, {sql.clean_text("courier_name")}[:15] AS courier_name,
    tracking_number[:15] AS tracking_number, shipping_cost::DOUBLE AS shipping_cost,
    {sql.clean_text("shipping_status")}[:15] AS shipping_status""",
)


def silver_order_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its item and shipment totals as of midweek, joined from the three silver SCD2 tables."""
    return marts.build_order_book(
        _lake_after_three_loads(spark, data_dir, *silver.SHOP_FACTS), MIDWEEK
    )


_AT_MIDWEEK = (
    f"valid_from <= '{MIDWEEK}' AND (valid_to IS NULL OR valid_to > '{MIDWEEK}')"
)

SILVER_ORDER_BOOK_SQL = f"""
    WITH goods AS (
        SELECT order_id, count(*) AS n, sum(quantity) AS units
        FROM ({SILVER_ORDER_ITEMS_SNAPSHOT_SQL}) WHERE {_AT_MIDWEEK} GROUP BY ALL),
    parcels AS (
        SELECT order_id, count(*) AS n, count(*) FILTER (shipping_status = 'Delivered') AS delivered
        FROM ({SILVER_SHIPPING_SNAPSHOT_SQL}) WHERE {_AT_MIDWEEK} GROUP BY ALL)
    SELECT order_id, order_status, total_amount, coalesce(goods.n, 0) AS line_count,
        coalesce(units, 0)::BIGINT AS units, coalesce(parcels.n, 0) AS shipments, coalesce(delivered, 0) AS delivered
    FROM ({SILVER_ORDERS_SNAPSHOT_SQL}) LEFT JOIN goods USING (order_id) LEFT JOIN parcels USING (order_id)
    WHERE {_AT_MIDWEEK}"""
