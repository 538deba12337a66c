"""Queries for order line prices and order totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans import totals
from strata.queries import sql
from strata.sources.export import Export


def line_price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each order line's list price, using it as a fallback when the purchase price is null."""
    return totals.get_priced_lines(Export(spark, data_dir))


LINE_PRICE_LOOKUP_SQL = f"""
    SELECT item_id, base_price AS list_price, coalesce(unit_price_at_purchase, base_price) AS price_used,
        CASE WHEN unit_price_at_purchase IS NOT NULL THEN 'line' WHEN base_price IS NOT NULL THEN 'catalogue'
            ELSE 'none' END AS price_source,
        quantity * {sql.cast_money("price_used")} AS line_amount, unit_price_at_purchase != base_price AS differs_from_list
    FROM order_items LEFT JOIN products USING (product_id)"""


def duplicate_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order lines, flagging duplicates inserted under new ids."""
    return totals.flag_duplicate_lines(Export(spark, data_dir))


DUPLICATE_ORDER_LINES_SQL = """
    SELECT item_id, order_id, if(order_id IS NULL, 1, count(*) OVER alike) AS copies,
        if(order_id IS NULL, item_id, min(item_id) OVER alike) AS first_item_id, item_id != first_item_id AS is_repeat
    FROM order_items WINDOW alike AS (PARTITION BY order_id, product_id, quantity, unit_price_at_purchase)"""


def double_charged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with multiple successful payments and the amount overcharged."""
    return totals.find_double_charges(Export(spark, data_dir))


DOUBLE_CHARGED_ORDERS_SQL = f"""
    SELECT order_id, count(*) AS payments,
        count(DISTINCT ({sql.clean_text("payment_method")}, payment_date)) AS distinct_payments,
        {sql.cast_money("sum(total_amount) - max(total_amount)")} AS excess_amount
    FROM payments JOIN shop_orders USING (order_id) WHERE {sql.folded("payment_status")} = 'success'
    GROUP BY order_id HAVING count(*) > 1"""


def _sums_sql(rows: str, amount: str) -> str:
    """Build a subquery for the row count and sum of ``amount`` per order. The sum is null if any input is null."""
    return f"""(
        SELECT order_id, count(*) AS parts, if(bool_and(part IS NOT NULL), sum(part), NULL) AS amount
        FROM (SELECT order_id, {amount} AS part FROM {rows}) GROUP BY order_id)"""


_LINE_AMOUNT = f"quantity * {sql.cast_money('unit_price_at_purchase')}"
_ORDERS_WITH_SUMS = f"""shop_orders
    LEFT JOIN {_sums_sql("order_items", _LINE_AMOUNT)} AS goods USING (order_id)
    LEFT JOIN {_sums_sql("(SELECT DISTINCT * EXCLUDE (item_id) FROM order_items)", _LINE_AMOUNT)} AS goods_once
        USING (order_id)
    LEFT JOIN {_sums_sql("shipping", "shipping_cost")} AS shipped USING (order_id)"""
_SHIPPING_AMOUNT = sql.cast_money("if(shipped.parts IS NULL, 0, shipped.amount)")


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's total from its lines and shipping costs."""
    return totals.compute_order_totals(Export(spark, data_dir))


ORDER_TOTALS_SQL = f"""
    SELECT order_id, coalesce(goods.parts, 0) AS line_count, goods.amount AS goods_amount,
        {_SHIPPING_AMOUNT} AS shipping_amount, goods_amount + shipping_amount AS computed_total
    FROM {_ORDERS_WITH_SUMS}"""


def reconcile_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored and computed totals, distinguishing duplicate inserts from real mismatches."""
    return totals.reconcile_totals(Export(spark, data_dir))


RECONCILE_ORDER_TOTALS_SQL = f"""
    SELECT order_id, total_amount, goods.amount + {_SHIPPING_AMOUNT} AS full_total,
        goods_once.amount + {_SHIPPING_AMOUNT} AS dedup_total, total_amount - full_total AS difference,
        CASE WHEN total_amount IS NULL THEN 'null_total'
            WHEN full_total IS NULL THEN 'incomplete'
            WHEN total_amount = full_total THEN 'ok'
            WHEN total_amount = dedup_total THEN 'ok_after_dedup'
            WHEN shipped.parts IS NULL AND {sql.folded("order_status")} = 'cancelled' THEN 'cancelled'
            ELSE 'mismatch' END AS outcome
    FROM {_ORDERS_WITH_SUMS}"""
