"""Queries for analytics marts and model predictions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from strata.lake.layout import Lake
from strata.plans import marts, models
from strata.queries import sql
from strata.queries.week import MIDWEEK
from strata.sources.export import Export
from strata.sources.shop import ORDERS, SHIPPING, USERS

# Train/test cutoff: the models are trained on orders before this timestamp and tested on the rest.
TEST_FROM = datetime(2026, 1, 1)

_LINE_AMOUNT = f"quantity * {sql.cast_money('unit_price_at_purchase')}"
_CATALOGUE_JOINS = """LEFT JOIN products USING (product_id) LEFT JOIN brands USING (brand_id)
    LEFT JOIN categories USING (category_id)"""


def order_lines_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a denormalised table of order lines with their current order, product, brand, category and province."""
    table = Lake.temporary(spark).mart("order_lines")
    table.replace(marts.denormalise_order_lines(Export(spark, data_dir).replayed()))
    return table.read()


ORDER_LINES_WIDE_SQL = f"""
    SELECT item_id, order_id, o.user_id, order_date, {sql.clean_text("order_status")} AS order_status,
        {sql.clean_text("province")} AS province, product_name, brand_name, {sql.clean_text("category_name")} AS category_name,
        quantity, {_LINE_AMOUNT} AS line_amount
    FROM order_items LEFT JOIN {sql.latest_state(ORDERS)} AS o USING (order_id) LEFT JOIN user_addresses USING (address_id)
    {_CATALOGUE_JOINS}"""


def monthly_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate completed sales by month, category and brand, with subtotals."""
    return marts.aggregate_monthly_sales(Export(spark, data_dir))


MONTHLY_SALES_ROLLUP_SQL = f"""
    WITH sold AS (
        SELECT date_trunc('month', order_date)::DATE AS order_month, {sql.clean_text("category_name")} AS category_name,
            {sql.clean_text("brand_name")} AS brand_name, order_id, quantity, {_LINE_AMOUNT} AS amount
        FROM order_items JOIN shop_orders USING (order_id) {_CATALOGUE_JOINS}
        WHERE order_date IS NOT NULL AND {sql.clean_text("order_status")} = 'Completed')
    SELECT CASE WHEN category_name IS NULL THEN 'month' WHEN brand_name IS NULL THEN 'category'
            ELSE 'brand' END AS detail,
        order_month, category_name, brand_name, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
        coalesce(sum(quantity), 0)::BIGINT AS units, {sql.cast_money("coalesce(sum(amount), 0)")} AS revenue
    FROM sold GROUP BY order_month, ROLLUP (category_name, brand_name)"""


def daily_revenue_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order summary by day and status from the export, then refresh it twice from the change log."""
    export = Export(spark, data_dir)
    revenue = marts.DailyRevenue(Lake.temporary(spark))
    revenue.build(export[ORDERS])
    revenue.refresh(export.log(ORDERS, before=MIDWEEK))
    revenue.refresh(export.log(ORDERS, since=MIDWEEK))
    return revenue.summary.read()


DAILY_REVENUE_REFRESH_SQL = f"""
    SELECT order_date::DATE AS order_day, {sql.clean_text("order_status")} AS order_status, count(*) AS order_count,
        {sql.cast_money("coalesce(sum(total_amount), 0)")} AS revenue
    FROM {sql.latest_state(ORDERS)} GROUP BY ALL"""


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each exported account's orders using their latest state."""
    export = Export(spark, data_dir)
    return marts.build_customer_summary(export[USERS], export.replayed()[ORDERS])


CUSTOMER_ORDER_SUMMARY_SQL = f"""
    SELECT user_id, count(order_id) AS order_count, count(*) FILTER (completed) AS completed_count,
        {sql.cast_money("coalesce(sum(total_amount) FILTER (completed), 0)")} AS completed_amount,
        min(order_date) AS first_order_date, max(order_date) AS last_order_date,
        last(order_id ORDER BY order_date, order_id) FILTER (order_date IS NOT NULL) AS last_order_id
    FROM users LEFT JOIN (
        SELECT *, {sql.folded("order_status")} = 'completed' AS completed FROM {sql.latest_state(ORDERS)}) USING (user_id)
    GROUP BY user_id"""


def shipping_cost_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each shipment's cost, for imputing missing costs and detecting outliers."""
    table = Lake.temporary(spark).mart("shipping_cost_estimates")
    models.estimate_shipping_costs(Export(spark, data_dir), table, TEST_FROM)
    return table.read().select(SHIPPING.key, "data_role", "estimated_cost")


def order_cancel_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each order's cancellation probability."""
    table = Lake.temporary(spark).mart("cancel_risks")
    models.score_cancel_risk(Export(spark, data_dir), table, TEST_FROM)
    return table.read().select(ORDERS.key, "data_role", "cancel_risk")
