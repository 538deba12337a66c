"""Compute order totals and reconcile them with the stored totals. All amounts are exact decimals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.logic import first_matching_label
from strata.functions.money import (
    TOTAL_TYPE,
    line_amount,
    zero_if_null,
    sum_propagating_nulls,
)
from strata.functions.text import clean_text, matches_label
from strata.operators.constraints import flag_duplicates
from strata.operators.skew import repartition_unless_skewed, lookup
from strata.sources.base import Source
from strata.sources.shop import (
    CANCELLED,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SHIPPING,
    SUCCESS,
)

# Lines of the same order that match on these columns are likely duplicate inserts.
LINE_DEDUP_COLUMNS = ("product_id", "quantity", "unit_price_at_purchase")


def get_priced_lines(source: Source) -> DataFrame:
    """Price each order line, falling back to the product's list price when the purchase price is null."""
    list_prices = source[PRODUCTS].select(
        PRODUCTS.key, F.col("base_price").alias("list_price")
    )
    purchase_price = F.col("unit_price_at_purchase")
    list_price = F.col("list_price")
    effective_price = F.coalesce(purchase_price, list_price)
    return lookup(
        source[ORDER_ITEMS], list_prices, PRODUCTS.key, ORDER_ITEMS.key
    ).select(
        ORDER_ITEMS.key,
        list_price,
        effective_price.alias("price_used"),
        first_matching_label(
            {"line": purchase_price.isNotNull(), "catalogue": list_price.isNotNull()},
            otherwise="none",
        ).alias("price_source"),
        line_amount(effective_price).alias("line_amount"),
        (purchase_price != list_price).alias("differs_from_list"),
    )


def flag_duplicate_lines(source: Source) -> DataFrame:
    """Flag duplicate order lines. None are dropped, since a genuine repeat purchase looks the same."""
    flagged = flag_duplicates(
        source[ORDER_ITEMS], ORDER_ITEMS.key, ORDERS.key, LINE_DEDUP_COLUMNS
    )
    return flagged.drop(*LINE_DEDUP_COLUMNS).withColumnRenamed(
        "first_key", "first_item_id"
    )


def find_double_charges(source: Source) -> DataFrame:
    """Return orders with multiple successful payments and the overcharge, assuming each payment was in full.

    Payments with the same method and time (``distinct_payments`` is 1) are more likely duplicate records.
    """
    successful_payments = (
        source[PAYMENTS]
        .where(matches_label("payment_status", SUCCESS))
        .dropna(subset=[ORDERS.key])
    )
    double_charges = (
        repartition_unless_skewed(successful_payments, ORDERS.key)
        .groupBy(ORDERS.key, clean_text("payment_method"), "payment_date")
        .count()
        .groupBy(ORDERS.key)
        .agg(F.sum("count").alias("payments"), F.count("*").alias("distinct_payments"))
        .where("payments > 1")
    )
    excess_amount = (
        ((F.col("payments") - 1) * F.col("total_amount"))
        .cast(TOTAL_TYPE)
        .alias("excess_amount")
    )
    return double_charges.join(source[ORDERS], ORDERS.key).select(
        *double_charges.columns, excess_amount
    )


def deduplicate_lines(source: Source) -> DataFrame:
    """Deduplicate lines within each order, recording the number of occurrences in ``copies``."""
    lines = repartition_unless_skewed(
        source[ORDER_ITEMS].dropna(subset=[ORDERS.key]), ORDERS.key
    )
    return lines.groupBy(ORDERS.key, *LINE_DEDUP_COLUMNS).agg(
        F.count("*").alias("copies")
    )


def compute_order_totals(source: Source) -> DataFrame:
    """Compute each order's goods, shipping and total amounts. An amount is null if any of its inputs is null."""
    goods_totals = (
        source[ORDER_ITEMS]
        .groupBy(ORDERS.key)
        .agg(
            F.count("*").alias("line_count"),
            sum_propagating_nulls(line_amount()).alias("goods_amount"),
        )
    )
    return (
        get_orders_with_shipping(source)
        .join(goods_totals, ORDERS.key, "left")
        .select(
            ORDERS.key,
            zero_if_null("line_count").alias("line_count"),
            "goods_amount",
            "shipping_amount",
            (F.col("goods_amount") + F.col("shipping_amount")).alias("computed_total"),
        )
    )


def orders_with_sums(source: Source) -> DataFrame:
    """Return each order with totals aggregated from its lines and shipments.

    ``lines_per_order`` and ``dedup_total`` use deduplicated lines; ``full_total`` includes duplicates.
    """
    goods_totals = (
        deduplicate_lines(source)
        .groupBy(ORDERS.key)
        .agg(
            F.count("*").alias("lines_per_order"),
            sum_propagating_nulls(line_amount() * F.col("copies")).alias("all_goods"),
            sum_propagating_nulls(line_amount()).alias("goods_once"),
        )
    )
    orders = (
        get_orders_with_shipping(source)
        .join(goods_totals, ORDERS.key, "left")
        .fillna(0, "lines_per_order")
    )
    return orders.withColumns(
        {
            "full_total": F.expr("all_goods + shipping_amount"),
            "dedup_total": F.expr("goods_once + shipping_amount"),
        }
    )


def reconciliation_outcome() -> Column:
    """Classify a row of :func:`orders_with_sums` by comparing its stored and computed totals.

    A cancelled order is charged for a shipment that is never recorded, so it is not classified as a mismatch.
    """
    stored_total = F.col("total_amount")
    outcomes = {
        "null_total": stored_total.isNull(),
        "incomplete": F.isnull("full_total"),
        "ok": stored_total == F.col("full_total"),
        "ok_after_dedup": stored_total == F.col("dedup_total"),
        "cancelled": (F.col("shipment_count") == 0)
        & matches_label("order_status", CANCELLED),
    }
    return first_matching_label(outcomes, otherwise="mismatch")


def reconcile_totals(source: Source) -> DataFrame:
    """Compare stored and computed totals, before and after line deduplication, and report the ``outcome``."""
    return orders_with_sums(source).select(
        ORDERS.key,
        "total_amount",
        "full_total",
        "dedup_total",
        F.expr("total_amount - full_total AS difference"),
        reconciliation_outcome().alias("outcome"),
    )


def get_orders_with_shipping(source: Source) -> DataFrame:
    """Return orders with their ``shipment_count`` and total shipping cost, which is 0 if there are no shipments."""
    shipping_totals = (
        source[SHIPPING]
        .groupBy(ORDERS.key)
        .agg(
            F.count("*").alias("shipment_count"),
            sum_propagating_nulls("shipping_cost").alias("shipping_amount"),
        )
    )
    orders = (
        source[ORDERS]
        .join(shipping_totals, ORDERS.key, "left")
        .fillna(0, "shipment_count")
    )
    amount = (
        F.when(F.col("shipment_count") == 0, 0)
        .otherwise(F.col("shipping_amount"))
        .cast(TOTAL_TYPE)
    )
    return orders.withColumn("shipping_amount", amount)
