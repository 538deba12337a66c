"""Data marts: denormalised order lines, monthly sales, daily revenue and customer summaries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.logic import is_distinct_from, first_matching_label
from strata.functions.money import sum_nulls_as_zero, line_amount, zero_if_null
from strata.functions.text import clean_text, matches_label
from strata.functions.times import truncate_to_day, truncate_to_month
from strata.lake.derived import refresh_aggregates
from strata.lake.layout import Lake
from strata.lake.statements import merge_latest
from strata.operators.history import valid_at
from strata.operators.skew import lookup
from strata.plans.silver import SHOP_FACTS
from strata.sources.base import Source
from strata.sources.shop import (
    ADDRESSES,
    BRANDS,
    CATEGORIES,
    CHANGE_ID,
    COMPLETED,
    DELIVERED,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    USERS,
)


def denormalise_order_lines(source: Source) -> DataFrame:
    """Join each order line to its order, delivery province, product, brand and category."""
    provinces = source[ADDRESSES].select(ADDRESSES.key, "province")
    orders = lookup(
        source[ORDERS],
        provinces,
        ADDRESSES.key,
        ORDERS.key,
        keys_like=source.keys_like(ORDERS),
    )
    return _with_catalogue(
        lookup(source[ORDER_ITEMS], orders, ORDERS.key, ORDER_ITEMS.key), source
    ).select(
        ORDER_ITEMS.key,
        ORDERS.key,
        USERS.key,
        "order_date",
        clean_text("order_status").alias("order_status"),
        clean_text("province").alias("province"),
        "product_name",
        "brand_name",
        clean_text("category_name").alias("category_name"),
        "quantity",
        line_amount().alias("line_amount"),
    )


def aggregate_monthly_sales(source: Source) -> DataFrame:
    """Roll up completed order lines by month, category and brand. ``detail`` gives the aggregation level."""
    is_eligible = (clean_text("order_status") == COMPLETED) & F.isnotnull("order_date")
    orders = (
        source[ORDERS]
        .where(is_eligible)
        .select(ORDERS.key, truncate_to_month("order_date").alias("order_month"))
    )
    lines = _with_catalogue(
        lookup(source[ORDER_ITEMS], orders, ORDERS.key, ORDER_ITEMS.key, "inner"),
        source,
    )

    month = "order_month"
    category = "category_name"
    brand = "brand_name"
    per_order = (
        lines.withColumns({category: clean_text(category), brand: clean_text(brand)})
        .groupBy(ORDERS.key, month, category, brand)
        .agg(
            F.count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum(line_amount()).alias("revenue"),
        )
    )
    # Flag each order's first row in every subtotal. The distinct order count then becomes a sum of flags,
    # which avoids a second shuffle of the order ids.
    previous_category = F.lag(category).over(
        Window.partitionBy(ORDERS.key).orderBy(category)
    )
    flagged = per_order.withColumns(
        {
            "first_of_order": previous_category.isNull(),
            "first_of_category": is_distinct_from(category, previous_category),
        }
    )
    is_month_total = F.grouping(category) == 1
    is_category_total = F.grouping(brand) == 1
    order_count = (
        F.when(is_month_total, F.count_if("first_of_order"))
        .when(is_category_total, F.count_if("first_of_category"))
        .otherwise(F.count("*"))
    )
    totals = flagged.groupingSets(
        [[month, category, brand], [month, category], [month]], month, category, brand
    ).agg(
        first_matching_label(
            {"month": is_month_total, "category": is_category_total}, otherwise="brand"
        ).alias("detail"),
        F.sum("lines").alias("line_count"),
        order_count.alias("order_count"),
        zero_if_null(F.sum("units")).alias("units"),
        sum_nulls_as_zero("revenue").alias("revenue"),
    )
    return totals.select(
        "detail",
        month,
        category,
        brand,
        "line_count",
        "order_count",
        "units",
        "revenue",
    )


def build_customer_summary(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each user's order counts, total amount of completed orders, first order date and latest order."""
    is_completed = matches_label("order_status", COMPLETED)
    per_user = orders.groupBy(USERS.key).agg(
        F.count("*").alias("order_count"),
        F.count_if(is_completed).alias("completed_count"),
        sum_nulls_as_zero(F.when(is_completed, F.col("total_amount"))).alias(
            "completed_amount"
        ),
        F.min("order_date").alias("first_order_date"),
        F.max(
            F.when(F.isnotnull("order_date"), F.struct("order_date", ORDERS.key))
        ).alias("last"),
    )
    return users.join(per_user, USERS.key, "left").select(
        USERS.key,
        *(
            zero_if_null(name).alias(name)
            for name in ("order_count", "completed_count", "completed_amount")
        ),
        "first_order_date",
        F.col("last.order_date").alias("last_order_date"),
        F.col("last.order_id").alias("last_order_id"),
    )


def build_order_book(lake: Lake, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of silver orders with their line and shipment totals at ``as_of``."""
    orders, lines, shipments = (
        lake.silver(fact.name).read().where(valid_at(as_of)) for fact in SHOP_FACTS
    )
    line_totals = lines.groupBy(ORDERS.key).agg(
        F.count("*").alias("line_count"), F.sum("quantity").alias("units")
    )
    shipment_counts = shipments.groupBy(ORDERS.key).agg(
        F.count("*").alias("shipments"),
        F.count_if(F.col("shipping_status") == DELIVERED).alias("delivered"),
    )
    order_states = orders.select(ORDERS.key, "order_status", "total_amount")
    return (
        order_states.join(line_totals, ORDERS.key, "left")
        .join(shipment_counts, ORDERS.key, "left")
        .fillna(0)
    )


class DailyRevenue:
    """A materialised aggregate of orders by day and cleaned status, refreshed incrementally from change batches.

    A narrow state table records each order's contribution, so that it can be subtracted from its
    previous group when the order changes.
    """

    def __init__(self, lake: Lake):
        self.summary = lake.mart("daily_revenue")
        self._counted = lake.mart("daily_revenue_orders")

    def build(self, orders: DataFrame) -> None:
        """Initialise the summary from a snapshot of orders taken before any logged change."""
        self._counted.replace(
            _get_revenue_contributions(
                orders.withColumn(CHANGE_ID, F.lit(None).cast("bigint"))
            ),
            keys=ORDERS.key,
        )
        self._update_summary()

    def refresh(self, changes: DataFrame) -> None:
        """Apply a batch from the order change log. Replayed and stale changes are ignored."""
        merge_latest(
            self._counted, _get_revenue_contributions(changes), ORDERS.key, CHANGE_ID
        )
        self._update_summary()

    def _update_summary(self) -> None:
        group_columns = ["order_day", "order_status"]
        refresh_aggregates(
            self.summary,
            self._counted,
            ORDERS.key,
            group_columns,
            "order_count",
            {"revenue": "total_amount"},
        )


def _get_revenue_contributions(orders: DataFrame) -> DataFrame:
    day = truncate_to_day("order_date").alias("order_day")
    status = clean_text("order_status").alias("order_status")
    return orders.select(ORDERS.key, CHANGE_ID, day, status, "total_amount")


def _with_catalogue(lines: DataFrame, source: Source) -> DataFrame:
    """Add the raw product, brand and category names to order lines. Names are null where the join has no match."""
    catalogue = source[PRODUCTS]
    for table, name_column in ((BRANDS, "brand_name"), (CATEGORIES, "category_name")):
        catalogue = lookup(
            catalogue,
            source[table].select(table.key, name_column),
            table.key,
            PRODUCTS.key,
        )
    catalogue_names = catalogue.select(
        PRODUCTS.key, "product_name", "brand_name", "category_name"
    )
    return lookup(
        lines,
        catalogue_names,
        PRODUCTS.key,
        ORDER_ITEMS.key,
        keys_like=source[ORDER_ITEMS],
    )
