"""The shop's business rules, as column conditions and as queries that return the violating rows.

Status comparisons ignore case and surrounding whitespace.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.logic import is_distinct_from, first_matching_label
from strata.functions.text import normalise_for_comparison, is_blank, matches_label
from strata.functions.times import seconds_between
from strata.lake.table import Table
from strata.operators.frames import with_label_columns, explode_by_label, union_all
from strata.operators.skew import lookup
from strata.plans.integrity import with_parent
from strata.plans.totals import get_orders_with_shipping, orders_with_sums
from strata.sources.base import Source
from strata.sources.shop import (
    ADDRESSES,
    CANCELLED,
    COMPLETED,
    DELIVERED,
    ORDER_ITEMS,
    ORDERS,
    PACKED,
    PAYMENTS,
    PENDING,
    SHIPPING,
    SUCCESS,
    UPDATED_AT,
    USERS,
    ForeignKey,
    SourceTable,
)

# Maximum time from order placement to an update, and to payment.
CHANGE_WINDOW = timedelta(hours=24)
PAYMENT_WINDOW = timedelta(minutes=60)

# Allowed shipping costs and order size limits.
MIN_SHIPPING_COST = 15_000
MAX_SHIPPING_COST = 100_000
SHIPPING_COST_STEP = 1000
MAX_QUANTITY = 2
MAX_LINES_PER_ORDER = 3

SHIPMENT_TO_ORDER = ForeignKey(SHIPPING, ORDERS)
PAYMENT_TO_ORDER = ForeignKey(PAYMENTS, ORDERS)
ORDER_TO_ADDRESS = ForeignKey(ORDERS, ADDRESSES)


def with_payment_count(orders_df: DataFrame, source: Source) -> DataFrame:
    counts_df = (
        source[PAYMENTS].groupBy(ORDERS.key).agg(F.count("*").alias("payment_count"))
    )
    return orders_df.join(counts_df, ORDERS.key, "left").fillna(0, "payment_count")


def fulfilment_rules() -> dict[str, Column]:
    """Return violation conditions: cancelled orders must have no payment or shipment, and others must have both."""
    is_cancelled = matches_label("order_status", CANCELLED)
    has_payment = F.col("payment_count") > 0
    has_shipment = F.col("shipment_count") > 0
    return {
        "cancelled_with_payment": is_cancelled & has_payment,
        "cancelled_with_shipment": is_cancelled & has_shipment,
        "missing_payment": ~is_cancelled & ~has_payment,
        "missing_shipment": ~is_cancelled & ~has_shipment,
    }


def find_fulfilment_violations(source: Source) -> DataFrame:
    """Return one row per order and violated rule."""
    orders_df = with_payment_count(get_orders_with_shipping(source), source)
    violations_df = explode_by_label(orders_df, "rule_name", fulfilment_rules())
    return violations_df.select(
        ORDERS.key, "rule_name", "payment_count", "shipment_count"
    )


def delivery_rules() -> dict[str, Column]:
    """Return violation conditions for shipments joined via ``with_parent``, skipping unknown or cancelled orders.

    A completed order must be delivered, with a courier and tracking number. Any other order must be packed,
    with no tracking number yet.
    """
    expected_status = _expected_status()
    is_tracking_blank = is_blank("tracking_number")
    return {
        "wrong_status": expected_status.isNotNull()
        & is_distinct_from(
            normalise_for_comparison("shipping_status"), F.lower(expected_status)
        ),
        "missing_tracking": (expected_status == DELIVERED) & is_tracking_blank,
        "missing_courier": (expected_status == DELIVERED) & is_blank("courier_name"),
        "early_tracking": (expected_status == PACKED) & ~is_tracking_blank,
    }


def find_shipping_violations(source: Source) -> DataFrame:
    """Return one row per shipment and violated rule."""
    violations_df = explode_by_label(
        with_parent(source, SHIPMENT_TO_ORDER), "rule_name", delivery_rules()
    )
    return violations_df.select(
        SHIPPING.key,
        "rule_name",
        ORDERS.key,
        _expected_status().alias("expected_status"),
    )


def _expected_status() -> Column:
    is_applicable = F.col("has_parent") & ~matches_label(
        "parent_order_status", CANCELLED
    )
    return F.when(
        is_applicable,
        F.when(matches_label("parent_order_status", COMPLETED), DELIVERED).otherwise(
            PACKED
        ),
    )


@dataclass(frozen=True)
class Deadline:
    """A rule that ``time`` must be later than the order timestamp ``placed``, by at most ``window``."""

    placed: str
    time: str
    window: timedelta

    @property
    def gap(self) -> Column:
        return seconds_between(self.placed, self.time)

    @property
    def problem(self) -> Column:
        gap_seconds = self.gap
        max_seconds = self.window.total_seconds()
        return first_matching_label(
            {
                "missing_time": gap_seconds.isNull(),
                "not_after": gap_seconds <= 0,
                "too_late": gap_seconds > max_seconds,
            }
        )


CHANGE_DEADLINE = Deadline("order_date", UPDATED_AT, CHANGE_WINDOW)
PAYMENT_DEADLINE = Deadline("parent_order_date", "payment_date", PAYMENT_WINDOW)


def find_deadline_violations(source: Source) -> DataFrame:
    """Return order updates, and payments for known orders, that fall outside their allowed time window."""

    def find_violations(
        deadline: Deadline, table: SourceTable, df: DataFrame
    ) -> DataFrame:
        checked_df = df.select(
            F.col(table.key).cast("string").alias("row_key"),
            ORDERS.key,
            deadline.problem.alias("problem"),
            deadline.gap.cast("double").alias("gap_seconds"),
        )
        return with_label_columns(
            checked_df.where("problem IS NOT NULL"), table_name=table.name
        )

    payments_df = with_parent(source, PAYMENT_TO_ORDER).where("has_parent")
    return find_violations(CHANGE_DEADLINE, ORDERS, source[ORDERS]).unionByName(
        find_violations(PAYMENT_DEADLINE, PAYMENTS, payments_df)
    )


def classify_address_violation() -> Column:
    """Return the address violation for an order joined via ``with_parent``, or null if the user owns the address."""
    violations = {
        "no_address": F.isnull(ADDRESSES.key),
        "unknown_address": F.isnull("has_parent"),
        "unknown_owner": F.isnull(USERS.key) | F.isnull("parent_user_id"),
        "foreign_address": F.col(USERS.key) != F.col("parent_user_id"),
    }
    return first_matching_label(violations)


def find_address_violations(source: Source) -> DataFrame:
    """Return orders whose address is missing, unknown or not owned by the user, with the user's address count."""
    violation = classify_address_violation().alias("problem")
    owner_id = F.col("parent_user_id").alias("owner_id")
    orders_df = with_parent(source, ORDER_TO_ADDRESS).select(
        ORDERS.key, violation, USERS.key, ADDRESSES.key, owner_id
    )
    counts_df = (
        source[ADDRESSES].groupBy(USERS.key).agg(F.count("*").alias("own_addresses"))
    )
    violations_df = lookup(
        orders_df.where("problem IS NOT NULL"),
        counts_df,
        USERS.key,
        ORDERS.key,
        keys_like=source[ORDERS],
    )
    return violations_df.fillna(0, "own_addresses")


@dataclass(frozen=True)
class ValueRule:
    """A constraint on a column's allowed values. Nulls are not violations and are counted separately.

    derive: computes the ``name`` column for a table that doesn't store it. The derived column is never null.
    """

    name: str
    table: SourceTable
    allows: Callable[[Column], Column]
    derive: Callable[[Source], DataFrame] | None = None

    def rows(self, source: Source) -> DataFrame:
        return self.derive(source) if self.derive else source[self.table]

    @property
    def is_broken(self) -> Column:
        return ~self.allows(F.col(self.name))


def _is_valid_shipping_cost(cost: Column) -> Column:
    return cost.between(MIN_SHIPPING_COST, MAX_SHIPPING_COST) & (
        cost % SHIPPING_COST_STEP == 0
    )


def _is_one_of(*labels: str) -> Callable[[Column], Column]:
    return lambda status: normalise_for_comparison(status).isin(*map(str.lower, labels))


VALUE_RULES = (
    ValueRule("shipping_cost", SHIPPING, _is_valid_shipping_cost),
    ValueRule(
        "quantity", ORDER_ITEMS, lambda quantity: quantity.between(1, MAX_QUANTITY)
    ),
    ValueRule(
        "lines_per_order",
        ORDERS,
        lambda line_count: line_count.between(1, MAX_LINES_PER_ORDER),
        orders_with_sums,
    ),
    ValueRule("order_status", ORDERS, _is_one_of(COMPLETED, PENDING, CANCELLED)),
    ValueRule("shipping_status", SHIPPING, _is_one_of(DELIVERED, PACKED)),
    ValueRule("payment_status", PAYMENTS, _is_one_of(SUCCESS)),
)


def check_values(source: Source, violations_table: Table) -> DataFrame:
    """Write the row key and rule name of each ``VALUE_RULES`` violation, and return counts per rule."""

    def find_violations(rule: ValueRule) -> DataFrame:
        keys_df = (
            rule.rows(source)
            .where(rule.is_broken)
            .select(F.col(rule.table.key).cast("string").alias("row_key"))
        )
        return with_label_columns(
            keys_df, rule_name=rule.name, table_name=rule.table.name
        )

    def count_rows_and_nulls(rule: ValueRule) -> DataFrame:
        is_null = "false" if rule.derive else f"{rule.name} IS NULL"
        counts_df = source[rule.table].selectExpr(
            "count(*) AS checked", f"count_if({is_null}) AS null_values"
        )
        return with_label_columns(counts_df, rule_name=rule.name)

    violations_df = violations_table.read(
        violations_table.replace(union_all(map(find_violations, VALUE_RULES)))
    )
    violation_counts_df = violations_df.groupBy("rule_name").agg(
        F.count("*").alias("violations")
    )
    return (
        union_all(map(count_rows_and_nulls, VALUE_RULES))
        .join(violation_counts_df, "rule_name", "left")
        .fillna(0, "violations")
    )
