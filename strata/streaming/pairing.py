"""Streaming jobs that join two feeds regardless of which side arrives first."""

from __future__ import annotations

from functools import partial
from operator import le

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.functions.money import zero_if_null
from strata.functions.text import matches_label
from strata.functions.times import follows_within
from strata.lake.layout import Lake
from strata.lake.statements import append_new, merge_unique
from strata.lake.table import Table
from strata.operators.constraints import flag_known_keys
from strata.operators.frames import with_label_columns, union_all
from strata.operators.latest import earliest_per_key
from strata.operators.merge import ACTION, DELETE, INSERT, UPDATE
from strata.operators.skew import lookup
from strata.plans.rules import PAYMENT_WINDOW
from strata.runtime.scratch import StagingArea
from strata.runtime.session import run_concurrently
from strata.sources.base import Source
from strata.sources.shop import (
    CHANGE_ID,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    SUCCESS,
    UPDATED_AT,
    USERS,
)
from strata.streaming.job import StreamJob


class PaymentMatch(StreamJob):
    """Maintains each order's successful payment count and earliest successful payment within the payment window.

    An order's match is recomputed whenever the order or one of its payments arrives.
    """

    name = "payment_match"
    feeds = {ORDERS.name: ORDERS.schema, PAYMENTS.name: PAYMENTS.schema}

    def __init__(self, lake: Lake, source: Source):
        super().__init__(lake, source)
        self.matches = lake.silver(self.name)
        self._paid = lake.silver("successful_payments")

    def prepare(self) -> None:
        _create_if_missing(
            self._paid, "payment_id bigint, order_id string, payment_date timestamp_ntz"
        )
        _create_if_missing(
            self.matches,
            "order_id string, order_date timestamp_ntz, matches bigint, payment_id bigint, paid_at timestamp_ntz",
        )

    def apply(self, shop_orders: DataFrame, payments: DataFrame) -> None:
        successful = payments.where(matches_label("payment_status", SUCCESS)).select(
            PAYMENTS.key, ORDERS.key, "payment_date"
        )
        append_new(self._paid, successful.dropna(), PAYMENTS.key)

        base_version = self.matches.version()
        batch_order_ids = shop_orders.select(ORDERS.key).union(
            successful.select(ORDERS.key)
        )
        existing_matches = self.matches.candidates(
            batch_order_ids, ORDERS.key, base_version
        )
        with StagingArea() as staging:
            orders = staging.stable(
                _get_orders_to_match(shop_orders, existing_matches, successful)
            )
            candidate_payments = self._paid.candidates(orders, ORDERS.key)
            self.matches.apply(
                base_version, match_payments(orders, candidate_payments), ORDERS.key
            )

    def result(self) -> DataFrame:
        return self.matches.read().drop("order_date")


def _get_orders_to_match(
    incoming_orders: DataFrame, existing_matches: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return incoming orders and newly paid existing orders, deduplicated and tagged with their merge action."""
    tagged_rows = union_all(
        [
            incoming_orders.selectExpr(ORDERS.key, "order_date", "'arrived' AS kind"),
            existing_matches.selectExpr(ORDERS.key, "order_date", "'stored' AS kind"),
            payments.selectExpr(ORDERS.key, "NULL AS order_date", "'paid' AS kind"),
        ]
    )
    kind_flags = (
        F.bool_or(F.col("kind") == kind).alias(kind)
        for kind in ("arrived", "stored", "paid")
    )
    orders = tagged_rows.groupBy(ORDERS.key).agg(
        F.max("order_date").alias("order_date"), *kind_flags
    )
    action = F.when(F.col("stored"), UPDATE).otherwise(INSERT).alias(ACTION)
    return orders.where("arrived OR (stored AND paid)").select(
        ORDERS.key, "order_date", action
    )


def match_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Add each order's payment count and earliest payment within ``PAYMENT_WINDOW``, breaking ties by payment ID."""
    payments_in_window = lookup(
        payments, orders, ORDERS.key, PAYMENTS.key, "inner"
    ).where(follows_within("order_date", "payment_date", PAYMENT_WINDOW))
    first_payment = F.min(F.struct("payment_date", PAYMENTS.key)).alias("first")
    payment_stats = payments_in_window.groupBy(ORDERS.key).agg(
        F.count("*").alias("matches"), first_payment
    )
    return orders.join(payment_stats, ORDERS.key, "left").select(
        *orders.columns,
        zero_if_null("matches").alias("matches"),
        "first.payment_id",
        F.col("first.payment_date").alias("paid_at"),
    )


class LineEnrichment(StreamJob):
    """Enriches each order line with the user ID and update timestamp from its order's earliest state.

    A line is buffered until its parent order arrives. ``parent_state`` is ``known`` if the order is in
    the source table, ``arrived`` if it appears only in the change log, and ``orphan`` if the line is
    still buffered.

    ``known`` lines are final: they are appended to ``enriched`` and never read by later batches. Redelivered lines
    are therefore stored again, and :meth:`result` deduplicates them. ``arrived`` lines are stored in ``provisional``.
    """

    name = "line_enrichment"
    feeds = {ORDER_ITEMS.name: ORDER_ITEMS.schema, ORDERS.log: ORDERS.log_schema}

    _LINE = (ORDER_ITEMS.key, ORDERS.key)
    _PARENT = (ORDERS.key, USERS.key, UPDATED_AT)

    def __init__(self, lake: Lake, source: Source):
        super().__init__(lake, source)
        self.enriched = lake.silver("enriched_lines")
        self.provisional = lake.silver("provisional_lines")
        self.held_back = lake.set_aside("enriched_lines")
        self._first_states = lake.silver("first_order_states")

    def prepare(self) -> None:
        line_ddl = "item_id bigint, order_id string"
        parent_ddl = "user_id bigint, updated_at timestamp_ntz"
        for table in (self.enriched, self.provisional):
            _create_if_missing(table, f"{line_ddl}, {parent_ddl}")
        _create_if_missing(self.held_back, line_ddl)
        if not self._first_states.exists():
            source_orders = self.source[ORDERS].select(
                *self._PARENT, F.lit(None).cast("bigint").alias(CHANGE_ID)
            )
            self._first_states.replace(source_orders, keys=ORDERS.key)

    def apply(self, order_items: DataFrame, order_changes: DataFrame) -> None:
        changed_order_ids = self._record_first_states(order_changes).select(ORDERS.key)
        # Changes can arrive out of order, so lines may already have been enriched from a later state.
        pending_lines = (
            self.provisional.read().select(*self._LINE).union(self.held_back.read())
        )
        affected_lines = lookup(
            pending_lines, changed_order_ids, ORDERS.key, ORDER_ITEMS.key, "left_semi"
        )
        lines = order_items.select(*self._LINE).unionByName(affected_lines)
        parents = self._first_states.candidates(
            order_items.select(ORDERS.key).union(changed_order_ids), ORDERS.key
        )
        parents = parents.select(*self._PARENT, F.isnull(CHANGE_ID).alias("is_known"))
        with StagingArea() as staging:
            joined = staging.stage(
                lookup(
                    lines.distinct(),
                    parents,
                    ORDERS.key,
                    ORDER_ITEMS.key,
                    keys_like=lines,
                )
            )
            writes = (
                partial(
                    self.enriched.append, joined.where("is_known").drop("is_known")
                ),
                partial(
                    merge_unique,
                    self.provisional,
                    joined.where("NOT is_known").drop("is_known"),
                    ORDER_ITEMS.key,
                ),
            )
            run_concurrently(self.lake.spark, writes)
            # Remove lines from the buffer only after they are written, so a failure in between loses no data.
            self._hold_back_or_release(joined)

    def result(self) -> DataFrame:
        known = with_label_columns(
            self.enriched.read().distinct(), parent_state="known"
        )
        arrived = with_label_columns(self.provisional.read(), parent_state="arrived")
        orphans = with_label_columns(self.held_back.read(), parent_state="orphan")
        lines = known.unionByName(arrived).unionByName(
            orphans, allowMissingColumns=True
        )
        return lines.select(*self._LINE, "parent_state", USERS.key, UPDATED_AT)

    def _record_first_states(self, changes: DataFrame) -> DataFrame:
        """Upsert and return changes that are the earliest seen for a new order. A replay returns them again."""
        first_changes = earliest_per_key(
            changes.select(*self._PARENT, CHANGE_ID), ORDERS.key, CHANGE_ID
        )
        version = merge_unique(
            self._first_states,
            first_changes,
            ORDERS.key,
            CHANGE_ID,
            wins=le,
            keys_like=changes,
        )
        return self._first_states.written_since(version.number - 1, version)

    def _hold_back_or_release(self, joined: DataFrame) -> None:
        version = self.held_back.version()
        key = ORDER_ITEMS.key
        lines = flag_known_keys(
            joined,
            key,
            self.held_back.candidates(joined, key, version).select(key),
            key,
            "is_held",
        )
        buffer_changes = lines.where("is_held = (is_known IS NOT NULL)")
        action = F.when(F.col("is_held"), DELETE).otherwise(INSERT).alias(ACTION)
        self.held_back.apply(version, buffer_changes.select(*self._LINE, action), key)


def _create_if_missing(table: Table, schema_ddl: str) -> None:
    if not table.exists():
        table.create(StructType.fromDDL(schema_ddl))
