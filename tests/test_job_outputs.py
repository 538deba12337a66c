"""Tests for the return values and side outputs of individual jobs, using small inputs and hand-computed results."""

from dataclasses import replace
from decimal import Decimal

import pytest

from strata.plans import (
    bronze,
    entries,
    identities,
    marts,
    monitoring,
    orders,
    profiles,
    rules,
    timelines,
    totals,
)
from strata.plans.daily import run_daily_load
from strata.plans.silver import SHOP_FACTS
from strata.sources.export import Export
from strata.sources.shop import ORDERS
from tests.odd_shop import write_export
from tests.support import to_multiset, day


@pytest.fixture
def shop(spark, tmp_path_factory):
    """Return an Export factory. Each table is a list of a space-separated header followed by its rows."""

    def create_export(**tables):
        rows = {
            name: [dict(zip(header.split(), row)) for row in values]
            for name, (header, *values) in tables.items()
        }
        return Export(spark, write_export(tmp_path_factory.mktemp("shop"), rows))

    return create_export


def test_append_valid_orders_quarantines_rejects_per_batch_and_is_idempotent(
    lake, shop
):
    table = lake.bronze("orders")
    quarantine = lake.set_aside("orders")
    parent_source = shop(users=["user_id", (1,)])
    table.replace(shop(shop_orders=["order_id", ("stored",)])[ORDERS])
    first_batch = [
        ("good", 1),
        ("twice",),
        ("twice",),
        (None,),
        ("stored",),
        ("x" * 51,),
        ("u", 2),
        ("a", 1, 5),
    ]
    for batch_id, rows in (
        ("first", first_batch),
        ("second", [("later",), ("good",)]),
        ("first", first_batch),
    ):
        batch_df = shop(shop_orders=["order_id user_id address_id", *rows])[ORDERS]
        orders.append_valid_orders(table, quarantine, batch_df, parent_source, batch_id)
    assert to_multiset(table.read().select("order_id")) == to_multiset(
        [("stored",), ("good",), ("later",)]
    )
    assert to_multiset(
        quarantine.read().select("batch_id", "order_id", "outcome")
    ) == to_multiset(
        [
            *[("first", "twice", "repeated_key")] * 2,
            ("first", None, "null_key"),
            ("first", "stored", "duplicate_key"),
            ("first", "x" * 51, "too_long"),
            ("first", "u", "unknown_user"),
            ("first", "a", "unknown_address"),
            ("second", "good", "duplicate_key"),
        ]
    )


def test_load_validated_atomically_writes_cleaned_orders_and_raw_rejects(
    lake, shop, monkeypatch
):
    columns = "order_id order_status order_date updated_at"
    tables = valid_table, _ = lake.silver("valid"), lake.set_aside("valid")
    first_export = shop(
        shop_orders=[
            columns,
            ("a", " PAID", day(1), day(1)),
            ("b", " PAID", None, None),
        ]
    )
    second_export = shop(
        shop_orders=[columns, ("a", "x", day(1), day(1)), ("b", "x", day(1), day(1))]
    )

    def read_stored_rows():
        accepted_df, rejected_df = orders.read_validated(*tables)
        output_columns = ("order_id", "order_status", "total_amount")
        return sorted(
            map(
                tuple,
                accepted_df.select(*output_columns).collect()
                + rejected_df.select(*output_columns, "reasons").collect(),
            )
        )

    assert orders.load_validated(first_export, *tables) == orders.ValidationResult(
        accepted=1, rejected=1
    )
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(valid_table, "_publish", lambda _: 1 / 0)
        orders.load_validated(second_export, *tables)
    assert read_stored_rows() == [
        ("a", "Paid", 0.0),
        ("b", " PAID", None, ["null_change_time", "null_order_date"]),
    ]
    assert orders.load_validated(second_export, *tables) == orders.ValidationResult(
        accepted=2, rejected=0
    )
    assert read_stored_rows() == [("a", "X", 0.0), ("b", "X", 0.0)]


def test_backfill_quarantines_rows_with_null_change_time(lake, shop):
    change_log = [
        "change_id order_id updated_at",
        (1, "a", None),
        (1, "a", None),
        (2, "b", day(2)),
    ]
    export = shop(
        shop_orders=["order_id updated_at", ("a", day(1)), ("b", None)],
        order_changes=change_log,
    )
    timelines.backfill_order_history(
        export, lake.silver("orders"), lake.set_aside("orders")
    )
    assert to_multiset(
        lake.silver("orders").read().select("order_id", "valid_from")
    ) == to_multiset([("a", day(1)), ("b", day(2))])
    assert to_multiset(
        lake.set_aside("orders").read().select("order_id", "change_id")
    ) == to_multiset([("a", 1), ("b", None)])


def test_check_values_writes_rule_and_row_key_for_each_violation(lake, shop):
    export = shop(
        shop_orders=["order_id order_status", ("a", "pending"), ("no lines", "lost")],
        order_items=[
            "item_id order_id quantity",
            (1, "a", 2),
            (2, "a", 3),
            (3, "a", None),
        ],
        shipping=[
            "shipping_id shipping_cost",
            (7, Decimal(15_500)),
            (8, Decimal(15_000)),
        ],
    )
    counts_df = rules.check_values(export, lake.quality("offenders"))
    assert to_multiset(
        lake.quality("offenders").read().select("rule_name", "row_key")
    ) == to_multiset(
        [
            ("quantity", "2"),
            ("shipping_cost", "7"),
            ("lines_per_order", "no lines"),
            ("order_status", "no lines"),
        ]
    )
    assert to_multiset(counts_df.where("rule_name = 'quantity'")) == to_multiset(
        [("quantity", 3, 1, 1)]
    )


def test_consistent_snapshot_writes_full_rows_with_same_load_time(lake, shop):
    order_rows = [("in", "x", day(2)), ("early", "x", day(1)), ("at", "x", day(4))]
    export = shop(
        shop_orders=["order_id order_status updated_at", *order_rows],
        payments=[
            "payment_id order_id payment_method",
            (1, "in", "card"),
            (2, "at", "cash"),
        ],
    )
    tables = bronze.extract_consistent_snapshot(
        export, lake, entries.ORDERS, [entries.PAYMENTS], day(2), day(4)
    )
    columns = ("* EXCEPT (_ingested_at)", "_ingested_at::timestamp_ntz")
    snapshot_dfs = [table.read().selectExpr(*columns) for table in tables.values()]
    assert to_multiset(snapshot_dfs[0]) == to_multiset(
        [(None, "in", None, None, None, "x", day(2), "postgres_oltp", day(4))]
    )
    assert to_multiset(snapshot_dfs[1]) == to_multiset(
        [(1, "in", "card", None, None, day(2), "postgres_oltp", day(4))]
    )


def test_revenue_refresh_retracts_order_from_previous_group_and_is_idempotent(
    lake, shop
):
    columns = "order_id order_date order_status total_amount"
    export = shop(
        shop_orders=[
            columns,
            ("a", day(1), "pending", Decimal(5)),
            ("b", day(1), "pending", Decimal(7)),
        ],
        order_changes=[
            f"{columns} change_id",
            ("a", day(2), "DONE", Decimal(6), 2),
            ("a", day(3), "old", None, 1),
        ],
    )
    revenue = marts.DailyRevenue(lake)
    revenue.build(export[ORDERS])
    for _ in range(2):
        revenue.refresh(export.log(ORDERS))
        assert to_multiset(revenue.summary.read()) == to_multiset(
            [(day(1).date(), "Pending", 1, 7), (day(2).date(), "Done", 1, 6)]
        )


def test_order_book_returns_point_in_time_orders_lines_and_shipments(lake, shop):
    for day_number, order_status, shipping_status, line_count in (
        (1, "pending", "packed", 1),
        (3, "completed", "DELIVERED", 2),
    ):
        export = shop(
            shop_orders=[
                "order_id order_status total_amount updated_at",
                ("a", order_status, Decimal(9), day(day_number)),
            ],
            order_items=[
                "item_id order_id quantity",
                *((item_id, "a", 2) for item_id in range(line_count)),
            ],
            shipping=[
                "shipping_id order_id shipping_status",
                (1, "a", shipping_status),
            ],
        )
        run_daily_load(
            export,
            lake,
            day(day_number - 1),
            day(day_number + 1),
            entries=[fact.bronze for fact in SHOP_FACTS],
        )
    assert to_multiset(marts.build_order_book(lake, day(2))) == to_multiset(
        [("a", "Pending", 9.0, 1, 2, 1, 0)]
    )
    assert to_multiset(marts.build_order_book(lake, day(3))) == to_multiset(
        [("a", "Completed", 9.0, 2, 4, 1, 1)]
    )


def test_double_charge_requires_multiple_successful_payments(shop):
    successful_payments = [
        ("a", "card", "Success"),
        ("a", " CARD", "success"),
        ("a", "cash", "Success"),
        ("b", "card", "Success"),
    ]
    export = shop(
        shop_orders=[
            "order_id total_amount",
            ("a", Decimal("2.50")),
            ("b", Decimal(1)),
        ],
        payments=[
            "order_id payment_method payment_status",
            *successful_payments,
            ("b", "card", "Failed"),
        ],
    )
    assert to_multiset(totals.find_double_charges(export)) == to_multiset(
        [("a", 3, 2, Decimal(5))]
    )


def test_duplicate_addresses_are_detected_per_user(shop):
    addresses = [
        (1, 1, "Town"),
        (2, 1, " TOWN"),
        (3, 2, "Town"),
        (4, None, "Town"),
        (5, None, "Town"),
    ]
    flagged_df = identities.find_duplicate_addresses(
        shop(user_addresses=["address_id user_id city", *addresses])
    )
    assert to_multiset(
        flagged_df.select("address_id", "first_address_id", "is_repeat")
    ) == to_multiset(
        [(1, 1, False), (2, 1, True), (3, 3, False), (4, 4, False), (5, 5, False)]
    )


def test_longer_lookback_captures_more_late_arriving_changes(shop):
    change_times = [day(5), day(4, 23), day(4, 23), day(1), None]
    change_log = [
        "change_id committed_at updated_at",
        *zip([1, 2, 2, 3, 4], [day(5, 12)] * 5, change_times),
    ]
    coverage_df = monitoring.measure_lookback_coverage(
        shop(order_changes=change_log), hours=[0, 1]
    )
    assert to_multiset(coverage_df) == to_multiset(
        [("order_changes", 0, 1, 3), ("order_changes", 1, 2, 2)]
    )


def test_diff_table_versions_reports_change_type_per_key(lake, shop):
    table = lake.bronze("orders")
    config = replace(entries.ORDERS, track_deletes=True)
    columns = "order_id updated_at"
    first_export = shop(
        shop_orders=[columns, ("kept", day(1)), ("gone", day(1)), ("edited", day(1))]
    )
    second_export = shop(
        shop_orders=[columns, ("kept", day(1)), ("new", day(2)), ("edited", day(2))]
    )
    old_version = bronze.rebuild_table(first_export, table, config, day(2))
    new_version = bronze.merge_changes(
        second_export, table, config, day(2), day(3)
    ).version
    assert to_multiset(
        monitoring.diff_table_versions(
            table, config, old_version, new_version, ["updated_at"]
        )
    ) == to_multiset(
        [
            ("kept", "keep", day(1)),
            ("gone", "delete", day(1)),
            ("new", "insert", day(2)),
            ("edited", "update", day(2)),
        ]
    )


def test_monthly_percentiles_return_observed_amounts_at_full_precision(shop):
    amounts = [
        Decimal(text)
        for text in (
            "-0.01",
            "99999999999999.99",
            "9999999999999999.98",
            "9999999999999999.99",
        )
    ]
    export = shop(
        shop_orders=[
            "order_date total_amount",
            *((day(1), amount) for amount in amounts),
        ]
    )
    percentiles_df = profiles.estimate_monthly_amount_percentiles(export).select(
        "pct", "amount"
    )
    assert to_multiset(percentiles_df) == to_multiset(
        zip([1, 25, 50, 75, 99], [amounts[0], *amounts])
    )
