"""Tests for the daily load: rebuild or merge selection, restarts and bronze-to-silver propagation."""

from dataclasses import replace
from datetime import date, timedelta, timezone
from decimal import Decimal

import pytest

from strata.errors import (
    ConfigurationError,
    MissingTableError,
    DuplicateKeyError,
    SchemaError,
)
from strata.operators.frames import from_rows
from strata.plans import entries
from strata.plans.bronze import Lookback, load_table, repair_table
from strata.plans.daily import backfill_daily_loads, run_daily_load
from strata.plans.entries import TableConfig, ParentConfig
from strata.plans.extract import extract_changed
from strata.plans.monitoring import compare_bronze_checksums, detect_bronze_drift
from strata.plans.silver import FACT_ORDER_ITEMS, FACT_ORDERS
from strata.sources.base import DataFrameSource
from strata.sources.export import Export
from strata.sources.shop import ORDER_ITEMS, ORDERS
from tests.support import to_multiset, day, get_physical_plan, create_session

NOTES = TableConfig("notes", "id", "edited")
ORDERS_ONLY = dict(entries=[entries.ORDERS], facts=[FACT_ORDERS])
WITH_LINES = dict(
    entries=[entries.ORDERS, entries.ORDER_ITEMS], facts=[FACT_ORDERS, FACT_ORDER_ITEMS]
)


def create_notes_source(spark, *rows, time_type="timestamp_ntz"):
    return DataFrameSource(
        spark,
        {"notes": from_rows(spark, rows, f"id int, text string, edited {time_type}")},
        system="wiki",
    )


def shop(spark, *orders, with_lines=True):
    """Create a source from (order_id, status, updated_at) tuples, with one line item per order by default."""
    order_rows = [
        (order_id, 1, None, day(1), None, status, updated_at)
        for order_id, status, updated_at in orders
    ]
    item_rows = [
        (item_id, order_id, 1, 1, Decimal(5))
        for item_id, (order_id, _, _) in enumerate(orders)
    ]
    tables = {ORDERS.name: from_rows(spark, order_rows, ORDERS.schema)}
    if with_lines:
        tables[ORDER_ITEMS.name] = from_rows(spark, item_rows, ORDER_ITEMS.schema)
    return DataFrameSource(spark, tables)


def read_order_versions(lake):
    return to_multiset(
        lake.silver("fact_orders")
        .read()
        .select("order_id", "order_status", "valid_from", "valid_to")
    )


def test_load_mode_depends_on_table_state_and_config(spark, lake):
    populated_source = create_notes_source(spark, (1, "a", day(1)))
    runs = [
        (create_notes_source(spark), NOTES),
        (populated_source, NOTES),
        (populated_source, NOTES),
        (populated_source, TableConfig("notes")),
    ]
    reports = [
        load_table(source, lake, config, day(1), day(n))
        for n, (source, config) in enumerate(runs, start=1)
    ]
    assert [(report.reason, report.load_mode) for report in reports] == [
        ("missing", "rebuild"),
        ("empty", "rebuild"),
        ("incremental", "merge"),
        ("no_change_column", "rebuild"),
    ]


def test_rebuild_drops_rows_deleted_from_source(spark, lake):
    load_table(
        create_notes_source(spark, (1, "a", None), (2, "b", None)),
        lake,
        TableConfig("notes"),
        day(1),
        day(1),
    )
    load_table(
        create_notes_source(spark, (2, "b", None)),
        lake,
        TableConfig("notes"),
        day(1),
        day(2),
    )
    bronze_df = (
        lake.bronze("notes")
        .read()
        .selectExpr("id", "timestamp(_ingested_at)::timestamp_ntz", "_source_system")
    )
    assert to_multiset(bronze_df) == to_multiset([(2, day(2), "wiki")])


@pytest.mark.parametrize("time_type", ["timestamp_ntz", "timestamp", "date"])
def test_incremental_extract_has_inclusive_start_and_no_upper_bound(large, time_type):
    converters = {
        "timestamp": lambda time: time.replace(tzinfo=timezone.utc),
        "date": lambda time: time.date(),
    }
    change_times = map(
        converters.get(time_type, lambda time: time),
        (day(5) - timedelta(microseconds=1), day(5), day(900)),
    )
    source = create_notes_source(
        large,
        *((n, "", time) for n, time in enumerate([None, *change_times])),
        time_type=time_type,
    )
    assert to_multiset(
        extract_changed(source, NOTES, day(6), since=day(5)).select("id")
    ) == to_multiset([(2,), (3,)])


def test_incremental_extract_uses_predicate_pushdown_and_column_pruning(spark, exports):
    source = Export(
        create_session(spark, {"spark.sql.maxMetadataStringLength": "999"}),
        exports / "sf0.001",
    )
    plan = get_physical_plan(
        extract_changed(source, entries.ORDER_ITEMS, day(29), since=day(28))
    )
    assert "GreaterThanOrEqual(updated_at,2026-03-28T00:00)" in plan
    assert "ReadSchema: struct<order_id:string,updated_at:timestamp_ntz>" in plan


def test_lookback_is_robust_to_future_timestamps(spark, lake):
    lookback = Lookback(timedelta(days=2))
    load_table(
        create_notes_source(spark, (1, "ahead", day(25))),
        lake,
        NOTES,
        lookback,
        day(10),
    )
    load_table(
        create_notes_source(spark, (2, "late", day(8)), (3, "too late", day(7))),
        lake,
        NOTES,
        lookback,
        day(15),
    )
    assert to_multiset(lake.bronze("notes").read().select("id")) == to_multiset(
        [(1,), (2,)]
    )


@pytest.mark.parametrize(
    ("entry", "complaint"),
    [
        (TableConfig("notes", "number", "edited"), "no column number"),
        (TableConfig("notes", "id", "changed"), "no column changed"),
        (TableConfig("notes", change_column="edited"), "no key"),
        (
            TableConfig(
                "notes", "id", "edited", ParentConfig("notes", "id", ["edited"])
            ),
            "cannot borrow edited",
        ),
    ],
)
def test_invalid_table_config_is_rejected(spark, lake, entry, complaint):
    with pytest.raises(ConfigurationError, match=complaint):
        load_table(create_notes_source(spark), lake, entry, day(1), day(1))
    assert not lake.tables()


def test_source_schema_mismatch_is_rejected(spark, lake, tmp_path):
    from_rows(spark, [("1", "x")], "brand_id string, brand_name string").write.parquet(
        f"{tmp_path}/brands.parquet"
    )
    with pytest.raises(
        SchemaError,
        match="brand_id is string, not bigint; country_of_origin is missing",
    ):
        load_table(Export(spark, tmp_path), lake, entries.BRANDS, day(1), day(1))


@pytest.mark.parametrize("stored_as", ["INT96", "TIMESTAMP_MICROS"])
def test_narrower_numerics_and_zoned_timestamps_are_cast_to_declared_schema(
    large, tmp_path, stored_as
):
    writer_session = create_session(
        large, {"spark.sql.parquet.outputTimestampType": stored_as}
    )
    columns = "order_id string, user_id int, address_id int, order_date timestamp, total_amount decimal(9,2)"
    row = (
        "a",
        1,
        2,
        day(8, 2).replace(tzinfo=timezone.utc),
        Decimal("1.25"),
        "x",
        None,
    )
    df = from_rows(
        writer_session, [row], f"{columns}, order_status string, updated_at timestamp"
    )
    df.write.parquet(f"{tmp_path}/shop_orders.parquet")

    for source in (
        Export(large, tmp_path),
        DataFrameSource(large, {ORDERS.name: from_rows(large, [row], df.schema)}),
    ):
        source.check(ORDERS.name)
        assert to_multiset(source[ORDERS]) == to_multiset(
            [("a", 1, 2, day(8, 2), Decimal("1.25"), "x", None)]
        )


def test_merge_raises_on_duplicate_keys_when_uniqueness_is_not_guaranteed(spark, lake):
    load_table(
        create_notes_source(spark, (1, "a", day(1))), lake, NOTES, day(1), day(1)
    )
    with pytest.raises(DuplicateKeyError):
        load_table(
            create_notes_source(spark, (1, "b", day(2)), (1, "c", day(2))),
            lake,
            NOTES,
            day(1),
            day(2),
        )


def test_gap_between_loads_logs_warning(spark, lake, caplog):
    for start, load_time in ((day(1), day(2)), (day(2), day(3)), (day(4), day(5))):
        load_table(
            create_notes_source(spark, (1, "a", day(1))), lake, NOTES, start, load_time
        )
    assert [
        message.split("misses ")[1]
        for message in caplog.messages
        if "misses" in message
    ] == [f"the changes from its last load, {day(3)}, until {day(4)}"]


def test_rerun_with_earlier_start_requires_later_load_time(spark, lake):
    source = shop(spark, ("a", "x", day(1)), ("missed", "x", day(3)))
    run_daily_load(shop(spark, ("a", "x", day(1))), lake, day(1), day(2), **ORDERS_ONLY)
    run_daily_load(source, lake, day(4), day(5), **ORDERS_ONLY)
    with pytest.raises(ConfigurationError, match="give a later load time"):
        run_daily_load(source, lake, day(2), day(5), **ORDERS_ONLY)
    run_daily_load(source, lake, day(2), day(5, 1), **ORDERS_ONLY)
    assert read_order_versions(lake) == to_multiset(
        [("a", "X", day(1), None), ("missed", "X", day(3), None)]
    )


def test_load_time_before_previous_load_is_rejected(spark, lake):
    load_table(
        create_notes_source(spark, (1, "a", day(1))), lake, NOTES, day(1), day(5)
    )
    with pytest.raises(ConfigurationError, match="would undo"):
        load_table(create_notes_source(spark), lake, NOTES, day(1), day(4))


def test_bronze_failure_blocks_silver_and_restart_skips_completed_tables(spark, lake):
    run_daily_load(
        shop(spark, ("a", "pending", day(1))), lake, day(1), day(2), **WITH_LINES
    )
    updated_order = ("a", " COMPLETED", day(2))
    with pytest.raises(MissingTableError):
        run_daily_load(
            shop(spark, updated_order, with_lines=False),
            lake,
            day(2),
            day(3),
            **WITH_LINES,
        )
    assert read_order_versions(lake) == to_multiset([("a", "Pending", day(1), None)])

    merged_version = lake.bronze(ORDERS.name).version()
    restart_result = run_daily_load(
        shop(spark, updated_order), lake, day(2), day(3), **WITH_LINES
    )
    assert lake.bronze(ORDERS.name).version() == merged_version
    assert (
        run_daily_load(shop(spark, updated_order), lake, day(2), day(3), **WITH_LINES)
        == restart_result
    )
    run_daily_load(shop(spark, updated_order), lake, day(2), day(4), **WITH_LINES)
    assert read_order_versions(lake) == to_multiset(
        [("a", "Pending", day(1), day(2)), ("a", "Completed", day(2), None)]
    )
    assert lake.silver("fact_order_items").read().count() == 2


def test_order_and_lines_share_change_time_when_source_changes_during_load(
    spark, lake, monkeypatch
):
    source = shop(spark, ("a", "x", day(1)))
    run_daily_load(source, lake, day(1), day(2), **WITH_LINES)
    later_snapshots = [shop(spark, ("a", "x", day(2, hour))) for hour in (2, 1)]
    monkeypatch.setattr(
        source, "changed", lambda window: later_snapshots.pop().changed(window)
    )
    run_daily_load(source, lake, day(2), day(3), **WITH_LINES)
    assert [
        lake.bronze(table.name).read().first().updated_at
        for table in (ORDERS, ORDER_ITEMS)
    ] == [day(2, 1)] * 2


def test_backfill_resumes_from_first_incomplete_day(spark, lake):
    def create_source_at(load_time):
        return shop(
            spark, ("a", f"day {load_time.day}", load_time - timedelta(hours=1))
        )

    def create_source_factory(*available_days):
        return lambda load_time: (
            create_source_at(load_time)
            if load_time.day in available_days
            else DataFrameSource(spark, {})
        )

    with pytest.raises(MissingTableError):
        backfill_daily_loads(
            create_source_factory(1, 2),
            lake,
            date(2026, 3, 1),
            date(2026, 3, 4),
            **ORDERS_ONLY,
        )
    reports = backfill_daily_loads(
        create_source_factory(3, 4),
        lake,
        date(2026, 3, 1),
        date(2026, 3, 4),
        **ORDERS_ONLY,
    )
    assert [(silver.inserted, silver.updated) for _, silver in reports.values()] == [
        (1, 0),
        (1, 1),
        (1, 1),
        (1, 1),
    ]


def test_row_is_quarantined_until_change_time_is_populated(spark, lake):
    quarantine = lake.set_aside("fact_orders")
    run_daily_load(
        shop(spark, ("a", "x", None), ("b", "x", None)),
        lake,
        day(1),
        day(2),
        **ORDERS_ONLY,
    )
    assert quarantine.read().count() == 2
    run_daily_load(
        shop(spark, ("a", "x", day(2)), ("b", "x", None)),
        lake,
        day(2),
        day(3),
        **ORDERS_ONLY,
    )
    assert to_multiset(quarantine.read().select("order_id")) == to_multiset([("b",)])
    assert read_order_versions(lake) == to_multiset([("a", "X", day(2), None)])


def test_tracked_deletes_propagate_to_silver(spark, lake):
    config = replace(entries.ORDERS, track_deletes=True)
    load_kwargs = dict(
        entries=[config],
        facts=[replace(FACT_ORDERS, bronze=config, close_deleted=True)],
    )
    retained_order = ("kept", "x", day(1))
    run_daily_load(
        shop(spark, retained_order, ("gone", "x", day(1)), ("untimed", "x", None)),
        lake,
        day(1),
        day(2),
        **load_kwargs,
    )
    run_daily_load(shop(spark, retained_order), lake, day(2), day(3), **load_kwargs)
    assert read_order_versions(lake) == to_multiset(
        [("kept", "X", day(1), None), ("gone", "X", day(1), day(3))]
    )
    assert lake.set_aside("fact_orders").read().isEmpty()


def test_bronze_drift_is_detected_reported_and_repaired(spark, lake):
    table = lake.bronze("notes")
    unchanged_row = (1, "same", day(40))
    load_table(
        create_notes_source(
            spark, unchanged_row, (2, "old", day(1)), (3, "gone", day(1))
        ),
        lake,
        NOTES,
        day(1),
        day(2),
    )
    source = create_notes_source(
        spark, unchanged_row, (2, None, day(1)), (4, "new", None)
    )

    expected_comparison = [
        (None, 1, 0, False),
        (date(2026, 3, 1), 1, 2, False),
        (date(2026, 4, 1), 1, 1, True),
    ]
    assert to_multiset(compare_bronze_checksums(source, table, NOTES)) == to_multiset(
        expected_comparison
    )
    drift_df = detect_bronze_drift(source, table, NOTES).select("id", "problem")
    assert to_multiset(drift_df) == to_multiset(
        [(2, "stale"), (3, "deleted"), (4, "missing")]
    )

    version = repair_table(source, table, NOTES, day(3))
    assert (version.inserted, version.updated, version.deleted) == (1, 1, 1)
    assert detect_bronze_drift(source, table, NOTES).isEmpty()
    assert compare_bronze_checksums(source, table, NOTES).where("NOT agrees").isEmpty()


def test_duplicate_rows_do_not_cancel_out_in_checksum(spark, lake):
    load_table(
        create_notes_source(spark, *[(1, "a", day(1))] * 2), lake, NOTES, day(1), day(2)
    )
    comparison_df = compare_bronze_checksums(
        create_notes_source(spark, *[(1, "b", day(1))] * 2), lake.bronze("notes"), NOTES
    )
    assert not comparison_df.first().agrees
