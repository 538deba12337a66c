"""Tests for the data quality suite and the quality gate that runs before the silver load."""

from functools import partial

import pytest

from strata.errors import ConfigurationError, QualityError
from strata.plans.daily import backfill_daily_loads, run_daily_load
from strata.plans.quality import (
    DEFAULT_THRESHOLDS,
    RESULTS_TABLE,
    CheckGroup,
    quality_gate,
    run_suite,
)
from strata.queries import amounts, profiles, quality
from strata.sources.base import DataFrameSource
from strata.sources.export import Export
from tests.odd_shop import write_export
from tests.support import to_multiset, connect_duckdb, day

# Reference SQL for each check type, returning the table name, check name and failure count.
FAILURE_QUERIES = [
    f"SELECT table_name, column_name || '_null', null_count FROM ({profiles.NULL_PROFILE_SQL})",
    f"SELECT table_name, column_name || '_dangling', count(*) FROM ({quality.FOREIGN_KEY_ORPHANS_SQL}) GROUP BY ALL",
    f"SELECT 'shop_orders', 'fulfilment', count(DISTINCT order_id) FROM ({quality.ORDER_FULFILMENT_CHECK_SQL})",
    f"SELECT 'shipping', 'delivery', count(DISTINCT shipping_id) FROM ({quality.SHIPPING_RULE_CHECK_SQL})",
    f"SELECT 'shop_orders', 'own_address', count(*) FROM ({quality.ADDRESS_OWNER_CHECK_SQL})",
    f"""SELECT 'shop_orders', 'total_mismatch', count(*) FROM ({amounts.RECONCILE_ORDER_TOTALS_SQL})
        WHERE outcome = 'mismatch'""",
    f"""SELECT table_name, if(table_name = 'payments', 'payment_window', 'change_window'), count(*)
        FROM ({quality.TIME_ORDER_CHECK_SQL}) GROUP BY ALL""",
    f"""SELECT 'shop_orders', rule_name || '_not_allowed', violations FROM ({quality.VALUE_RANGE_CHECK_SQL})
        WHERE rule_name IN ('lines_per_order', 'order_status')""",
]


def test_suite_failure_counts_match_reference_sql(large, odd_export):
    results = run_suite(Export(large, odd_export)).collect()
    failure_counts = {(row.table_name, row.check_name): row.failed for row in results}
    with connect_duckdb(odd_export) as connection:
        expected = {
            (table, name): n
            for sql in FAILURE_QUERIES
            for table, name, n in connection.execute(sql).fetchall()
        }
    assert {check: failure_counts[check] for check in expected} == expected
    assert {row.category for row in results} == DEFAULT_THRESHOLDS.keys()
    assert len(failure_counts) == len(results)


def test_single_duplicate_key_exceeds_threshold(spark, exports):
    export = Export(spark, exports / "sf0.001")
    tables = {name: export.read(name) for name in export.tables}
    tables["brands"] = tables["brands"].union(tables["brands"].limit(1))
    failed_checks = (
        run_suite(DataFrameSource(spark, tables)).where("NOT passed").collect()
    )
    assert [(row.check_name, row.failed) for row in failed_checks] == [
        ("brand_id_repeated", 1)
    ]


def test_threshold_for_unknown_check_is_rejected(spark, empty_export):
    with pytest.raises(ConfigurationError, match="users.misspelt"):
        run_suite(Export(spark, empty_export), {"users.misspelt": 0.5})


def test_failed_checks_block_silver_until_thresholds_are_relaxed(
    spark, lake, odd_export
):
    run_load = partial(
        run_daily_load, Export(spark, odd_export), lake, day(28), day(28)
    )
    with pytest.raises(QualityError, match="shop_orders.own_address"):
        run_load(gate=quality_gate)
    results = lake.quality(RESULTS_TABLE)
    check_count = results.read().count()
    assert not lake.silver("fact_orders").exists()

    run_load(gate=partial(quality_gate, limits=dict.fromkeys(DEFAULT_THRESHOLDS, 1.0)))
    assert lake.silver("fact_orders").exists()
    assert (
        results.read().where("passed").count() == results.read().count() == check_count
    )


@pytest.mark.parametrize("shop", ["usual", "empty"])
def test_valid_dataset_passes_quality_gate(shops, shop):
    report = quality.data_quality_report(*shops[shop]).collect()
    assert report and all(row.passed and row.silver_released for row in report)


def test_backfill_rerun_preserves_existing_quality_results(spark, lake, tmp_path):
    def create_source_at(load_time):
        orders = [
            dict(order_id=str(number), updated_at=day(number))
            for number in range(load_time.day)
        ]
        return Export(
            spark, write_export(tmp_path / str(load_time.day), {"shop_orders": orders})
        )

    gate = partial(quality_gate, limits=dict.fromkeys(DEFAULT_THRESHOLDS, 1.0))
    results = lake.quality(RESULTS_TABLE)
    for _ in range(2):
        backfill_daily_loads(
            create_source_at, lake, day(1).date(), day(2).date(), gate=gate
        )
    gate(lake, day(1))
    checked_counts_df = (
        results.read().where("check_name = 'fulfilment'").select("load_time", "checked")
    )
    assert to_multiset(checked_counts_df) == to_multiset([(day(1), 1), (day(2), 2)])
    assert results.version().number == 2


def test_suite_reads_large_table_only_twice(large, empty_export, monkeypatch):
    export, reads = Export(large, empty_export), []
    monkeypatch.setattr(
        export, "read", lambda name: reads.append(name) or Export.read(export, name)
    )
    monkeypatch.setattr(
        CheckGroup, "count", lambda self: reads.extend(self.rows().inputFiles()) or [0]
    )
    run_suite(export)
    assert reads.count("shop_orders") == 2
    assert sum(read.endswith("shop_orders.parquet") for read in reads) == 1
