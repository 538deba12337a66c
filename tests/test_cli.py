"""Test the CLI commands as a scheduler would invoke them."""

import json

import pytest

from strata.cli import main


@pytest.fixture
def run(lake, capsys):
    def run_command(command, *args, exit_code=0):
        assert main([command, "--lake", lake.root, *map(str, args)]) == exit_code
        captured = capsys.readouterr()
        return captured.err if exit_code else captured.out

    return run_command


def test_replay_then_query_and_compact(run, lake, exports):
    report = run(
        "replay",
        "--source",
        exports / "sf0.001",
        "--first-day",
        "2026-03-28",
        "--last-day",
        "2026-03-29",
    )
    assert report.count("|merge") == 6 and report.count("|snapshot") == 6

    orders_version = lake.bronze("shop_orders").version()
    assert f"bronze/shop_orders: version 2, {orders_version.rows} rows" in run("status")
    assert (
        run("sql", "SELECT count(*) AS n FROM bronze_shop_orders")
        == f"n\n{orders_version.rows}\n"
    )
    assert run("compact", "--keep-versions", 1).count("/bronze/shop_orders/data/") == 2


def test_loads_custom_tables_from_config_file(spark, run, lake, exports, tmp_path):
    config_path = tmp_path / "entries.json"
    config_path.write_text(
        json.dumps(
            [{"name": "orders", "key": "o_orderkey", "change_column": "o_orderdate"}]
        )
    )
    load_args = [
        "load",
        "--source",
        exports / "sf0.001",
        "--entries",
        config_path,
        "--system",
        "erp",
        "--lookback",
        48,
    ]
    assert "missing" in run(*load_args, "--load-time", "2026-01-01")
    assert "incremental" in run(*load_args, "--load-time", "2026-01-02")
    assert list(lake.tables()) == [("bronze", "orders")]
    run("register")
    assert spark.table("bronze.orders").first()["_source_system"] == "erp"


def test_load_exits_with_error_when_quality_checks_fail(run, odd_export):
    stderr = run(
        "load",
        "--source",
        odd_export,
        "--load-time",
        "2026-03-28",
        "--gate",
        exit_code=1,
    )
    assert "too many rows fail these checks" in stderr


def test_sql_command_stores_or_prints_full_result(spark, run, exports):
    row_count = spark.read.parquet(f"{exports}/sf0.001/order_items.parquet").count()
    output = run(
        "sql",
        "SELECT item_id FROM source_order_items",
        "--source",
        exports / "sf0.001",
        "--into",
        "ids",
    )
    assert row_count > 1000 and output.endswith(f"marts/ids: {row_count} rows\n")
    assert len(run("sql", "SELECT * FROM marts_ids").splitlines()) == 1 + row_count
