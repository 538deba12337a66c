"""Tests for user-defined SQL: materialised queries and config-driven loads."""

import json

import pytest
from pyspark.errors import SparkRuntimeException

from strata.errors import ConfigurationError
from strata.operators.frames import from_rows
from strata.plans.configuration import Configuration
from strata.plans.daily import run_daily_load
from strata.plans.selections import select, materialise_query
from strata.sources.base import DataFrameSource
from tests.support import to_multiset, day

EXTRACT = {
    "name": "invoices",
    "key": "invoice",
    "change_column": "changed",
    "select": [
        "SELECT i.id AS invoice, c.name, CAST(cents / 100 AS INT) AS euros, paid, edited AS changed",
        "FROM source_invoices AS i LEFT JOIN source_clients AS c ON c.id = i.client_id",
    ],
}
HISTORY = {
    "name": "balances",
    "key": ["name", "paid"],
    "change_column": "changed",
    "select": "SELECT name, paid, sum(euros) AS euros, max(changed) AS changed FROM bronze_invoices GROUP BY ALL",
}


def create_billing_source(spark, *invoices):
    tables = {
        "invoices": from_rows(
            spark,
            invoices,
            "id int, client_id int, cents int, paid boolean, edited timestamp_ntz",
        ),
        "clients": from_rows(
            spark, [(1, "north"), (2, "south")], "id int, name string"
        ),
    }
    return DataFrameSource(spark, tables, tables=(), system="billing")


@pytest.fixture
def load(lake, tmp_path):
    def run_load(source, run_day, extract=EXTRACT, history=HISTORY):
        (tmp_path / "load.json").write_text(
            json.dumps({"extracts": [extract], "histories": [history]})
        )
        config = Configuration.read(tmp_path / "load.json")
        return run_daily_load(
            source, lake, day(run_day - 1), day(run_day), **vars(config)
        )

    return run_load


def test_config_file_loads_tables_from_source_to_silver(spark, lake, load):
    initial_rows = [
        (1, 1, 500, False, day(1)),
        (2, 1, 300, True, day(1)),
        (3, 2, 100, False, None),
    ]
    load(create_billing_source(spark, *initial_rows), 2)
    for run_day in (3, 3, 4):
        load(
            create_billing_source(spark, *initial_rows, (4, 1, 200, False, day(2))),
            run_day,
        )
    invoices_df = lake.bronze("invoices").read()
    assert to_multiset(
        invoices_df.selectExpr(
            "invoice", "euros", "day(_ingested_at)", "_source_system"
        )
    ) == to_multiset(
        [
            (1, 5, 2, "billing"),
            (2, 3, 2, "billing"),
            (3, 1, 2, "billing"),
            (4, 2, 3, "billing"),
        ]
    )
    assert to_multiset(
        lake.silver("balances")
        .read()
        .select("name", "paid", "euros", "valid_from", "valid_to")
    ) == to_multiset(
        [
            ("north", False, 5, day(1), day(2)),
            ("north", False, 7, day(2), None),
            ("north", True, 3, day(1), None),
        ]
    )
    assert to_multiset(lake.set_aside("balances").read()) == to_multiset(
        [("south", False, 1, None)]
    )


@pytest.mark.parametrize(
    ("declared", "complaint"),
    [
        ({"extract": EXTRACT | {"key": "id"}}, "invoices has no column id"),
        (
            {"extract": EXTRACT | {"change_column": "edited"}},
            "invoices has no column edited",
        ),
        (
            {"extract": EXTRACT | {"select": "SELECT misspelt FROM source_invoices"}},
            "misspelt",
        ),
        (
            {"history": HISTORY | {"key": ["name", "invoice"]}},
            "balances has no column invoice",
        ),
        (
            {"history": HISTORY | {"change_column": "edited"}},
            "balances has no column edited",
        ),
        ({"history": HISTORY | {"misspelt": 1}}, "misspelt"),
    ],
)
def test_rejects_invalid_config(spark, lake, load, declared, complaint):
    with pytest.raises(ConfigurationError, match=complaint):
        load(create_billing_source(spark), 2, **declared)
    assert not lake.silver("balances").exists()


def test_query_resolves_source_bronze_and_mart_tables_by_prefix(spark, lake):
    lake.bronze("clients").replace(
        from_rows(spark, [(1, "old")], "id int, name string")
    )
    query = """
        WITH source_pairs AS (SELECT s.name AS now, b.name FROM source_clients s JOIN Bronze_Clients b USING (id))
        SELECT * FROM source_pairs WHERE name RLIKE '^.{3}$' AND NOT EXISTS (FROM source_invoices) -- a comment"""
    assert to_multiset(
        materialise_query(query, create_billing_source(spark), lake, "names").read()
    ) == to_multiset([("north", "old")])
    assert materialise_query(
        "SELECT length(name) AS size FROM marts_names;", None, lake, "names"
    ).read().columns == ["size"]
    assert to_multiset(
        select("SELECT *, '{}' FROM marts_names", lake=lake)
    ) == to_multiset([(3, "{}")])
    assert not spark.catalog.tableExists("marts_names")


def test_failed_or_non_select_statement_has_no_side_effects(lake, tmp_path):
    table = materialise_query("SELECT 1 AS one", None, lake, "result")
    with pytest.raises(SparkRuntimeException):
        materialise_query(
            "SELECT int(raise_error('stopped')) AS two FROM marts_result",
            None,
            lake,
            "result",
        )
    for statement in (
        "DROP TABLE marts_result",
        f"INSERT OVERWRITE DIRECTORY '{tmp_path}/out' USING csv SELECT 1",
    ):
        with pytest.raises(ConfigurationError):
            materialise_query(statement, None, lake, "result")
    assert (
        to_multiset(table.read()) == to_multiset([(1,)])
        and not (tmp_path / "out").exists()
    )
