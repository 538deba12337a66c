"""Test JDBC reads against the embedded Derby database bundled with Spark (in-process, in-memory, no server or port).

The accounts and password hashes are synthetic.
"""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.errors import SchemaError
from strata.lake.layout import Lake
from strata.lake.table import Table
from strata.plans import entries
from strata.plans.bronze import load_bronze, load_table
from strata.plans.entries import TableConfig
from strata.plans.extract import AUDIT_COLUMNS, extract_changed
from strata.plans.selections import select
from strata.queries.loads import source_database_extract
from strata.sources.base import ChangeWindow
from strata.sources.database import JdbcSource
from strata.sources.shop import ORDERS, USERS
from tests.support import to_multiset, day, get_physical_plan

URL = "jdbc:derby:memory:shop"
TABLE_NAMES = {"shop_orders": "orders"}

USER_ROWS = [
    (-5, " MiXed@Example.com ", "", None, datetime(2026, 3, 8, 2, 30, 0, 123456), None),
    (2**40, "ñ🙂@example.com", "it's", "\t0\n", None, day(1)),
    *(
        (user_id, f"user{user_id}@example.com", "hash", None, day(1), day(1))
        for user_id in range(38)
    ),
]
ORDER_ROWS = [
    (f"O'{i:02}", 1, None, day(1), Decimal("10.25"), "x", day(i)) for i in range(1, 21)
]
LINE_ROWS = [
    (item_id, order[0], 1, 1, Decimal("1.50"))
    for item_id, order in enumerate(ORDER_ROWS, start=1)
]

TABLES = {
    """users (user_id BIGINT PRIMARY KEY, email VARCHAR(99), password_hash VARCHAR(99), phone_number VARCHAR(99),
        created_at TIMESTAMP, updated_at TIMESTAMP)""": USER_ROWS,
    """orders (order_id VARCHAR(9) PRIMARY KEY, user_id INT, address_id INT, order_date TIMESTAMP,
        total_amount DECIMAL(9, 3), order_status VARCHAR(9), updated_at TIMESTAMP)""": ORDER_ROWS,
    """order_items (item_id INT PRIMARY KEY, order_id VARCHAR(9), product_id INT, quantity SMALLINT,
        unit_price_at_purchase DECIMAL(9, 2))""": LINE_ROWS,
    "categories (category_id INT PRIMARY KEY, category_name VARCHAR(9))": [],
    "brands (brand_id INT PRIMARY KEY, brand_name VARCHAR(9))": [],
}


def literal(value):
    if isinstance(value, str | datetime):
        return "'" + str(value).replace("'", "''") + "'"
    return "NULL" if value is None else str(value)


@pytest.fixture(scope="module", autouse=True)
def filled_database(spark):
    connection = spark._jvm.java.sql.DriverManager.getConnection(f"{URL};create=true")
    statement = connection.createStatement()
    for definition, rows in TABLES.items():
        statement.execute(f"CREATE TABLE {definition}")
        for row in rows:
            statement.execute(
                f"INSERT INTO {definition.split()[0]} VALUES ({', '.join(map(literal, row))})"
            )
    connection.close()


@pytest.mark.parametrize("connections", [1, 3, 50])
def test_partitioned_read_returns_each_row_once_and_unchanged(large, connections):
    extracted_df = source_database_extract(large, URL, connections=connections)
    assert extracted_df.select(*USERS.columns).dtypes == [
        (name, data_type.simpleString()) for name, data_type in USERS.columns.items()
    ]
    assert to_multiset(extracted_df.select(*USERS.columns)) == to_multiset(USER_ROWS)


@pytest.mark.parametrize(
    ("declared", "rows_each"),
    [(USERS, 10), (ORDERS, 5)],
    ids=["gaps in the keys", "text keys"],
)
def test_jdbc_partitions_are_evenly_sized(spark, declared, rows_each):
    df = JdbcSource(spark, URL, connections=4, table_names=TABLE_NAMES)[declared]
    assert to_multiset(df.groupBy(F.spark_partition_id()).count()) == to_multiset(
        (partition_id, rows_each) for partition_id in range(4)
    )


def test_change_filter_is_pushed_down(large):
    source = JdbcSource(large, URL, table_names=TABLE_NAMES)
    changed_df = extract_changed(source, entries.ORDERS, day(21), since=day(19))
    assert "*GreaterThanOrEqual(UPDATED_AT" in get_physical_plan(changed_df)
    assert to_multiset(changed_df.select("order_id", "total_amount")) == to_multiset(
        [("O'19", 10.25), ("O'20", 10.25)]
    )


def test_parent_change_filter_is_pushed_down_for_child_tables(large):
    source = JdbcSource(large, URL, table_names=TABLE_NAMES)
    fetched_df = source.children_of_changed(
        "order_items", "order_id", ChangeWindow("shop_orders", "updated_at", day(19))
    )
    assert fetched_df.count() < len(LINE_ROWS) / 4
    order_items_df = extract_changed(
        source, entries.ORDER_ITEMS, day(21), since=day(19)
    )
    assert to_multiset(order_items_df.select("item_id", "updated_at")) == to_multiset(
        [(19, day(19)), (20, day(20))]
    )


def test_second_load_merges_from_database(spark, lake):
    source = JdbcSource(spark, URL, table_names=TABLE_NAMES)
    load_table(source, lake, entries.ORDER_ITEMS, day(1), day(20))
    report = load_table(source, lake, entries.ORDER_ITEMS, day(20), day(21))
    assert (report.load_mode, report.updated, report.row_count) == ("merge", 1, 20)


def test_empty_table_preserves_columns(spark, lake):
    assert (
        load_table(
            JdbcSource(spark, URL), lake, entries.CATEGORIES, day(1), day(1)
        ).row_count
        == 0
    )
    assert lake.bronze("categories").read().columns == [
        "category_id",
        "category_name",
        *AUDIT_COLUMNS,
    ]


def test_schema_mismatch_raises_error(spark, lake):
    with pytest.raises(SchemaError, match="country_of_origin is missing"):
        load_table(JdbcSource(spark, URL), lake, entries.BRANDS, day(1), day(1))


@pytest.fixture
def scans(monkeypatch):
    """Record the relation and predicates of every planned JDBC scan."""
    recorded_scans = []
    original_scan = JdbcSource._scan

    def record_scan(source, relation, predicates=None, **options):
        recorded_scans.append((relation, predicates))
        return original_scan(source, relation, predicates, **options)

    monkeypatch.setattr(JdbcSource, "_scan", record_scan)
    return recorded_scans


def test_undeclared_table_is_partitioned_by_configured_key(spark, lake, scans):
    source = JdbcSource(spark, URL, tables=(), connections=4)
    assert (
        load_table(
            source,
            lake,
            TableConfig("orders", "ORDER_ID", "UPDATED_AT"),
            day(1),
            day(20),
        ).row_count
        == 20
    )
    assert [len(predicates) for _, predicates in scans if predicates] == [4]


def test_rebuild_reads_each_table_once_and_merge_scans_only_changed_rows(
    large, tmp_path, scans, monkeypatch
):
    written_dfs, original_replace = [], Table.replace
    monkeypatch.setattr(
        Table,
        "replace",
        lambda *args: written_dfs.append(args[1]) or original_replace(*args),
    )
    for load_time in (day(20), day(21)):
        scans.clear()
        source = JdbcSource(large, URL, connections=3, table_names=TABLE_NAMES)
        load_bronze(
            source,
            Lake(large, tmp_path),
            day(15),
            load_time,
            [entries.ORDERS, entries.ORDER_ITEMS],
        )
        assert sorted(
            (name, len(predicates)) for name, predicates in scans if predicates
        ) == [("order_items", 3), ("orders", 3)]
    assert len(written_dfs) == 2 and not any(
        "JDBC" in get_physical_plan(df) for df in written_dfs
    )
    subqueries = [relation for relation, _ in scans if relation.startswith("(")]
    assert len(subqueries) == 3 and all(
        "FROM orders WHERE updated_at >=" in subquery for subquery in subqueries
    )


def test_sql_statement_can_query_jdbc_source(spark):
    statement = "SELECT count(*) AS source_rows FROM source_shop_orders"
    assert to_multiset(
        select(statement, JdbcSource(spark, URL, table_names=TABLE_NAMES))
    ) == to_multiset([(20,)])
