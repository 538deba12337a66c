"""Test reading lake tables by name through the Spark session catalog."""

import pytest
from pyspark.sql.types import StructType

from strata.errors import ConfigurationError
from strata.lake.catalog import register
from strata.lake.statements import merge_into
from strata.operators.frames import from_rows
from tests.support import to_multiset, day

SCHEMA = "id int, value string"


def test_catalog_returns_last_registered_table_version(spark, lake):
    table = lake.bronze("things")

    def register_and_read():
        register(table, "following", "things")
        return to_multiset(spark.table("following.things"))

    table.create(StructType.fromDDL(SCHEMA))
    assert register_and_read() == to_multiset([])
    initial_version = table.append(
        from_rows(spark, [(1, "old"), (2, "old"), (3, "old")], SCHEMA)
    )
    initial_rows = register_and_read()

    merge_into(table, from_rows(spark, [(2, "new")], SCHEMA), "id")
    assert to_multiset(spark.table("following.things")) == initial_rows
    assert register_and_read() == to_multiset([(1, "old"), (2, "new"), (3, "old")])

    merge_into(
        table,
        from_rows(spark, [(3, 1.5)], "id int, size double"),
        "id",
        allow_drift=True,
    )
    assert register_and_read() == to_multiset(
        [(1, "old", None), (2, "new", None), (3, "old", 1.5)]
    )
    assert to_multiset(table.read(initial_version)) == initial_rows


def test_register_does_not_overwrite_unrelated_table(spark, lake):
    spark.range(3).write.saveAsTable("taken")
    lake.bronze("taken").replace(spark.range(1))
    with pytest.raises(ConfigurationError, match="default.taken exists"):
        register(lake.bronze("taken"), "default", "taken")
    assert spark.table("taken").count() == 3
