"""Tests for table read consistency across writes, failures and compaction."""

from pathlib import Path
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.errors import (
    ConcurrentWriteError,
    ConfigurationError,
    MissingTableError,
    SchemaError,
)
from strata.lake.derived import get_pending_changes
from strata.lake.layout import Lake
from strata.lake.retention import find_obsolete_folders
from strata.lake.statements import merge_into
from strata.lake.table import Table
from strata.operators.frames import from_rows
from strata.operators.merge import get_upserts
from tests.support import (
    LARGE_INPUT_CONF,
    to_multiset,
    get_physical_plan,
    create_session,
    get_shuffled_folders,
)

SCHEMA = "id bigint, value string"
TEN_ROWS = [(row_id, "old") for row_id in range(10)]


def create_df(table, rows):
    return from_rows(table.spark, rows, SCHEMA)


def list_data_files(table):
    return set(Path(table.path).glob("data/*/*.parquet"))


@pytest.fixture
def filled(lake):
    table = lake.bronze("things")
    table.replace(create_df(table, TEN_ROWS))
    return table


def test_reading_missing_table_raises(lake):
    assert not lake.bronze("things").exists()
    with pytest.raises(MissingTableError):
        lake.bronze("things").read()


def test_table_lookup_matches_exactly_and_rejects_path_traversal(lake):
    lake.bronze("orderXitems").create(StructType.fromDDL(SCHEMA))
    assert not lake.bronze("order_items").exists()
    with pytest.raises(ConfigurationError):
        lake.bronze("../elsewhere")


def test_replace_overwrites_rows_and_schema_with_snapshot_isolation(filled):
    snapshot_df = filled.read()
    filled.replace(filled.read().where("id < 2").selectExpr("id AS renamed"))
    assert filled.read().columns == ["renamed"]
    assert to_multiset(filled.read()) == to_multiset([(0,), (1,)])
    assert (
        to_multiset(snapshot_df)
        == to_multiset(filled.read(filled.version(1)))
        == to_multiset(TEN_ROWS)
    )


@pytest.mark.parametrize("write", ["replace", "append"])
def test_failed_write_leaves_table_unchanged(spark, filled, write):
    files_before = list_data_files(filled)
    failing_expr = F.when(F.col("id") == 99, F.raise_error("stopped")).otherwise("new")
    with pytest.raises(SparkRuntimeException, match="stopped"):
        getattr(filled, write)(spark.range(100).withColumn("value", failing_expr))
    assert to_multiset(filled.read()) == to_multiset(TEN_ROWS)
    assert list_data_files(filled) == files_before


def test_append_matches_columns_by_name_and_rejects_schema_mismatch(spark, filled):
    filled.append(from_rows(spark, [("new", 10)], "value string, id bigint"))
    assert to_multiset(filled.read()) == to_multiset([*TEN_ROWS, (10, "new")])
    with pytest.raises(
        SchemaError,
        match="added columns: extra; absent columns: value; retyped columns: id",
    ):
        filled.append(from_rows(spark, [("1", 1)], "id string, extra int"))


@pytest.mark.parametrize("write", ["replace", "append"])
def test_write_rejects_reserved_column(spark, filled, write):
    with pytest.raises(SchemaError, match="_action"):
        getattr(filled, write)(
            from_rows(spark, [(1, "x", "delete")], f"{SCHEMA}, _action string")
        )


def test_drop_is_idempotent_and_name_is_reusable(lake, filled):
    filled.drop()
    filled.drop()
    assert not filled.exists() and not lake.tables()
    filled.append(create_df(filled, [(1, "again")]))
    assert to_multiset(filled.read()) == to_multiset([(1, "again")])


def test_rejects_write_based_on_stale_version(filled):
    stale_version = filled.version()
    filled.append(create_df(filled, [(10, "first")]))
    with pytest.raises(ConcurrentWriteError):
        filled.apply(stale_version, create_df(filled, [(10, "second")]))
    assert to_multiset(filled.read()) == to_multiset([*TEN_ROWS, (10, "first")])


def test_merge_writes_only_upserted_rows(spark, filled):
    files_before = list_data_files(filled)
    merge_into(filled, create_df(filled, [(3, "new"), (30, "new")]), "id")
    assert (
        spark.read.parquet(*map(str, list_data_files(filled) - files_before)).count()
        == 2
    )


def test_changing_merge_keys_requires_compaction(filled):
    merge_into(filled, create_df(filled, [(3, "new")]), "id")
    with pytest.raises(ConfigurationError, match="compact"):
        merge_into(filled, create_df(filled, [(33, "new")]), "value")
    filled.compact()
    merge_into(filled, create_df(filled, [(33, "new")]), "value")
    assert to_multiset(filled.read().where("value = 'new'")) == to_multiset(
        [(33, "new")]
    )


def test_compaction_preserves_rows_and_marks_and_avoids_merge_on_read(filled):
    merged_version = merge_into(
        filled, create_df(filled, [(3, "new")]), "id", marks={"note": 1}
    ).version
    rows_before = to_multiset(filled.read())
    compacted_version = filled.compact()
    assert to_multiset(filled.read()) == rows_before
    assert (
        compacted_version.rows,
        compacted_version.changed_rows,
        compacted_version.marks,
    ) == (10, 0, {"note": 1})
    assert "Join" not in get_physical_plan(filled.read())
    assert find_obsolete_folders(filled, keep_versions=2) == []
    assert find_obsolete_folders(filled, keep_versions=1) == sorted(
        {filled.folder.join(p.folder) for p in merged_version.parts}
    )


def test_repeated_merges_do_not_rewrite_base_files(filled):
    base = filled.version().base
    for _ in range(3):
        assert (
            merge_into(
                filled, create_df(filled, TEN_ROWS), "id", unique=True
            ).version.base
            == base
        )
    assert filled.version().changed_rows == 10


@pytest.mark.parametrize("partitions", [3, 8, 20])
def test_read_and_merge_do_not_shuffle_bucketed_table(large, tmp_path, partitions):
    table = Lake(large, tmp_path).bronze("things")
    table.replace(
        create_df(table, [(row_id, "old") for row_id in range(100)]), keys="id"
    )
    table = Table(
        create_session(
            large, LARGE_INPUT_CONF | {"spark.sql.shuffle.partitions": partitions}
        ),
        table.path,
    )
    batch_df = create_df(table, [(3, "new"), (300, "new")])
    for _ in range(3):
        assert not get_shuffled_folders(table.read())
        assert not get_shuffled_folders(
            get_upserts(table.candidates(batch_df, "id"), batch_df, "id")
        )
        merge_into(table, batch_df, "id")
    assert get_shuffled_folders(table.read().groupBy("value").count())
    assert to_multiset(
        table.read().groupBy("id").count().select("count")
    ) == to_multiset([(1,)] * 101)
    assert table.compact().buckets_by(["id"]) == partitions
    assert not table.spark.catalog.listTables(pattern="strata_*")


def test_incremental_read_returns_each_change_once_across_compaction(lake, filled):
    downstream_table = lake.silver("follower")

    def consume_changes():
        changes = get_pending_changes(filled, downstream_table)
        downstream_table.replace(changes.rows, changes.marks)
        return to_multiset(changes.rows)

    assert consume_changes() == to_multiset(TEN_ROWS)
    merge_into(filled, create_df(filled, [(1, "first"), (2, "first")]), "id")
    merge_into(filled, create_df(filled, [(2, "second")]), "id")
    filled.compact()
    assert consume_changes() == to_multiset([(1, "first"), (2, "second")])
    assert consume_changes() == to_multiset([])
    filled.replace(create_df(filled, TEN_ROWS))
    assert consume_changes() == to_multiset(TEN_ROWS)


def test_random_write_sequence_matches_dict_model(table):
    rng, model = Random(3), {key: "start" for key in range(60)}
    table.replace(create_df(table, model.items()))
    for step in range(12):
        batch = {rng.randrange(70): f"step {step}" for _ in range(4)}
        if step % 4 == 3:
            batch = {key: "back" for key in range(60) if key not in model}
            table.append(create_df(table, batch.items()))
        else:
            model = {key: value for key, value in model.items() if rng.random() > 0.03}
            merge_into(
                table,
                create_df(table, batch.items()),
                "id",
                source_keys=create_df(table, model.items()),
                unique=True,
            )
        model |= batch
        assert to_multiset(table.read()) == to_multiset(model.items())
        assert table.version().rows == len(model)
        assert len(table.version().base) == len(table.version().changes) == 1


def test_sql_views_expose_tables_by_layer_and_name(spark, lake, filled):
    merge_into(filled, create_df(filled, [(3, "new")]), "id")
    lake.create_views()
    assert to_multiset(
        spark.sql("SELECT value, count(*) FROM bronze_things GROUP BY value")
    ) == to_multiset([("old", 9), ("new", 1)])
