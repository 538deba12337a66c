"""Tests for shuffle and write volumes, and for scaling task count rather than task size with the input."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from strata.lake.layout import Lake
from strata.operators.constraints import repeated_keys
from strata.operators.membership import thinned
from strata.operators.profile import measure_truncation
from strata.plans import entries, extract
from strata.plans.bronze import load_bronze, load_table
from strata.plans.daily import run_daily_load
from strata.plans.entries import TableConfig, ParentConfig
from strata.plans.quality import CheckGroup, run_suite
from strata.plans.silver import SqlModel
from strata.runtime.files import OwnedDirectory
from strata.runtime.scratch import stage
from strata.sources.base import DataFrameSource
from strata.sources.bronze import BronzeSource
from strata.sources.export import Export
from strata.sources.shop import SHOP_TABLES
from tests.odd_shop import write_export
from tests.support import (
    LARGE_INPUT_CONF,
    to_multiset,
    day,
    create_session,
    get_shuffled_folders,
)

LINES = TableConfig(
    "lines", "id", "changed", ParentConfig("heads", "head", ["changed"]), unique=True
)


@pytest.fixture
def writes(monkeypatch):
    """Capture the output path and DataFrame of every write, including staging writes."""
    captured = []
    original_writer = OwnedDirectory.writer
    monkeypatch.setattr(
        OwnedDirectory,
        "writer",
        lambda self, df: captured.append((self.path, df)) or original_writer(self, df),
    )
    return captured


def get_shuffles(df):
    """Return the column names and partition count of each shuffle in the DataFrame's physical plan."""

    def find_exchanges(node):
        if node.nodeName() == "Exchange":
            yield set(
                re.findall(r"(\w+)#", node.output().mkString(" "))
            ), node.outputPartitioning().numPartitions()
        for i in range(node.children().size()):
            yield from find_exchanges(node.children().apply(i))

    plan = df._jdf.queryExecution().executedPlan()
    return list(
        find_exchanges(
            plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
        )
    )


def test_ascending_ids_compress_to_under_one_byte_each(spark, lake):
    table = lake.bronze("things")
    table.replace(spark.range(0, 300_000, 3, numPartitions=1))
    (file,) = Path(table.path).glob("data/*/*.parquet")
    assert file.stat().st_size < 10_000
    assert pq.read_table(file)["id"].to_pylist() == list(range(0, 300_000, 3))


@pytest.mark.parametrize("kind", ["string", "decimal(30, 2)", "timestamp"])
def test_predicate_pushdown_can_skip_to_middle_of_parquet_page(spark, lake, kind):
    df = spark.range(90_000, numPartitions=1).select(
        "id", F.when(F.col("id") % 7 > 0, F.col("id")).cast(kind)
    )
    df = df.toDF("id", "value_id").withColumn(
        "note", F.repeat(F.md5(F.col("id").cast("string")), 3)
    )
    table = lake.bronze("things")
    predicate = "id IN (45001, 45003, 89999)"
    table.replace(df)
    assert to_multiset(table.read().where(predicate)) == to_multiset(
        df.where(predicate)
    )


def create_header_line_source(session, header_key_expr="id DIV 2"):
    """Create a source of 2000 lines and 1000 headers. Every tenth header changed on 2 March, the rest on 1 March."""
    changed_expr = (
        "make_timestamp_ntz(2026, 3, if(id % 10 = 0, 2, 1), 0, 0, 0) AS changed"
    )
    headers_df = session.range(1000, numPartitions=2).selectExpr(
        "id AS head", changed_expr
    )
    lines_df = session.range(2000, numPartitions=2).selectExpr(
        "id", f"{header_key_expr} AS head"
    )
    return DataFrameSource(
        session, {"heads": stage(headers_df), "lines": stage(lines_df)}, tables=()
    )


@pytest.mark.parametrize(
    ("head_of_line", "file_bytes", "times"),
    [("id DIV 2", 1, 1), ("if(id < 900, 0, id DIV 2)", 1, 1), ("id DIV 2", 10**6, 2)],
    ids=["even", "hot parent", "files too small"],
)
def test_rebuild_reshuffles_child_rows_only_to_avoid_small_files(
    spark, tmp_path, writes, head_of_line, file_bytes, times
):
    session = create_session(
        spark, LARGE_INPUT_CONF | {"spark.strata.minFileBytes": file_bytes}
    )
    source = create_header_line_source(session, head_of_line)
    lake = Lake(session, tmp_path)
    load_table(source, lake, LINES, day(1), day(2))
    assert sum("id" in columns for columns, _ in get_shuffles(writes[-1][1])) == times
    assert load_table(source, lake, LINES, day(2), day(3)).inserted == 0
    bronze_df = lake.bronze("lines").read()
    assert not get_shuffled_folders(bronze_df)
    assert to_multiset(bronze_df.select("head", "id", "changed")) == to_multiset(
        source.read("lines").join(source.read("heads"), "head")
    )


@pytest.fixture(scope="module")
def small_tasks(spark):
    """Return a session sized for 100 `spark.range` rows per task and 200 per bucket."""
    return create_session(
        spark,
        LARGE_INPUT_CONF
        | {"spark.strata.taskBytes": 800, "spark.strata.bucketBytes": 1600},
    )


@pytest.mark.parametrize("count", [1200, 3600])
def test_duplicate_key_check_scales_partitions_with_input_size(small_tasks, count):
    key_expr = (
        "CASE WHEN id < 400 THEN 0 WHEN id > 500 THEN greatest(id, 502) END AS key"
    )
    duplicates_df = repeated_keys(small_tasks.range(count).selectExpr(key_expr), "key")
    assert (
        max(partitions for _, partitions in get_shuffles(duplicates_df)) == count // 100
    )
    assert to_multiset(duplicates_df) == to_multiset([(0, 400), (502, 2)])


def test_bronze_quality_checks_use_bucketing_without_staging(
    large, tmp_path, writes, monkeypatch
):
    lake = Lake(large, tmp_path)
    original_count = CheckGroup.count
    shuffled_folders = {}

    def count_and_record_shuffles(check_group):
        shuffled_folders[check_group.checks[0].name] = get_shuffled_folders(
            check_group.rows()
        )
        return original_count(check_group)

    rows_by_table = {
        table.name: [
            {table.key: n}
            | ({"order_id": str(n)} if "order_id" in table.columns else {})
            for n in range(3)
        ]
        for table in SHOP_TABLES
    }
    load_bronze(
        Export(large, write_export(tmp_path / "export", rows_by_table)),
        lake,
        day(28),
        day(28),
    )
    writes.clear()
    monkeypatch.setattr(CheckGroup, "count", count_and_record_shuffles)
    results_df = run_suite(BronzeSource(lake))
    assert not writes
    catalogue_checks = {
        "brand_id_repeated",
        "category_id_repeated",
        "product_id_repeated",
    }
    assert {
        name
        for name, folders in shuffled_folders.items()
        if folders and name.endswith("_repeated")
    } == catalogue_checks
    assert not any(
        "shop_orders" in folder for folder in shuffled_folders["order_id_dangling"]
    )
    assert to_multiset(
        results_df.where("check_name LIKE '%repeated'").select("failed")
    ) == to_multiset([(0,)] * 9)


def test_most_children_of_unchanged_parents_are_filtered_before_join(
    large, monkeypatch
):
    join_inputs, original_lookup = [], extract.lookup
    monkeypatch.setattr(
        extract,
        "lookup",
        lambda *args, **kwargs: join_inputs.append(args[0])
        or original_lookup(*args, **kwargs),
    )
    changed_df = extract.extract_changed(
        create_header_line_source(large), LINES, day(3), since=day(2)
    )
    assert to_multiset(changed_df.select("id")) == to_multiset(
        (line_id,) for line_id in range(2000) if line_id // 2 % 10 == 0
    )
    assert join_inputs[0].count() < 300


def test_prefilter_keeps_join_keys_that_match_across_types(large):
    df = large.range(5).selectExpr("concat('0', id) AS id")
    assert thinned(df, large.range(2), "id").join(large.range(2), "id").count() == 2


def test_incremental_extract_uses_new_parent_of_reassigned_child(large, tmp_path):
    orders = [
        dict(order_id="old", updated_at=day(1)),
        dict(order_id="new", updated_at=day(2)),
    ]
    shipments = [
        dict(shipping_id=n, order_id=order_id)
        for n, order_id in enumerate(["old", "new", "new", "old"])
    ]
    reassignments = [
        dict(change_id=n, committed_at=day(2), shipping_id=n, order_id=order_id)
        for n, order_id in enumerate(["new", "old"])
    ]
    source = Export(
        large,
        write_export(
            tmp_path,
            dict(
                shop_orders=orders, shipping=shipments, shipping_changes=reassignments
            ),
        ),
    )
    changed_df = extract.extract_changed(
        source.replayed(), entries.SHIPPING, day(3), since=day(2)
    )
    assert to_multiset(changed_df.select("shipping_id", "order_id")) == to_multiset(
        [(0, "new"), (2, "new")]
    )


@pytest.mark.parametrize("count", [1200, 3600])
def test_truncation_profile_scales_partitions_with_input_size(small_tasks, count):
    value_expr = "CASE WHEN id < 300 THEN 'same text' WHEN id < 600 THEN concat('same', id) ELSE string(id) END AS value"
    truncation_df = measure_truncation(
        small_tasks.range(count).selectExpr("0 AS column_no", value_expr), [4]
    )
    assert (
        max(partitions for _, partitions in get_shuffles(truncation_df)) == count // 100
    )
    assert to_multiset(truncation_df) == to_multiset(
        [(0, 9, 600, count - 299, count - 599, 301)]
    )


@pytest.mark.parametrize("count", [1000, 2000])
def test_sql_defined_tables_scale_buckets_with_input_size(spark, tmp_path, count):
    session = create_session(
        spark, {"spark.strata.bucketBytes": 800, "spark.strata.selectionBucketRows": 50}
    )
    source = DataFrameSource(session, {"things": session.range(count)}, tables=())
    lake = Lake(session, tmp_path)
    table_config = TableConfig(
        "things",
        "id",
        "at",
        select="SELECT id, TIMESTAMP_NTZ '2026-03-01' AS at FROM source_things",
    )
    history_model = SqlModel(
        "counts",
        "SELECT id, count(*) AS n, max(at) AS at FROM bronze_things GROUP BY id",
        "id",
        "at",
    )
    run_daily_load(
        source, lake, day(1), day(2), entries=[table_config], facts=[history_model]
    )
    assert lake.bronze("things").version().buckets_by(["id"]) == count // 100
    assert lake.silver("counts").version().buckets_by(["id"]) >= count // 50
    assert to_multiset(lake.silver("counts").read().select("id", "n")) == to_multiset(
        (row_id, 1) for row_id in range(count)
    )
