"""Helpers for building DataFrames and comparing them with Python values or DuckDB results."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from threading import Event, Thread

import duckdb
import pytest
from pyspark.sql import functions as F

LARGE_INPUT_CONF = {
    "spark.strata.smallInputBytes": "0",
    "spark.strata.hotKeyRows": "10",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}
SHOP_VARIANTS = ("usual", "odd", "empty")
MAX_CONCURRENT_QUERIES = 6
FAILURE_INTERVAL_SECONDS = 0.02
STAGES_TO_RETRY = 20


def create_session(spark, conf):
    session = spark.newSession()
    for name, value in conf.items():
        session.conf.set(name, value)
    return session


def day(number, hour=0):
    """Return the datetime for the given day and hour in March 2026."""
    return datetime(2026, 3, 1) + timedelta(days=number - 1, hours=hour)


def to_multiset(rows):
    """Convert a DataFrame or iterable of rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffled_folders(df):
    """Return the root paths of Parquet scans that feed an exchange in the DataFrame's physical plan."""

    def find_shuffled_paths(node, is_shuffled):
        if is_shuffled and node.nodeName().startswith("Scan parquet"):
            yield node.relation().location().rootPaths().mkString(",")
        for i in range(node.children().size()):
            yield from find_shuffled_paths(
                node.children().apply(i), is_shuffled or "Exchange" in node.nodeName()
            )

    plan = df._jdf.queryExecution().executedPlan()
    return set(
        find_shuffled_paths(
            plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan,
            False,
        )
    )


def largest_partition_share(df):
    partition_sizes = [
        size
        for _, size in df.groupBy(F.spark_partition_id())
        .agg(F.count(F.to_json(F.struct("*"))))
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def connect_duckdb(export_dir):
    """Open a DuckDB connection with a view for each table in the export."""
    connection = duckdb.connect(config={"threads": 2})
    connection.execute("SET TimeZone = 'UTC'")
    for file in Path(export_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
    return connection


def assert_equals_sql(df, export_dir, statement):
    """Assert that the DataFrame's columns, types and rows match the DuckDB result, with a small tolerance for doubles."""
    with connect_duckdb(export_dir) as connection:
        connection.register("actual", df.toArrow())
        connection.execute(f"CREATE TABLE expected AS {statement}")

        def get_column_types(table_name):
            return {
                column: data_type
                for column, data_type, *_ in connection.execute(
                    f"DESCRIBE {table_name}"
                ).fetchall()
            }

        assert get_column_types("actual") == get_column_types("expected")
        exact_columns = [
            f'"{name}"::VARCHAR'
            for name, data_type in df.dtypes
            if data_type != "double"
        ]
        double_columns = [
            f'"{name}"' for name, data_type in df.dtypes if data_type == "double"
        ]
        actual, expected = (
            connection.execute(
                f"SELECT {', '.join(exact_columns + double_columns)} FROM {table_name} ORDER BY ALL"
            ).fetchall()
            for table_name in ("actual", "expected")
        )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row[: len(exact_columns)] == expected_row[: len(exact_columns)]
        assert actual_row == expected_row or actual_row[
            len(exact_columns) :
        ] == pytest.approx(expected_row[len(exact_columns) :], rel=1e-12)


@contextmanager
def comparisons_ahead(request, shops, queries):
    """Run the SQL comparisons for a module's selected tests concurrently and yield futures keyed by (query name, shop).

    queries: maps each query name to its function and reference SQL.
    """

    def compare(name, shop):
        (session, export_dir), (query, statement) = shops[shop], queries[name]
        assert_equals_sql(query(session, str(export_dir)), export_dir, statement)

    tests = (item for item in request.session.items if item.module is request.module)
    cases = [
        item.callspec.params
        for item in tests
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        yield {
            (case["name"], case["shop"]): pool.submit(compare, **case) for case in cases
        }
        pool.shutdown(cancel_futures=True)


@contextmanager
def losing_shuffle_output(spark):
    """Simulate executor loss by dropping all shuffle output during first stage attempts, until STAGES_TO_RETRY stages retry."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    status_tracker = spark.sparkContext.statusTracker()
    stop_event, retried_stages = Event(), set()

    def drop_shuffle_output():
        while len(retried_stages) < STAGES_TO_RETRY and not stop_event.wait(
            FAILURE_INTERVAL_SECONDS
        ):
            stages = filter(
                None,
                map(status_tracker.getStageInfo, status_tracker.getActiveStageIds()),
            )
            attempts = {stage.stageId: stage.currentAttemptId for stage in stages}
            retried_stages.update(
                stage_id for stage_id, attempt in attempts.items() if attempt
            )
            if attempts and not any(attempts.values()):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    fault_injector = Thread(target=drop_shuffle_output)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()
    assert retried_stages
