"""Monitoring for incremental loads: source change profiling, reconciliation and merge previews."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.logic import first_matching_label
from strata.functions.times import (
    EPOCH,
    SECONDS_PER_HOUR,
    truncate_to_day,
    truncate_to_month,
    seconds_between,
)
from strata.lake.table import Table
from strata.lake.versions import Version
from strata.operators.frames import (
    as_column_names,
    from_rows,
    with_label_columns,
    alias_columns,
    union_all,
)
from strata.operators.history_audit import count_column_changes, find_ignored_writes
from strata.operators.merge import compare_rows, preview_merge
from strata.operators.sketches import exact_percentile
from strata.plans.entries import TableConfig
from strata.plans.extract import AUDIT_COLUMNS, INGESTED_AT, extract_all
from strata.runtime.scratch import stable
from strata.runtime.session import run_concurrently
from strata.sources.base import Source
from strata.sources.export import Export
from strata.sources.shop import (
    CHANGE_ID,
    COMMITTED_AT,
    ORDERS,
    PAYMENTS,
    UPDATED_AT,
    USERS,
    SourceTable,
)

# The column that gives a row's arrival date in each table.
ARRIVAL_COLUMNS = {
    ORDERS.name: "order_date",
    PAYMENTS.name: "payment_date",
    USERS.name: "created_at",
}
# A daily row count is anomalous if it is above or below its baseline by more than this factor.
ANOMALY_FACTOR = 2


def preview_log_merges(export: Export) -> DataFrame:
    """Dry-run a merge of the full change log into each table that has one. Nothing is written."""

    def preview_table(table: SourceTable) -> DataFrame:
        batch = stable(export.last_changes(table))
        return with_label_columns(
            preview_merge(export[table], batch, table.key), table_name=table.name
        )

    return union_all(
        run_concurrently(
            export.spark,
            (
                partial(preview_table, table)
                for table in _get_tables_with_change_log(export)
            ),
        )
    )


def diff_table_versions(
    table: Table,
    config: TableConfig,
    before: Version,
    after: Version,
    columns: Sequence[str],
) -> DataFrame:
    """Classify each key's change between two table versions as ``insert``, ``update``, ``delete`` or ``keep``.

    The values of ``columns`` come from ``after``, or from ``before`` for deleted rows.
    """
    keys = as_column_names(config.key)
    old_df, new_df = (
        table.read(version).select(*keys, *columns, INGESTED_AT)
        for version in (before, after)
    )
    change_types = {
        "insert": F.isnull("old"),
        "delete": F.isnull("new"),
        "update": F.col("comparison") == "different",
    }
    values = (F.coalesce("new", "old")[name].alias(name) for name in columns)
    return compare_rows(old_df, new_df, keys).select(
        *keys,
        first_matching_label(change_types, otherwise="keep").alias("effect"),
        *values,
    )


def detect_bronze_drift(source: Source, table: Table, config: TableConfig) -> DataFrame:
    """Return the keys where an incrementally loaded bronze table differs from its source, with the differing columns.

    ``problem`` is ``missing``, ``stale`` or ``deleted``. ``cause`` explains why the incremental filter missed
    a source row: its change timestamp is null, or was already too old when the row was committed.
    """
    change_time = F.col("new")[config.change_column]
    problem = first_matching_label(
        {"missing": F.isnull("old"), "deleted": F.isnull("new")}, otherwise="stale"
    )
    cause = first_matching_label(
        {"late_time": change_time.isNotNull(), "null_time": F.isnotnull("new")}
    )
    return (
        compare_rows(table.read(), _get_expected_rows(source, config), config.key)
        .where("comparison != 'identical'")
        .select(
            *as_column_names(config.key),
            problem.alias("problem"),
            "differing_columns",
            cause.alias("cause"),
            change_time.alias(f"source_{config.change_column}"),
        )
    )


def compare_bronze_checksums(
    source: Source, table: Table, config: TableConfig
) -> DataFrame:
    """Compare source and bronze row counts and checksums by month of the change timestamp.

    Unlike :func:`detect_bronze_drift`, this needs no row-level comparison join and shuffles only sums,
    so it is cheap enough to run after every load.
    """
    expected = _get_expected_rows(source, config)
    # xxhash64 skips nulls, so also hash a null flag for each column.
    row_hash = F.xxhash64(*expected.columns, *map(F.isnull, expected.columns))

    def hash_rows(df: DataFrame, sign: int) -> DataFrame:
        month = truncate_to_month(config.change_column).alias("change_month")
        return df.select(
            month,
            F.lit(sign).alias("sign"),
            row_hash.cast("decimal(19,0)").alias("row_hash"),
        )

    hashes = hash_rows(expected, 1).unionByName(hash_rows(table.read(), -1))
    return hashes.groupBy("change_month").agg(
        F.expr("count_if(sign = 1) AS source_rows"),
        F.expr("count_if(sign = -1) AS bronze_rows"),
        F.expr("sum(sign * row_hash) = 0 AS agrees"),
    )


def measure_lookback_coverage(export: Export, hours: Sequence[int]) -> DataFrame:
    """Count the changes that the load after their commit day would capture or miss, per change log and lookback.

    That load reads from ``lookback_hours`` before the start of the commit day. Null timestamps are always missed.
    """
    required_lookback_seconds = seconds_between(
        UPDATED_AT, F.col("commit_date").cast("timestamp_ntz")
    )

    def compute_coverage(lookback: int) -> Column:
        captured = F.count_if(required_lookback_seconds <= lookback * SECONDS_PER_HOUR)
        return F.struct(
            *alias_columns(
                {
                    "lookback_hours": F.lit(lookback),
                    "caught": captured,
                    "missed": F.count("*") - captured,
                }
            )
        )

    per_log = (
        _deduplicate_changes(export)
        .groupBy("table_name")
        .agg(F.array(*map(compute_coverage, hours)).alias("lookbacks"))
    )
    return per_log.select("table_name", F.inline("lookbacks"))


def find_writes_missed_by_snapshots(export: Export, table: SourceTable) -> DataFrame:
    """Find logged writes whose change timestamp would not create an SCD2 version, and flag those that changed data."""
    content_columns = [
        name for name in table.columns if name not in (table.key, UPDATED_AT)
    ]
    ignored = find_ignored_writes(
        export.states(table).drop(COMMITTED_AT),
        table.key,
        CHANGE_ID,
        UPDATED_AT,
        content_columns,
    )
    return ignored.select(
        CHANGE_ID, table.key, UPDATED_AT, "newest_before", "reason", "content_changed"
    )


def changed_columns(export: Export) -> DataFrame:
    """Count how often updates change each column's value, for every table with a change log."""

    def count_table_changes(table: SourceTable) -> DataFrame:
        columns = [name for name in table.columns if name != table.key]
        counts = count_column_changes(
            export.states(table).drop(COMMITTED_AT), table.key, CHANGE_ID, columns
        )
        return with_label_columns(counts, table_name=table.name)

    return union_all(
        run_concurrently(
            export.spark,
            (
                partial(count_table_changes, table)
                for table in _get_tables_with_change_log(export)
            ),
        )
    )


def measure_change_lag(export: Export) -> DataFrame:
    """Measure the lag from change timestamp to commit, per change log and commit day. A safe lookback exceeds this lag."""
    lag = seconds_between(UPDATED_AT, COMMITTED_AT).cast("double")
    changes = stable(_deduplicate_changes(export).withColumn("lag", lag))
    group_columns = ["table_name", "commit_date"]
    stats = changes.groupBy(*group_columns).agg(
        F.sum("deliveries").alias("delivered_rows"),
        F.count("*").alias("changes"),
        F.count_if(F.isnull(UPDATED_AT)).alias("null_times"),
        F.count_if(F.col("lag") < 0).alias("ahead"),
        F.count_if(truncate_to_day(UPDATED_AT) < F.col("commit_date")).alias(
            "behind_day"
        ),
        F.max("lag").alias("max_lag_seconds"),
    )
    p99 = exact_percentile(
        changes, group_columns, "lag", 99, row_key=CHANGE_ID
    ).withColumnRenamed("lag", "p99_lag_seconds")
    return stats.join(p99, group_columns, "left").select(
        *stats.columns[:-1], "p99_lag_seconds", "max_lag_seconds"
    )


def detect_volume_anomalies(
    source: Source, start_date: date, end_date: date
) -> DataFrame:
    """Compare each table's daily row count with the median for the same weekday over the previous four weeks."""
    start, end = F.lit(start_date), F.lit(end_date)
    tables = from_rows(
        source.spark, [(name,) for name in ARRIVAL_COLUMNS], "table_name string"
    )
    date_spine = tables.select(
        "table_name", F.explode(F.sequence(start, end)).alias("row_date")
    )
    arrivals = union_all(
        with_label_columns(
            source.read(name).select(truncate_to_day(column).alias("row_date")),
            table_name=name,
        )
        for name, column in ARRIVAL_COLUMNS.items()
    )
    counts = arrivals.groupBy(*date_spine.columns).agg(F.count("*").alias("row_count"))
    daily_counts = date_spine.join(counts, date_spine.columns, "left").fillna(
        0, "row_count"
    )

    baseline_window = (
        Window.partitionBy("table_name", F.dayofweek("row_date"))
        .orderBy("row_date")
        .rowsBetween(-4, -1)
    )
    prior_counts = F.sort_array(F.collect_list("row_count").over(baseline_window))
    count = F.col("row_count")
    baseline = F.col("baseline")
    conditions = {
        "unknown": baseline.isNull(),
        "high": count > baseline * ANOMALY_FACTOR,
        "low": count * ANOMALY_FACTOR < baseline,
    }
    with_baseline = daily_counts.withColumn(
        "baseline",
        F.when(F.size(prior_counts) == 4, (prior_counts[1] + prior_counts[2]) / 2),
    )
    return with_baseline.withColumn(
        "verdict", first_matching_label(conditions, otherwise="normal")
    )


def _get_expected_rows(source: Source, config: TableConfig) -> DataFrame:
    return extract_all(config.source_within(source), config, load_time=EPOCH).drop(
        *AUDIT_COLUMNS
    )


def _deduplicate_changes(export: Export) -> DataFrame:
    """Return one row per change with its timestamps and delivery count, for logs that have a change timestamp."""
    logs = (
        table.log
        for table in _get_tables_with_change_log(export)
        if UPDATED_AT in table.columns
    )
    log_dfs = (
        with_label_columns(
            export.read(log).select(CHANGE_ID, COMMITTED_AT, UPDATED_AT), table_name=log
        )
        for log in logs
    )
    return (
        union_all(log_dfs)
        .groupBy("table_name", CHANGE_ID, COMMITTED_AT, UPDATED_AT)
        .agg(F.count("*").alias("deliveries"))
        .withColumn("commit_date", truncate_to_day(COMMITTED_AT))
    )


def _get_tables_with_change_log(export: Export) -> list[SourceTable]:
    return [table for table in export.tables.values() if table.log]
