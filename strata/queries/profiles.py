"""Queries that profile source volume, distribution and change rate for load planning and monitoring."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from strata.plans import monitoring, profiles
from strata.queries import sql
from strata.queries.week import EXPORTED_AT, SHOP_OPENED
from strata.sources.export import Export
from strata.sources.shop import ORDERS, SHIPPING, SHOP_TABLES, USERS

LAST_EXPORTED_DAY = EXPORTED_AT.date() - timedelta(days=1)
LOOKBACK_HOURS = (0, 1, 6, 24, 72, 120)


def source_table_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source table's row count, maximum key and latest ``updated_at``."""
    return profiles.profile_tables(Export(spark, data_dir))


SOURCE_TABLE_CENSUS_SQL = sql.union(
    f"""SELECT '{table.name}' AS table_name, count(*) AS row_count, count(*) = 0 AS is_empty,
        {"NULL" if table is ORDERS else f"coalesce(max({table.key}), 0)"}::BIGINT AS max_key,
        {"max(updated_at)" if "updated_at" in table.columns else "NULL"}::TIMESTAMP AS max_updated_at
    FROM {table.name}"""
    for table in SHOP_TABLES
)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column of every source table."""
    return profiles.profile_nulls(Export(spark, data_dir))


NULL_PROFILE_SQL = sql.union(
    f"""SELECT '{table.name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) FILTER ({column} IS NULL) AS null_count, null_count / nullif(row_count, 0) AS null_share
    FROM {table.name}"""
    for table in SHOP_TABLES
    for column in table.columns
)


def changed_column_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often source updates change each column, to help choose the columns to track in SCD2 history."""
    return monitoring.changed_columns(Export(spark, data_dir))


CHANGED_COLUMN_COUNTS_SQL = sql.union(
    f"""SELECT '{table.name}' AS table_name, '{column}' AS column_name, count(*) AS updates,
        count(*) FILTER (now IS DISTINCT FROM was) AS changed,
        count(*) FILTER (now IS NULL AND was IS NOT NULL) AS became_null,
        count(*) FILTER (now IS NOT NULL AND was IS NULL) AS became_filled
    FROM (
        SELECT {column} AS now, lag({column}) OVER by_key AS was FROM {sql.states(table)}
        WINDOW by_key AS (PARTITION BY {table.key} ORDER BY change_id NULLS FIRST)
        QUALIFY row_number() OVER by_key > 1)"""
    for table in (USERS, ORDERS, SHIPPING)
    for column in table.columns
    if column != table.key
)


def change_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lag between ``updated_at`` and commit time per day, to help choose a safe lookback window."""
    return monitoring.measure_change_lag(Export(spark, data_dir))


CHANGE_LAG_PROFILE_SQL = sql.union(
    f"""SELECT '{log}' AS table_name, committed_at::DATE AS commit_date, sum(deliveries)::BIGINT AS delivered_rows,
        count(*) AS changes, count(*) - count(updated_at) AS null_times,
        count(*) FILTER (updated_at > committed_at) AS ahead,
        count(*) FILTER (updated_at < committed_at::DATE) AS behind_day,
        list(lag ORDER BY lag NULLS LAST)[(99 * count(lag) + 99) // 100] AS p99_lag_seconds, max(lag) AS max_lag_seconds
    FROM (
        SELECT change_id, committed_at, updated_at, {sql.seconds_between("updated_at", "committed_at")} AS lag,
            count(*) AS deliveries
        FROM {log} GROUP BY ALL)
    GROUP BY commit_date"""
    for log in (ORDERS.log, USERS.log)
)


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logged changes that a daily load would capture and miss for each lookback window."""
    return monitoring.measure_lookback_coverage(Export(spark, data_dir), LOOKBACK_HOURS)


LOOKBACK_COVERAGE_SQL = sql.union(
    f"""SELECT '{log}' AS table_name, {hours} AS lookback_hours,
        count(*) FILTER (updated_at >= committed_at::DATE - INTERVAL {hours} HOUR) AS caught,
        count(*) - caught AS missed
    FROM (SELECT DISTINCT * FROM {log}) HAVING count(*) > 0"""
    for log in (ORDERS.log, USERS.log)
    for hours in LOOKBACK_HOURS
)


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily row counts per table, flagging anomalies against the baseline for that weekday."""
    return monitoring.detect_volume_anomalies(
        Export(spark, data_dir), SHOP_OPENED, LAST_EXPORTED_DAY
    )


LOAD_VOLUME_ANOMALIES_SQL = sql.union(f"""WITH days AS (
        SELECT day::DATE AS row_date, count({column}) AS row_count
        FROM generate_series(DATE '{SHOP_OPENED}', DATE '{LAST_EXPORTED_DAY}', INTERVAL 1 DAY) AS calendar(day)
        LEFT JOIN {table} ON {column}::DATE = day::DATE GROUP BY ALL),
    compared AS (
        SELECT *, (
            SELECT median(e.row_count) FROM days AS e WHERE d.row_date - e.row_date IN (7, 14, 21, 28)
            HAVING count(*) = 4) AS baseline
        FROM days AS d)
    SELECT '{table}' AS table_name, *,
        CASE WHEN baseline IS NULL THEN 'unknown' WHEN row_count > 2 * baseline THEN 'high'
            WHEN row_count < baseline / 2 THEN 'low' ELSE 'normal' END AS verdict
    FROM compared""" for table, column in monitoring.ARRIVAL_COLUMNS.items())


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of the main columns to detect missing or colliding keys."""
    return profiles.estimate_distinct_counts(Export(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly percentiles of order totals to detect drift and outliers."""
    return profiles.estimate_monthly_amount_percentiles(Export(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skewed join and merge keys that account for a large share of their table's rows."""
    return profiles.profile_hot_keys(Export(spark, data_dir))
