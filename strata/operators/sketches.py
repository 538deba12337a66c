"""Distinct counts, frequent values and percentiles using bounded-memory sketches over the full input."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.frames import Keys, as_column_names
from strata.operators.ordered import in_order, running_sum
from strata.operators.profile import aggregate_per_column
from strata.operators.skew import lookup
from strata.runtime.scratch import stable

# 2^14 registers give a standard error of 0.8% and use 8 KB per column per task.
HLL_LOG_REGISTERS = 14
# Number of counters in the frequent-items sketch. Keeps the count error below 0.2% of the row count.
MAX_TRACKED_ITEMS = 1500
# Limits the rank error of approximate percentiles to 0.1% of the group's row count.
PERCENTILE_ACCURACY = 1000
# A KLL sketch of this size has the same accuracy and uses about 100 KB.
KLL_SIZE = 4096
# Per-task sketches are first merged into this many groups, so no single task has to merge them all.
MERGE_GROUPS = 512


def distinct_estimates(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact non-null count (``filled_rows``) and estimated cardinality (``approx_distinct``)."""
    # Hash non-null values first, because the sketch supports few types and would skip empty strings.
    sketch_sql = f"hll_sketch_agg(if({{column}} IS NULL, NULL, xxhash64({{column}})), {HLL_LOG_REGISTERS})"
    return aggregate_per_column(
        _build_partial_sketches(rows, columns, sketch_sql),
        columns,
        filled_rows="coalesce(sum({column}.filled), 0)",
        approx_distinct="hll_sketch_estimate(hll_union_agg({column}.sketch))",
    )


def find_frequent_values(
    rows: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return the values, as strings, estimated to make up at least ``min_share`` of each column's non-null rows."""
    k = math.ceil(2 / min_share)
    max_tracked = max(MAX_TRACKED_ITEMS, 8 * k)
    sketches = _build_partial_sketches(
        rows,
        columns,
        f"approx_top_k_accumulate(CAST({{column}} AS STRING), {max_tracked})",
    )
    top_k_sql = (
        f"approx_top_k_estimate(approx_top_k_combine(part.sketch, {max_tracked}), {k})"
    )
    return (
        sketches.unpivot([], list(columns), "column_name", "part")
        .groupBy("column_name")
        .agg(F.sum("part.filled").alias("filled_rows"), F.expr(top_k_sql).alias("top"))
        .select("column_name", "filled_rows", F.inline("top"))
        .where(
            F.isnotnull("item") & (F.col("count") >= min_share * F.col("filled_rows"))
        )
        .selectExpr(
            "column_name", "item AS key_value", "filled_rows", "count AS approx_rows"
        )
    )


def _build_partial_sketches(
    rows: DataFrame, columns: Sequence[str], sketch_sql: str
) -> DataFrame:
    aggregates = (
        f"struct(count(`{c}`) AS filled, {sketch_sql.format(column=f'`{c}`')} AS sketch) AS `{c}`"
        for c in columns
    )
    grouped = rows.withColumn(
        "_merge_group", F.spark_partition_id() % MERGE_GROUPS
    ).groupBy("_merge_group")
    return grouped.agg(*map(F.expr, aggregates))


def approximate_percentiles(
    rows: DataFrame, group_keys: Keys, column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the ``row_count`` and an observed value near the requested rank, per group and percentile (``pct``).

    Values must be decimals of up to 18 digits. They are sketched as scaled integers to avoid precision loss.
    """
    group_keys = as_column_names(group_keys)
    dtype = rows.schema[column].dataType
    sketch = F.kll_sketch_agg_bigint(
        (F.col(column) * 10**dtype.scale).cast("bigint"), KLL_SIZE
    )
    sketches = (
        rows.dropna(subset=[column])
        .groupBy(*group_keys)
        .agg(F.count("*").alias("row_count"), sketch.alias(column))
    )
    quantiles = F.kll_sketch_get_quantile_bigint(
        column, F.lit([percentile / 100 for percentile in percentiles])
    )
    estimates = F.transform(
        quantiles, lambda x: (x.cast("decimal(19,0)") / 10**dtype.scale).cast(dtype)
    ).alias(column)
    return sketches.select(
        *group_keys,
        "row_count",
        F.inline(F.arrays_zip(F.lit(list(percentiles)).alias("pct"), estimates)),
    )


def exact_percentile(
    rows: DataFrame, group_keys: Keys, column: str, percentile: int, row_key: Keys
) -> DataFrame:
    """For each non-null group, return the double at rank ``ceil(n * percentile / 100)`` of its n non-null values.

    Spark's exact percentile holds an entire group in one task's memory. This function instead uses a
    sketch to find guaranteed lower and upper bounds. Clamping values to those bounds does not change
    the percentile, and only the few values within the bounds need to be sorted.
    """
    group_keys = as_column_names(group_keys)
    non_null_rows = rows.dropna(subset=[column])
    margin = 3 / PERCENTILE_ACCURACY
    fractions = [
        max(percentile / 100 - margin, 0.0),
        min(percentile / 100 + margin, 1.0),
    ]
    bounds_expr = F.percentile_approx(column, fractions, PERCENTILE_ACCURACY)
    bounds = stable(
        non_null_rows.groupBy(*group_keys).agg(
            F.count("*").alias("_total"), bounds_expr.alias("_bounds")
        )
    )

    clamped = F.greatest(
        F.col("_bounds")[0], F.least(column, F.col("_bounds")[1])
    ).alias(column)
    counts = stable(
        lookup(non_null_rows, bounds, group_keys, row_key, "inner")
        .groupBy(*group_keys, "_total", clamped)
        .count()
    )
    ranked = (
        in_order(counts, group_keys, column).annotate(_rank=running_sum("count")).rows
    )
    return (
        ranked.where(f"_rank * 100 >= _total * {percentile}")
        .groupBy(*group_keys)
        .agg(F.min(column).alias(column))
    )
