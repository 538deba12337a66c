"""Exact column profiling. Frequent values are pre-aggregated before the shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.logic import is_distinct_from, first_matching_label
from strata.functions.text import clean_text, truncate_text, sentence_case
from strata.operators.skew import aggregate_with_skew_handling


def long_form(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the given string columns into ``column_name`` and ``value`` pairs."""
    return rows.unpivot([], list(columns), "column_name", "value")


def aggregate_per_column(
    rows: DataFrame, columns: Iterable[str], **aggregates: str
) -> DataFrame:
    """Return one row per ``column_name``, even for empty input. Aggregates are SQL templates using ``{column}``."""

    def build_struct_sql(name: str) -> str:
        fields = (
            f"{template.format(column=f'`{name}`')} AS {alias}"
            for alias, template in aggregates.items()
        )
        return f"struct('{name}' AS column_name, {', '.join(fields)})"

    return rows.selectExpr(
        f"array({', '.join(map(build_struct_sql, columns))}) AS columns"
    ).select(F.inline("columns"))


def count_nulls(rows: DataFrame) -> DataFrame:
    """Return the row count, null count and null fraction for each column."""
    counts = aggregate_per_column(
        rows,
        rows.columns,
        row_count="count(*)",
        null_count="count(*) - count({column})",
    )
    return counts.withColumn("null_share", F.try_divide("null_count", "row_count"))


def count_clean_values(values: DataFrame) -> DataFrame:
    """Count the rows, raw spellings and rewritten rows per cleaned value in :func:`long_form` output."""
    value_counts = (
        values.groupBy("column_name", "value")
        .count()
        .withColumn("clean_value", clean_text("value"))
    )
    return value_counts.groupBy("column_name", "clean_value").agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("spellings"),
        _count_rows_where(is_distinct_from("value", "clean_value")).alias(
            "rewritten_rows"
        ),
    )


def count_dirty_values(values: DataFrame) -> DataFrame:
    """Count :func:`long_form` rows per column by first matching category: null, blank, padded, recased or clean.

    ``dirty_rows`` counts the non-null values that cleaning would change.
    """
    value, trimmed = F.col("value"), F.trim("value")
    defects = {
        "null": value.isNull(),
        "blank": trimmed == "",
        "padded": trimmed != value,
        "recased": sentence_case(value) != value,
    }
    value_counts = (
        values.groupBy("column_name", "value")
        .count()
        .withColumn("defect", first_matching_label(defects, "clean"))
    )
    return value_counts.groupBy("column_name").agg(
        *(
            _count_rows_where(F.col("defect") == name).alias(f"{name}_rows")
            for name in (*defects, "clean")
        ),
        _count_rows_where(sentence_case(trimmed) != value).alias("dirty_rows"),
    )


def measure_truncation(values: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Count the shortened rows and collisions from truncating ``value``, per ``column_no`` (an index into ``widths``).

    An optional ``count`` column is used as the row weight. Values are shuffled by their truncated prefix,
    so a single shuffle yields the distinct counts both before and after truncation.
    """
    length = F.length("value")
    width = F.lit(list(widths))[F.col("column_no")]
    weight = F.col("count") if "count" in values.columns else F.lit(1)
    prefix_keys = ["column_no", "start"]
    value_keys = ["column_no", "start", "value"]

    def count_by_value(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*value_keys).agg(F.sum(weight).alias("count"))

    def aggregate_by_prefix(value_counts: DataFrame) -> DataFrame:
        return value_counts.groupBy(*prefix_keys).agg(
            F.max(length).alias("longest"),
            _count_rows_where(length > width).alias("rows_cut"),
            F.count("*").alias("whole_values"),
        )

    prefix_stats = aggregate_with_skew_handling(
        values.where("value IS NOT NULL").withColumn(
            "start", truncate_text("value", width)
        ),
        prefix_keys,
        lambda rows: aggregate_by_prefix(count_by_value(rows)),
        of_hot=lambda rows: aggregate_by_prefix(
            aggregate_with_skew_handling(rows, value_keys, count_by_value)
        ),
    )
    return prefix_stats.groupBy("column_no").agg(
        F.max("longest").alias("max_length"),
        F.sum("rows_cut").alias("rows_cut"),
        F.sum("whole_values").alias("distinct_values"),
        F.count("*").alias("distinct_after_cut"),
        F.expr("sum(if(whole_values > 1, whole_values, 0))").alias("colliding_values"),
    )


def _count_rows_where(condition: Column) -> Column:
    """Count the source rows matching the condition by summing the pre-aggregated ``count`` column."""
    return F.sum(F.when(condition, F.col("count")).otherwise(0))
