"""Profile source tables: row counts, nulls, label variants, column widths and distributions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from strata.functions.text import clean_text
from strata.functions.times import truncate_to_month
from strata.operators import profile, sketches
from strata.operators.frames import from_rows, with_label_columns, union_all
from strata.plans.silver import LABEL_WIDTH, TRACKING_NUMBER_WIDTH
from strata.runtime.scratch import stage
from strata.sources.base import Source
from strata.sources.shop import (
    LABEL_COLUMNS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    SHIPPING,
    UPDATED_AT,
    USERS,
    SourceTable,
)

# Column widths for a fixed-width copy of silver. Silver itself only truncates descriptive text.
DECLARED_WIDTHS = {
    ORDERS: {
        "user_id": 5,
        "order_id": 20,
        "address_id": 255,
        "order_status": LABEL_WIDTH,
    },
    ORDER_ITEMS: {"item_id": 5, "order_id": 15, "product_id": 5},
    SHIPPING: {
        "shipping_id": 5,
        "order_id": 20,
        "courier_name": LABEL_WIDTH,
        "tracking_number": TRACKING_NUMBER_WIDTH,
        "shipping_status": LABEL_WIDTH,
    },
}

# Columns whose cardinality shows whether a load lost or collapsed keys.
CARDINALITY_COLUMNS = {
    USERS.name: ("email", "phone_number"),
    ORDERS.name: ("user_id", "address_id", "order_status"),
    ORDER_ITEMS.name: ("order_id", "product_id"),
    PAYMENTS.name: ("order_id",),
    SHIPPING.name: ("order_id", "tracking_number"),
}

# Join and merge keys of the large tables.
JOIN_COLUMNS = {
    ORDER_ITEMS.name: ("product_id", "order_id"),
    ORDERS.name: ("user_id", "address_id"),
    ORDERS.log: ("order_id",),
}
# Allowing for sketch error, this threshold catches every key with at least 2% of the rows and none with under 1%.
HOT_KEY_MIN_SHARE = 0.015

AMOUNT_PERCENTILES = (1, 25, 50, 75, 99)


def profile_tables(source: Source) -> DataFrame:
    """Return each table's row count, maximum integer key (0 if empty) and latest change timestamp."""

    def profile_table(table: SourceTable) -> DataFrame:
        has_integer_key = isinstance(table.columns[table.key], IntegralType)
        max_key = f"coalesce(max({table.key}), 0)" if has_integer_key else "NULL"
        max_time = f"max({UPDATED_AT})" if UPDATED_AT in table.columns else "NULL"
        stats_df = source[table].selectExpr(
            "count(*) AS row_count",
            "count(*) = 0 AS is_empty",
            f"CAST({max_key} AS bigint) AS max_key",
            f"CAST({max_time} AS timestamp_ntz) AS max_updated_at",
        )
        return with_label_columns(stats_df, table_name=table.name)

    return union_all(map(profile_table, source.tables.values()))


def profile_nulls(source: Source) -> DataFrame:
    """Return the null count and null rate for every column of every table."""
    return union_all(
        with_label_columns(profile.count_nulls(source.read(name)), table_name=name)
        for name in source.tables
    )


def profile_clean_labels(source: Source) -> DataFrame:
    """Count the rows and raw variants that map to each cleaned value of each label column."""
    return profile.count_clean_values(_unpivot_labels(source))


def profile_dirty_labels(source: Source) -> DataFrame:
    """Count the null, blank, padded, inconsistently cased and clean rows in each label column."""
    column_names = [
        (f"{table}.{column}",)
        for table, columns in LABEL_COLUMNS.items()
        for column in columns
    ]
    counts_df = profile.count_dirty_values(_unpivot_labels(source))
    all_counts_df = (
        from_rows(source.spark, column_names, "column_name string")
        .join(counts_df, "column_name", "left")
        .fillna(0)
    )
    dirty_share = F.expr(
        "try_divide(dirty_rows, blank_rows + padded_rows + recased_rows + clean_rows)"
    )
    return all_counts_df.withColumn("dirty_share", dirty_share).drop("dirty_rows")


def profile_truncation(
    source: Source, widths: Mapping[SourceTable, Mapping[str, int]] = DECLARED_WIDTHS
) -> DataFrame:
    """Count the values that each column's width would truncate, and the resulting collisions."""
    columns = [
        (table.name, name, width)
        for table in widths
        for name, width in widths[table].items()
    ]
    table_dfs = {
        table: source[table].select(*widths[table]) for table in widths if widths[table]
    }
    if source.is_remote:
        # Columns are read one at a time, so stage the tables to avoid a database scan per column.
        table_dfs = {table: stage(df) for table, df in table_dfs.items()}

    def select_column_values(table: SourceTable, name: str) -> DataFrame:
        column_no = F.lit(columns.index((table.name, name, widths[table][name]))).alias(
            "column_no"
        )
        if name in LABEL_COLUMNS.get(table.name, ()):
            return (
                table_dfs[table]
                .groupBy(name)
                .count()
                .select(column_no, clean_text(name).alias("value"), "count")
            )
        return table_dfs[table].select(
            column_no,
            F.col(name).cast("string").alias("value"),
            F.lit(1).alias("count"),
        )

    values_df = union_all(
        select_column_values(table, name) for table in widths for name in widths[table]
    )
    truncation_df = profile.measure_truncation(
        values_df, [width for _, _, width in columns]
    )
    indexed_columns = [(column_no, *column) for column_no, column in enumerate(columns)]
    widths_df = from_rows(
        source.spark,
        indexed_columns,
        "column_no int, table_name string, column_name string, width int",
    )
    count_columns = [
        "rows_cut",
        "distinct_values",
        "distinct_after_cut",
        "colliding_values",
    ]
    return (
        widths_df.join(truncation_df, "column_no", "left")
        .drop("column_no")
        .fillna(0, count_columns)
    )


def estimate_distinct_counts(source: Source) -> DataFrame:
    """Return approximate distinct counts for the ``CARDINALITY_COLUMNS``."""
    return _profile_across_tables(
        source, CARDINALITY_COLUMNS, sketches.distinct_estimates
    )


def profile_hot_keys(source: Source) -> DataFrame:
    """Return the values of the ``JOIN_COLUMNS`` that account for a large share of their table's rows."""
    return _profile_across_tables(
        source,
        JOIN_COLUMNS,
        lambda df, columns: sketches.find_frequent_values(
            df, columns, HOT_KEY_MIN_SHARE
        ),
    )


def estimate_monthly_amount_percentiles(source: Source) -> DataFrame:
    """Return approximate percentiles of non-null order totals by month."""
    orders_df = source[ORDERS].select(
        truncate_to_month("order_date").alias("order_month"),
        F.col("total_amount").alias("amount"),
    )
    percentiles_df = sketches.approximate_percentiles(
        orders_df.dropna(), "order_month", "amount", AMOUNT_PERCENTILES
    )
    return percentiles_df.selectExpr(
        "order_month", "pct", "row_count AS order_count", "amount"
    )


def _unpivot_labels(source: Source) -> DataFrame:
    return _profile_across_tables(source, LABEL_COLUMNS, profile.long_form)


def _profile_across_tables(
    source: Source,
    columns_by_table: Mapping[str, Sequence[str]],
    profiler: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    """Apply ``profiler`` to each table and union the results, qualifying ``column_name`` as ``table.column``."""
    return union_all(
        profiler(source.read(table), columns).withColumn(
            "column_name", F.concat(F.lit(f"{table}."), "column_name")
        )
        for table, columns in columns_by_table.items()
    )
