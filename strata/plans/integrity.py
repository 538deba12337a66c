"""Uniqueness and referential integrity checks."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.constraints import flag_known_keys, find_orphans, repeated_keys
from strata.operators.frames import with_label_columns, union_all
from strata.operators.skew import lookup
from strata.runtime.scratch import stable
from strata.runtime.session import run_concurrently
from strata.sources.base import Source
from strata.sources.export import Export
from strata.sources.shop import (
    ADDRESSES,
    CHANGE_ID,
    FOREIGN_KEYS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    SHIPPING,
    USERS,
    ForeignKey,
)

# (table, column) pairs expected to be unique: primary keys, change ids and columns that are one-to-one with an order.
UNIQUE_COLUMNS = (
    *(
        (table.name, table.key)
        for table in (USERS, ADDRESSES, ORDERS, ORDER_ITEMS, PAYMENTS, SHIPPING)
    ),
    *((table.log, CHANGE_ID) for table in (USERS, ORDERS, SHIPPING)),
    (PAYMENTS.name, ORDERS.key),
    (SHIPPING.name, ORDERS.key),
    (SHIPPING.name, "tracking_number"),
)


def find_unique_violations(export: Export) -> DataFrame:
    """Return the duplicate non-null values in each of the ``UNIQUE_COLUMNS``, cast to string."""

    def find_column_duplicates(table: str, column: str) -> DataFrame:
        duplicates = repeated_keys(export.read(table), column)
        violations = duplicates.select(
            F.col(column).cast("string").alias("key_value"), "row_count"
        )
        return with_label_columns(violations, table_name=table, column_name=column)

    return union_all(
        run_concurrently(
            export.spark,
            (partial(find_column_duplicates, *pair) for pair in UNIQUE_COLUMNS),
        )
    )


def with_parent(source: Source, link: ForeignKey) -> DataFrame:
    """Left join child rows to their parent, adding ``parent_<name>`` columns and ``has_parent`` (true or null)."""
    columns = (f"{name} AS parent_{name}" for name in link.parent.columns)
    parents = source[link.parent].selectExpr(
        link.column, *columns, "true AS has_parent"
    )
    return lookup(
        source[link.table],
        parents,
        link.column,
        link.table.key,
        keys_like=source.keys_like(link.table),
    )


def find_orphan_records(export: Export) -> DataFrame:
    """Find orphan rows for every foreign key. ``arrives_later`` is true if the key is in the parent's change log."""

    def find_fk_violations(link: ForeignKey) -> DataFrame:
        children = export[link.table].select(link.table.key, link.column)
        orphans = find_orphans(
            children,
            link.column,
            export[link.parent].select(link.column),
            link.table.key,
        )
        if link.parent.log:
            logged_keys = export.log(link.parent).select(link.column).distinct()
            orphans = flag_known_keys(
                stable(orphans),
                link.column,
                logged_keys,
                link.table.key,
                "arrives_later",
            )
        else:
            orphans = orphans.withColumn("arrives_later", F.lit(False))
        violations = orphans.select(
            F.col(link.table.key).cast("string").alias("row_key"),
            F.col(link.column).cast("string").alias("missing_value"),
            "arrives_later",
        )
        return with_label_columns(
            violations, table_name=link.table.name, column_name=link.column
        )

    return union_all(
        run_concurrently(
            export.spark, (partial(find_fk_violations, link) for link in FOREIGN_KEYS)
        )
    )
