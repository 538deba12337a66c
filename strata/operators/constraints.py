"""Checks for unique-key and foreign-key constraints, which a data lake does not enforce."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.frames import Keys, as_column_names
from strata.operators.skew import aggregate_with_skew_handling, lookup, with_group_stats


def repeated_keys(rows: DataFrame, keys: Keys, is_bucketed: bool = False) -> DataFrame:
    """Return duplicate keys with their ``row_count``, ignoring keys that contain a null.

    Set ``is_bucketed`` if the input is bucketed by these keys, to count within the existing buckets.
    """
    keys = as_column_names(keys)

    def count_duplicates(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*keys)
            .agg(F.count("*").alias("row_count"))
            .where("row_count > 1")
        )

    non_null_rows = rows.dropna(subset=keys)
    return (
        count_duplicates(non_null_rows)
        if is_bucketed
        else aggregate_with_skew_handling(non_null_rows, keys, count_duplicates)
    )


def find_orphans(
    children: DataFrame, column: str, parent_keys: DataFrame, row_key: Keys
) -> DataFrame:
    """Return child rows whose non-null foreign key ``column`` is not in ``parent_keys``, which must be unique."""
    return lookup(
        children.dropna(subset=[column]),
        parent_keys.toDF(column),
        column,
        row_key,
        "left_anti",
    )


def flag_known_keys(
    rows: DataFrame,
    column: str,
    known_keys: DataFrame,
    row_key: Keys,
    flag: str,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean ``flag`` column indicating whether ``column`` is in ``known_keys``, which must be unique."""
    flagged_keys = known_keys.toDF(column).withColumn(flag, F.lit(True))
    return lookup(rows, flagged_keys, column, row_key, keys_like=keys_like).withColumn(
        flag, F.isnotnull(flag)
    )


def flag_duplicates(
    rows: DataFrame, row_key: str, owner_column: str, content_columns: Keys = ()
) -> DataFrame:
    """Flag duplicate records stored under different values of ``row_key``.

    Duplicates match on ``owner_column`` and, using null-safe equality, on ``content_columns``. A row
    with a null owner is never a duplicate. Adds the group's size (``copies``), its minimum key
    (``first_key``) and whether the row's key differs from that minimum (``is_repeat``).
    """
    null_owners_split = rows.withColumn(
        "_unowned", F.when(F.isnull(owner_column), F.col(row_key))
    )
    group_keys = [owner_column, *as_column_names(content_columns), "_unowned"]
    with_counts = with_group_stats(
        null_owners_split, group_keys, copies=F.count("*"), first_key=F.min(row_key)
    )
    return with_counts.drop("_unowned").withColumn(
        "is_repeat", F.col(row_key) != F.col("first_key")
    )


def exceeds_max_lengths(max_lengths: Mapping[str, int]) -> Column:
    """Return a condition that is true if any of the string columns exceeds its maximum length."""
    return reduce(
        or_,
        (F.length(name) > limit for name, limit in max_lengths.items()),
        F.lit(False),
    )
