"""Data quality checks for a version history and its source change log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.logic import is_distinct_from, first_matching_label
from strata.operators.ordered import following, in_order, max_before, previous
from strata.operators.profile import aggregate_per_column


def count_history_violations(history: DataFrame, key: str) -> DataFrame:
    """Count the total, open, null-start, empty and overlapping versions of each key.

    A version is valid if it has a non-null start before its end. It overlaps if an earlier valid
    version ends after its start or the next one starts before its end, so no self-join is needed.
    """
    start = F.col("valid_from")
    end = F.col("valid_to")
    is_valid = start.isNotNull() & (end.isNull() | (end > start))
    # Make a null end sort after every timestamp.
    end_bound = F.struct(end.isNull().alias("forever"), end.alias("until"))

    # A key's invalid versions are grouped under a null start, which sorts first and has no end bound.
    with_start = history.withColumn("_start", F.when(is_valid, start))
    per_start = in_order(with_start, key, "_start").per_position(
        versions=F.count("*"),
        open_versions=F.count_if(end.isNull()),
        null_starts=F.count_if(start.isNull()),
        empty_versions=F.count_if(end <= start),
        _reach=F.max(F.when(is_valid, end_bound)),
    )
    with_bounds = per_start.annotate(
        _earlier_reach=max_before("_reach"), _next_start=following("_start")
    ).rows
    overlaps = F.expr(
        """_start IS NOT NULL AND (
            versions > 1
            OR _earlier_reach.forever OR _earlier_reach.until > _start
            OR (_next_start IS NOT NULL AND (_reach.forever OR _reach.until > _next_start)))"""
    )
    count_columns = ("versions", "open_versions", "null_starts", "empty_versions")
    return with_bounds.groupBy(key).agg(
        *(F.sum(name).alias(name) for name in count_columns),
        F.sum(F.when(overlaps, F.col("versions")).otherwise(0)).alias(
            "overlapping_versions"
        ),
    )


def find_invalid_keys(history: DataFrame, key: str) -> DataFrame:
    """Filter :func:`count_history_violations` to keys with a violation or without exactly one open version."""
    is_invalid = (
        "open_versions != 1 OR null_starts + empty_versions + overlapping_versions > 0"
    )
    return count_history_violations(history, key).where(is_invalid)


def find_ignored_writes(
    states: DataFrame,
    key: str,
    position: str,
    change_column: str,
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Return the change log records that would not create a version in a timestamp-based history.

    ``reason`` is ``null_time``, ``same_time`` or ``older_time``, relative to ``newest_before``.
    ``content_changed`` indicates whether a change to ``tracked_columns`` is lost. A record with a null
    ``position`` is the key's initial state and is never reported.
    """
    change_time = F.col(change_column)
    values = F.struct(*tracked_columns)
    writes = in_order(states, key, position).one_per_position()
    with_previous = writes.annotate(
        newest_before=max_before(change_time), _before=previous(values)
    ).rows
    reason = first_matching_label(
        {
            "null_time": change_time.isNull(),
            "same_time": change_time == F.col("newest_before"),
            "older_time": change_time < F.col("newest_before"),
        }
    )
    return (
        with_previous.withColumns(
            {"reason": reason, "content_changed": is_distinct_from(values, "_before")}
        )
        .where(F.col(position).isNotNull() & F.col("reason").isNotNull())
        .drop("_before")
    )


def count_column_changes(
    states: DataFrame, key: str, position: str, columns: Sequence[str]
) -> DataFrame:
    """For each column, count all updates and those that changed its value, set it to null or filled in a null."""
    updates = (
        in_order(states, key, position)
        .one_per_position()
        .annotate(_before=previous(F.struct(*columns)))
        .rows
    )
    return aggregate_per_column(
        updates.where("_before IS NOT NULL"),
        columns,
        updates="count(*)",
        changed="count_if(NOT {column} <=> _before.{column})",
        became_null="count_if({column} IS NULL AND _before.{column} IS NOT NULL)",
        became_filled="count_if({column} IS NOT NULL AND _before.{column} IS NULL)",
    )
