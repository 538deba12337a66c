"""Null-safe comparisons and conditional labels. A null condition is treated as false."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_distinct_from(left: Column | str, right: Column | str) -> Column:
    """Test for null-safe inequality: null equals null and differs from every other value."""
    return ~F.equal_null(left, right)


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the first label whose condition is true."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in conditions.items()),
        F.lit(otherwise),
    )


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in the given order."""
    labels = F.array(
        *(F.when(condition, label) for label, condition in conditions.items())
    )
    return F.array_compact(labels).cast("array<string>")
