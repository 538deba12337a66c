"""Exact decimal amounts and sums with explicit null handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.logic import as_column

TOTAL_TYPE = "decimal(38,2)"


def line_amount(price: Column | str = "unit_price_at_purchase") -> Column:
    """Return quantity times price, or null if either is null."""
    return (F.col("quantity") * as_column(price)).cast(TOTAL_TYPE)


def zero_if_null(amount: Column | str) -> Column:
    return F.coalesce(amount, F.lit(0))


def sum_nulls_as_zero(amount: Column | str) -> Column:
    """Sum the amounts, treating nulls as 0."""
    return zero_if_null(F.sum(amount)).cast(TOTAL_TYPE)


def sum_propagating_nulls(amount: Column | str) -> Column:
    """Sum the amounts, returning null if any amount is null."""
    return F.when(F.count(amount) == F.count("*"), F.sum(amount)).cast(TOTAL_TYPE)
