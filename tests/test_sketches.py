"""Tests that approximate aggregates stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from random import Random

import pytest

from strata.operators.frames import from_rows
from strata.operators.sketches import exact_percentile
from strata.plans.profiles import AMOUNT_PERCENTILES, CARDINALITY_COLUMNS, JOIN_COLUMNS
from strata.queries.profiles import (
    approx_amount_quantiles,
    approx_distinct_profile,
    approx_hot_keys,
)
from tests.support import to_multiset, connect_duckdb


@pytest.fixture(params=["usual", "odd", "empty"])
def export(request, exports, odd_export, empty_export):
    return {"usual": exports / "sf0.1", "odd": odd_export, "empty": empty_export}[
        request.param
    ]


def value_counts(export, columns_by_table):
    with connect_duckdb(export) as connection:
        count_query = (
            "SELECT {1}::VARCHAR, count(*) FROM {0} WHERE {1} IS NOT NULL GROUP BY ALL"
        )
        return {
            f"{table}.{column}": Counter(
                dict(connection.execute(count_query.format(table, column)).fetchall())
            )
            for table, columns in columns_by_table.items()
            for column in columns
        }


def test_distinct_counts_are_within_five_percent(spark, export):
    exact_counts = value_counts(export, CARDINALITY_COLUMNS)
    estimates = approx_distinct_profile(spark, export).collect()
    assert sorted(row.column_name for row in estimates) == sorted(exact_counts)
    for column, non_null_count, estimate in estimates:
        assert non_null_count == exact_counts[column].total()
        assert estimate == pytest.approx(
            len(exact_counts[column]), rel=0.05, abs=2 if non_null_count else 0
        )


def test_hot_keys_include_two_percent_frequency_and_exclude_below_one_percent(
    spark, export
):
    exact_counts = value_counts(export, JOIN_COLUMNS)
    hot_keys = approx_hot_keys(spark, export).collect()
    for column, counts in exact_counts.items():
        row_count, estimates = counts.total(), {
            row.key_value: row for row in hot_keys if row.column_name == column
        }
        assert {
            value for value, count in counts.items() if count >= 0.02 * row_count
        } <= estimates.keys()
        for value, estimate in estimates.items():
            assert estimate.filled_rows == row_count
            assert (
                abs(estimate.approx_rows - counts[value])
                <= 0.01 * row_count
                <= counts[value]
            )


def test_quantiles_are_input_values_within_one_percent_rank_error(spark, export):
    with connect_duckdb(export) as connection:
        monthly_query = """SELECT date_trunc('month', order_date)::DATE, list(total_amount ORDER BY total_amount)
            FROM shop_orders WHERE order_date IS NOT NULL AND total_amount IS NOT NULL GROUP BY 1"""
        monthly_amounts = dict(connection.execute(monthly_query).fetchall())
    estimates = approx_amount_quantiles(spark, export).collect()
    assert to_multiset(row[:2] for row in estimates) == to_multiset(
        (month, pct) for month in monthly_amounts for pct in AMOUNT_PERCENTILES
    )
    for month, percent, count, amount in estimates:
        min_rank = bisect_left(monthly_amounts[month], amount) + 1
        max_rank = bisect_right(monthly_amounts[month], amount)
        assert count == len(monthly_amounts[month]) and min_rank <= max_rank
        assert (
            min_rank - count / 100 - 1
            <= count * percent / 100
            <= max_rank + count / 100 + 1
        )


@pytest.mark.parametrize("percent", [1, 50, 99, 100])
def test_exact_percentile_matches_nearest_rank(large, percent):
    rng = Random(percent)
    groups = {
        "spread": [rng.lognormvariate(0, 3) for _ in range(20_001)],
        "tied": [float(rng.randrange(3)) for _ in range(5000)],
        "single": [-1.5],
    }
    rows = [(name, value) for name, group in groups.items() for value in (*group, None)]
    result_df = exact_percentile(
        from_rows(large, rows, "name string, value double"),
        "name",
        "value",
        percent,
        "value",
    )
    expected = (
        (name, sorted(group)[math.ceil(len(group) * percent / 100) - 1])
        for name, group in groups.items()
    )
    assert to_multiset(result_df) == to_multiset(expected)
