"""Test that results and row counts are unchanged when shuffle output is lost, as happens on executor failure."""

import pytest

from strata.queries import histories, loads, merges
from tests.support import assert_equals_sql, losing_shuffle_output


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (loads.daily_load, loads.DAILY_LOAD_SQL),
        (merges.assign_order_keys, merges.ASSIGN_ORDER_KEYS_SQL),
        (histories.order_history_backfill, histories.ORDER_HISTORY_BACKFILL_SQL),
    ],
    ids=["counted writes", "consecutive keys", "sliced windows"],
)
def test_result_is_unchanged_after_shuffle_output_loss(
    large, odd_export, query, statement
):
    with losing_shuffle_output(large):
        assert_equals_sql(query(large, odd_export), odd_export, statement)
