"""Tests for the scans and shuffle counts in physical plans when tables are too large to broadcast."""

import re

import pytest

from strata.queries import amounts, cleaning, histories, merges, quality
from tests.support import get_physical_plan, create_session


@pytest.mark.parametrize(
    ("query", "tables", "shuffles"),
    [
        (cleaning.phone_normalise, ["users"], 0),
        (amounts.duplicate_order_lines, ["order_items"], 1),
        (merges.latest_order_rows, ["order_changes", "shop_orders"], 1),
        (
            histories.shipment_change_order_state,
            ["order_changes", "shipping_changes", "shop_orders"],
            1,
        ),
        (histories.order_status_transitions, ["order_changes", "shop_orders"], 2),
        (quality.shipping_rule_check, ["shipping", "shop_orders"], 2),
        (quality.order_fulfilment_check, ["payments", "shipping", "shop_orders"], 3),
        (amounts.reconcile_order_totals, ["order_items", "shipping", "shop_orders"], 3),
    ],
)
def test_plan_scans_each_table_once_with_expected_shuffle_count(
    spark, exports, query, tables, shuffles
):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "999",
    }
    plan = get_physical_plan(query(create_session(spark, conf), exports / "sf0.001"))
    assert sorted(re.findall(r"(\w+)\.parquet", plan)) == tables
    assert plan.count("Exchange") == shuffles
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan)
