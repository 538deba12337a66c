"""Tests that the models outperform their baselines on held-out data without leaking test labels into training."""

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.functions.text import matches_label
from strata.lake.layout import Lake
from strata.plans.models import (
    EVALUATION_KEY,
    estimate_shipping_costs,
    score_cancel_risk,
)
from strata.queries.analysis import TEST_FROM, order_cancel_risk, shipping_cost_estimate
from strata.sources.base import DataFrameSource
from strata.sources.export import Export
from strata.sources.shop import ORDERS, SHIPPING
from tests.odd_shop import ROW_COUNTS, write_export
from tests.support import to_multiset


def override_tables(export, **overrides):
    return DataFrameSource(
        export.spark, {name: export.read(name) for name in export.tables} | overrides
    )


def read_scores(table):
    return {key: score for key, _role, score, _label in table.read().collect()}


def test_shipping_cost_model_beats_median_baseline_without_label_leakage(
    spark, lake, exports
):
    export = Export(spark, exports / "sf0.01")
    estimates = lake.mart("estimates")
    evaluation = estimate_shipping_costs(export, estimates, TEST_FROM)
    test_df = estimates.read().where("data_role = 'test'")
    absolute_errors = [
        abs(row.estimated_cost - row.shipping_cost) for row in test_df.collect()
    ]
    assert evaluation.model == pytest.approx(
        sum(absolute_errors) / len(absolute_errors)
    )
    assert evaluation.model <= 0.6 * evaluation.baseline

    original_scores = read_scores(estimates)
    shipping_with_role_df = export[SHIPPING].join(
        test_df.select("shipping_id", "data_role"), "shipping_id", "left"
    )
    perturbed_df = shipping_with_role_df.withColumn(
        "shipping_cost", F.expr("if(data_role = 'test', 1, shipping_cost)")
    ).drop("data_role")
    estimate_shipping_costs(
        override_tables(export, shipping=perturbed_df), estimates, TEST_FROM
    )
    assert read_scores(estimates) == pytest.approx(original_scores, rel=1e-5)


def test_cancel_risk_model_meets_auc_threshold_without_label_leakage(
    spark, lake, exports
):
    export = Export(spark, exports / "sf0.01")
    risks = lake.mart("risks")
    evaluation = score_cancel_risk(export, risks, TEST_FROM)
    test_rows = risks.read().where("data_role = 'test'").collect()
    cancelled_scores, completed_scores = (
        [row.cancel_risk for row in test_rows if row.cancelled == label]
        for label in (1, 0)
    )
    concordant_pairs = sum(
        (pos > neg) + (pos == neg) / 2
        for pos in cancelled_scores
        for neg in completed_scores
    )
    assert evaluation.model == pytest.approx(
        concordant_pairs / len(cancelled_scores) / len(completed_scores), abs=0.005
    )
    assert evaluation.model >= 0.68

    original_scores = read_scores(risks)
    is_test_row = F.expr(f"order_date >= TIMESTAMP_NTZ '{TEST_FROM}'")
    flipped_status = (
        F.when(is_test_row & matches_label("order_status", "completed"), "Cancelled")
        .when(is_test_row & matches_label("order_status", "cancelled"), "Completed")
        .otherwise(F.col("order_status"))
    )
    score_cancel_risk(
        override_tables(
            export,
            shop_orders=export[ORDERS].withColumn("order_status", flipped_status),
        ),
        risks,
        TEST_FROM,
    )
    assert read_scores(risks) == pytest.approx(original_scores, abs=1e-6)


def test_models_return_valid_scores_for_all_edge_case_rows(large, odd_export):
    costs = [
        row.estimated_cost
        for row in shipping_cost_estimate(large, odd_export).collect()
    ]
    assert len(costs) == ROW_COUNTS["shipping"] and all(
        math.isfinite(cost) and cost >= 0 for cost in costs
    )
    risks = [row.cancel_risk for row in order_cancel_risk(large, odd_export).collect()]
    assert len(risks) == ROW_COUNTS["shop_orders"] and all(
        0 <= risk <= 1 for risk in risks
    )


def test_models_handle_empty_training_set(spark, tmp_path):
    export = write_export(
        tmp_path,
        {"shipping": [dict(shipping_id=1)], "shop_orders": [dict(order_id="a")]},
    )
    assert to_multiset(shipping_cost_estimate(spark, export)) == to_multiset(
        [(1, "fill", None)]
    )
    assert to_multiset(order_cancel_risk(spark, export)) == to_multiset(
        [("a", "score", 0.5)]
    )


@pytest.mark.parametrize(
    ("costs", "statuses"),
    [([20], ["Completed"]), ([10, 30], ["Completed", "Cancelled"])],
)
def test_models_handle_minimal_training_set(spark, tmp_path, costs, statuses):
    rows = {
        "shipping": [
            dict(shipping_id=cost, shipping_cost=Decimal(cost)) for cost in costs
        ],
        "shop_orders": [
            dict(order_id=status, order_status=status) for status in statuses
        ],
    }
    export = write_export(tmp_path, rows)
    assert all(
        row.estimated_cost == pytest.approx(20)
        for row in shipping_cost_estimate(spark, export).collect()
    )
    assert all(
        0 < row.cancel_risk < 1 for row in order_cancel_risk(spark, export).collect()
    )


def test_cancel_risk_model_handles_perfectly_separable_classes(spark, tmp_path):
    statuses = ["Cancelled", *["Completed"] * 500]
    orders = [
        dict(
            order_id=str(n),
            order_status=status,
            address_id=n or None,
            total_amount=Decimal(10 + n if n else 10**15),
        )
        for n, status in enumerate(statuses)
    ]
    predictions = order_cancel_risk(
        spark, write_export(tmp_path, {"shop_orders": orders})
    ).collect()
    risks = {row.order_id: row.cancel_risk for row in predictions}
    cancelled_order_risk = risks.pop("0")
    assert all(0 <= risk < cancelled_order_risk <= 1 for risk in risks.values())


def test_shipping_cost_model_fits_per_province_effects_at_high_cardinality(
    large, tmp_path
):
    province_count = 6000
    rows = {"shop_orders": [], "shipping": []}
    rows["user_addresses"] = [
        dict(address_id=n, province=f"province {n}") for n in range(province_count)
    ]
    for n in range(3 * province_count):
        order_date = TEST_FROM if n < province_count else None
        rows["shop_orders"].append(
            dict(order_id=str(n), address_id=n % province_count, order_date=order_date)
        )
        rows["shipping"].append(
            dict(
                shipping_id=n,
                order_id=str(n),
                shipping_cost=Decimal(n % province_count),
            )
        )
    estimates = Lake(large, tmp_path / "lake").mart("estimates")
    evaluation = estimate_shipping_costs(
        Export(large, write_export(tmp_path, rows)), estimates, TEST_FROM
    )
    assert evaluation.model <= 0.6 * evaluation.baseline
    assert len(set(read_scores(estimates).values())) == province_count
    assert estimates.version().marks[EVALUATION_KEY] == vars(evaluation)
