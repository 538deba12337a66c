"""Linear models for imputing shipping costs and scoring order cancellation risk.

Both train on orders before a cutoff date and are tested on later ones. Features are deliberately
coarse, so any number of rows aggregates to a small table of weighted samples and the large tables
are read only once for training and once for scoring.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.logic import first_matching_label
from strata.functions.money import line_amount, zero_if_null
from strata.functions.text import normalise_for_comparison, matches_label
from strata.functions.times import (
    SECONDS_PER_DAY,
    seconds_between,
    timestamp_ntz_literal,
)
from strata.lake.table import Table
from strata.operators.frames import Keys
from strata.operators.skew import lookup
from strata.plans.totals import deduplicate_lines
from strata.runtime.scratch import StagingArea
from strata.sources.base import Source
from strata.sources.shop import (
    ADDRESSES,
    CANCELLED,
    COMPLETED,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SHIPPING,
    USERS,
)

log = logging.getLogger(__name__)

TRAIN, TEST = "train", "test"

# Table metadata key under which the model's evaluation is stored.
EVALUATION_KEY = "assessment"

REGULARISATION = 0.001
SHIPMENT_FEATURES = ("weight_band", "province", "courier")
FITTING_PASSES = 2
# Pseudo-count of zero-residual rows that shrinks each effect towards 0.
PRIOR_WEIGHT = 0.5


@dataclass(frozen=True)
class ModelEvaluation:
    """A test-set metric for a model and for a baseline that ignores all features. Undefined values are None."""

    metric: str
    model: float | None
    baseline: float | None


def estimate_shipping_costs(
    source: Source, output_table: Table, test_from: datetime
) -> ModelEvaluation:
    """Write each shipment's ``estimated_cost``, predicted from order weight, province and courier.

    ``data_role`` is ``fill`` where the cost is missing, otherwise ``train`` or ``test``.
    """
    with StagingArea() as staging:
        shipments = staging.stage(_build_shipment_features(source, test_from))
        median_cost = (
            shipments.where(F.col("data_role") == TRAIN)
            .agg(F.percentile_approx("label", 0.5))
            .first()[0]
        )
        estimates = _with_additive_estimate(
            shipments, SHIPPING.key, SHIPMENT_FEATURES, staging
        )
        cost = (
            F.when(F.col("estimate") < 0, 0.0)
            .otherwise(F.col("estimate"))
            .alias("estimated_cost")
        )
        predictions = staging.stable(
            estimates.select(
                SHIPPING.key, "data_role", cost, F.col("label").alias("shipping_cost")
            )
        )

        def mean_absolute_error(prediction: Column) -> Column:
            return F.avg(F.abs(F.col("shipping_cost") - prediction))

        test_df = predictions.where(F.col("data_role") == TEST)
        errors = test_df.agg(
            mean_absolute_error(F.col("estimated_cost")),
            mean_absolute_error(F.lit(median_cost)),
        ).first()
        return _stored(
            output_table, predictions, ModelEvaluation("mean absolute error", *errors)
        )


def score_cancel_risk(
    source: Source, output_table: Table, test_from: datetime
) -> ModelEvaluation:
    """Write each order's ``cancel_risk``, predicted from features available when the order is placed.

    ``data_role`` is ``score`` for orders that are neither completed nor cancelled, otherwise ``train`` or ``test``.
    """
    with StagingArea() as staging:
        orders = staging.stage(_build_order_features(source, test_from))
        samples = staging.stage(_build_weighted_samples(orders))
        class_counts = dict(samples.groupBy("label").sum("weight").collect())
        if len(class_counts) == 2:
            classifier = GeneralizedLinearRegression(
                family="binomial", weightCol="weight", regParam=REGULARISATION
            )
            risk = 1 / (1 + F.exp(-_fit_linear_expression(classifier, samples)))
        else:
            # A classifier needs both classes. Fall back to the Laplace-smoothed rate, which shrinks small samples towards 0.5.
            risk = F.lit(
                (class_counts.get(1.0, 0) + 1) / (sum(class_counts.values()) + 2)
            )
        columns = (
            ORDERS.key,
            "data_role",
            risk.alias("cancel_risk"),
            F.col("label").alias("cancelled"),
        )
        predictions = orders.select(*columns)

        test_df = (
            predictions.where(F.col("data_role") == TEST)
            .groupBy("cancel_risk", "cancelled")
            .count()
        )
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="cancel_risk", labelCol="cancelled", weightCol="count"
        )
        auc = (
            evaluator.evaluate(test_df)
            if test_df.select("cancelled").distinct().count() == 2
            else None
        )
        return _stored(
            output_table,
            predictions,
            ModelEvaluation("area under the ROC curve", auc, 0.5),
        )


def _with_additive_estimate(
    df: DataFrame, key: str, features: Sequence[str], staging: StagingArea
) -> DataFrame:
    """Add an ``estimate`` column: the mean training label plus an effect for each feature value.

    Uses backfitting, where each effect is the smoothed mean residual given the other features. Effects stay in
    DataFrames and are joined back, so features can have any cardinality. Unseen values have zero effect.
    """
    aggregates = (F.count("*").alias("weight"), F.sum("label").alias("total"))
    samples = staging.stage(
        df.where(F.col("data_role") == TRAIN).groupBy(*features).agg(*aggregates)
    )
    mean = F.lit(samples.agg(F.sum("total") / F.sum("weight")).first()[0]).cast(
        "double"
    )
    effects: dict[str, DataFrame] = {}

    def predict(input_df: DataFrame, row_key: Keys) -> DataFrame:
        joined = input_df.withColumn("estimate", mean)
        for feature, feature_effects in effects.items():
            joined = lookup(
                joined, feature_effects, feature, row_key, keys_like=input_df
            )
            joined = joined.withColumn(
                "estimate", F.col("estimate") + zero_if_null("effect")
            ).drop("effect")
        return joined

    mean_residual = F.sum(F.col("total") - F.col("weight") * F.col("estimate")) / (
        F.sum("weight") + PRIOR_WEIGHT
    )
    for feature in [*features] * FITTING_PASSES:
        effects.pop(feature, None)
        effects[feature] = staging.stage(
            predict(samples, features)
            .groupBy(feature)
            .agg(mean_residual.alias("effect"))
        )
    return predict(df, key)


def _build_shipment_features(source: Source, test_from: datetime) -> DataFrame:
    products = source[PRODUCTS].select(PRODUCTS.key, "weight_grams")
    lines = lookup(
        deduplicate_lines(source),
        products,
        PRODUCTS.key,
        ORDERS.key,
        keys_like=source[ORDER_ITEMS],
    )
    order_weights = lines.groupBy(ORDERS.key).agg(
        F.expr("sum(double(quantity) * weight_grams) AS grams")
    )
    provinces = source[ADDRESSES].select(ADDRESSES.key, "province")
    orders = lookup(source[ORDERS], provinces, ADDRESSES.key, ORDERS.key).join(
        order_weights, ORDERS.key, "left"
    )
    shipments = lookup(source[SHIPPING], orders, ORDERS.key, SHIPPING.key)
    feature_values = (
        _log_scale_bin(F.col("grams"), 3),
        normalise_for_comparison("province"),
        normalise_for_comparison("courier_name"),
    )
    return shipments.select(
        SHIPPING.key,
        _assign_data_split("fill", F.isnull("shipping_cost"), test_from),
        *(
            _encode_feature(name, value).alias(name)
            for name, value in zip(SHIPMENT_FEATURES, feature_values)
        ),
        F.col("shipping_cost").cast("double").alias("label"),
    )


def _build_order_features(source: Source, test_from: datetime) -> DataFrame:
    line_totals = (
        source[ORDER_ITEMS].groupBy(ORDERS.key).agg(F.sum(line_amount()).alias("goods"))
    )
    accounts = source[USERS].select(USERS.key, "created_at")
    orders = lookup(source[ORDERS], accounts, USERS.key, ORDERS.key).join(
        line_totals, ORDERS.key, "left"
    )

    is_cancelled = matches_label("order_status", CANCELLED)
    is_finished = is_cancelled | matches_label("order_status", COMPLETED)
    log_amount = F.coalesce(F.log2("total_amount"), F.log2("goods"))
    account_age_days = seconds_between("created_at", "order_date") / SECONDS_PER_DAY
    return orders.select(
        ORDERS.key,
        _assign_data_split("score", ~is_finished, test_from),
        _encode_features(
            time_of_day=F.expr("hour(order_date) DIV 3"),
            account_age=_log_scale_bin(account_age_days + 1, 1),
            has_address=F.isnotnull(ADDRESSES.key),
            has_amount=log_amount.isNotNull(),
        ),
        F.bround(zero_if_null(log_amount), 1).alias("magnitude"),
        F.when(is_finished, is_cancelled.cast("double")).alias("label"),
    )


def _assign_data_split(
    unlabelled_split: str, is_unlabelled: Column, test_from: datetime
) -> Column:
    conditions = {
        unlabelled_split: is_unlabelled,
        TEST: F.col("order_date") >= timestamp_ntz_literal(test_from),
    }
    return first_matching_label(conditions, otherwise=TRAIN).alias("data_role")


def _log_scale_bin(value: Column, bins_per_doubling: int) -> Column:
    """Return the value's bin index on a log2 scale, or null if the value is not positive."""
    return F.floor(F.log2(value) * bins_per_doubling)


def _encode_feature(name: str, value: Column) -> Column:
    """Encode a categorical feature as a token such as ``courier=post``. Null is treated as its own category."""
    return F.concat_ws("=", F.lit(name), value.cast("string"))


def _encode_features(**features: Column) -> Column:
    return F.array(
        *(_encode_feature(name, value) for name, value in features.items())
    ).alias("traits")


def _build_weighted_samples(features: DataFrame) -> DataFrame:
    """Group training rows by features and label, using the row count as the sample ``weight``."""
    _key, _split, *sample_columns = features.columns
    return (
        features.where(F.col("data_role") == TRAIN)
        .groupBy(*sample_columns)
        .agg(F.count("*").alias("weight"))
    )


def _fit_linear_expression(estimator: Estimator, samples: DataFrame) -> Column:
    """Fit a linear model and return its linear predictor as a Column, which scores rows without building vectors.

    Categorical features must be bins or flags, whose cardinality stays low regardless of the data.
    """
    numeric_columns = samples.drop("traits", "label", "weight").columns
    encoder = CountVectorizer(inputCol="traits", outputCol="encoded", binary=True)
    assembler = VectorAssembler(
        inputCols=[*numeric_columns, "encoded"], outputCol="features"
    )
    encoder_model, _, model = (
        Pipeline(stages=[encoder, assembler, estimator]).fit(samples).stages
    )

    coefficients = dict(
        zip(
            [*numeric_columns, *encoder_model.vocabulary],
            model.coefficients.toArray().tolist(),
            strict=True,
        )
    )
    numeric_score = sum(
        (F.col(name) * coefficients.pop(name) for name in numeric_columns),
        F.lit(model.intercept),
    )
    coefficient_map = F.from_json(
        F.lit(json.dumps(coefficients)), "map<string, double>"
    )
    return F.aggregate(
        "traits",
        numeric_score,
        lambda acc, token: acc + zero_if_null(coefficient_map[token]),
    )


def _stored(
    table: Table, predictions: DataFrame, evaluation: ModelEvaluation
) -> ModelEvaluation:
    """Overwrite the table with the predictions and store the model evaluation in its metadata."""
    table.replace(predictions, {EVALUATION_KEY: asdict(evaluation)})
    log.info("test of the model behind %s: %s", table.path, evaluation)
    return evaluation
