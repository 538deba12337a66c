"""Data quality check suite, with thresholds that can block the silver load.

Each check counts failures in one table. It passes if that count, as a fraction of the table's rows,
is within its category's threshold, or within the override given for ``<table>.<check>``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.errors import ConfigurationError, QualityError
from strata.functions.logic import first_matching_label
from strata.functions.text import clean_text
from strata.functions.times import timestamp_ntz_literal
from strata.lake.layout import Lake
from strata.operators.constraints import exceeds_max_lengths, repeated_keys
from strata.operators.frames import from_rows
from strata.plans import rules
from strata.plans.integrity import with_parent
from strata.plans.runs import is_already_loaded
from strata.plans.totals import orders_with_sums, reconciliation_outcome
from strata.runtime.scratch import StagingArea
from strata.runtime.session import run_concurrently
from strata.sources.base import DataFrameSource, Source
from strata.sources.bronze import BronzeSource
from strata.sources.shop import (
    FOREIGN_KEYS,
    LABEL_COLUMNS,
    ORDERS,
    SHOP_TABLES,
    ForeignKey,
    SourceTable,
)

RESULTS_TABLE = "check_results"

# Maximum fraction of a table's rows that may fail a check. Spelling is only reported, since silver cleans it.
DEFAULT_THRESHOLDS = {
    "key": 0.0,
    "reference": 0.10,
    "null": 0.30,
    "text": 0.10,
    "spelling": 1.0,
    "total": 0.10,
    "rule": 0.15,
}

# Columns required by the cross-row checks.
_COMPARED_COLUMNS = {
    *(table.key for table in SHOP_TABLES),
    *(
        "order_date",
        "order_status",
        "total_amount",
        "quantity",
        "unit_price_at_purchase",
        "payment_date",
    ),
    *("courier_name", "tracking_number", "shipping_cost", "shipping_status"),
}

_RESULT_COLUMNS = "table_name string, check_name string, category string, checked bigint, failed bigint, max_share double"


@dataclass(frozen=True)
class Check:
    category: str
    name: str
    fails: Column


@dataclass(frozen=True)
class CheckGroup:
    """Checks on one table that are evaluated in a single pass over ``rows``."""

    table: SourceTable
    rows: Callable[[], DataFrame]
    checks: Sequence[Check]

    def count(self) -> Sequence[int]:
        """Return the total row count, followed by the failure count for each check."""
        return (
            self.rows()
            .agg(F.count("*"), *(F.count_if(check.fails) for check in self.checks))
            .first()
        )


def run_suite(source: Source, limits: Mapping[str, float] | None = None) -> DataFrame:
    """Return one row per check with its ``checked`` and ``failed`` counts, threshold and ``passed`` flag.

    A large table is read twice: in full for row-level checks, and for a column-pruned copy shared by all other checks.
    Bucketed tables are not copied: reading them in place avoids a shuffle when grouping or joining on their key.
    """
    limits = {**DEFAULT_THRESHOLDS, **(limits or {})}
    with StagingArea() as staging:
        pruned_dfs = [_nullify_unused_columns(source[table]) for table in SHOP_TABLES]
        if not source.is_bucketed:
            pruned_dfs = run_concurrently(
                source.spark, (partial(staging.stable, df) for df in pruned_dfs)
            )
        pruned_source = DataFrameSource(
            source.spark,
            {table.name: df for table, df in zip(SHOP_TABLES, pruned_dfs)},
            tables=(),
        )
        check_groups = [
            *(_build_row_check_group(source, table) for table in SHOP_TABLES),
            *_build_cross_row_check_groups(pruned_source, source.is_bucketed),
        ]
        check_names = {
            f"{group.table.name}.{check.name}"
            for group in check_groups
            for check in group.checks
        }
        if unknown_names := limits.keys() - DEFAULT_THRESHOLDS.keys() - check_names:
            raise ConfigurationError(
                f"there is no check or category {', '.join(sorted(unknown_names))}"
            )
        group_counts = run_concurrently(
            source.spark, (group.count for group in check_groups)
        )

    row_counts = {table: counts[0] for table, counts in zip(SHOP_TABLES, group_counts)}
    results = []
    for group, (_, *counts) in zip(check_groups, group_counts):
        table = group.table
        for check, failed_count in zip(group.checks, counts):
            threshold = limits.get(f"{table.name}.{check.name}", limits[check.category])
            results.append(
                (
                    table.name,
                    check.name,
                    check.category,
                    row_counts[table],
                    failed_count,
                    threshold,
                )
            )
    return from_rows(source.spark, results, _RESULT_COLUMNS).selectExpr(
        "*",
        "coalesce(try_divide(failed, checked), 0) AS failed_share",
        "failed_share <= max_share AS passed",
    )


def quality_gate(
    lake: Lake, load_time: datetime, limits: Mapping[str, float] | None = None
) -> DataFrame:
    """Run the suite on bronze and store the results under ``load_time``; raise if a threshold is exceeded.

    When used as the daily load's gate, this keeps bad data out of silver. Once bronze contains a later
    load, the results no longer describe this one: they can still block silver, but are not stored.
    """
    results_df = run_suite(BronzeSource(lake), limits).select(
        timestamp_ntz_literal(load_time).alias("load_time"), "*"
    )
    results_table = lake.quality(RESULTS_TABLE)
    if not any(
        is_already_loaded(lake.bronze(table.name), load_time + timedelta.resolution)
        for table in SHOP_TABLES
    ):
        previous_df = (
            results_table.read().where(
                F.col("load_time") != timestamp_ntz_literal(load_time)
            )
            if results_table.exists()
            else None
        )
        results_table.replace(
            results_df if previous_df is None else previous_df.unionByName(results_df)
        )

    if failed_checks := results_df.where("NOT passed").collect():
        messages = (
            f"{r.table_name}.{r.check_name} ({r.failed_share:.2%}, limit {r.max_share:.2%})"
            for r in failed_checks
        )
        raise QualityError(f"too many rows fail these checks: {'; '.join(messages)}")
    return results_df


def _nullify_unused_columns(df: DataFrame) -> DataFrame:
    unused_fields = (
        field for field in df.schema if field.name not in _COMPARED_COLUMNS
    )
    return df.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in unused_fields}
    )


def _build_row_check_group(source: Source, table: SourceTable) -> CheckGroup:
    return CheckGroup(table, partial(source.read, table.name), list(_row_checks(table)))


def _build_cross_row_check_groups(
    source: Source, is_bucketed: bool
) -> Iterator[CheckGroup]:
    """Yield the cross-row checks, grouped so that checks needing the same join share it."""
    yield CheckGroup(
        ORDERS,
        lambda: rules.with_payment_count(orders_with_sums(source), source),
        list(_reconciliation_checks()),
    )
    for foreign_key in FOREIGN_KEYS:
        yield CheckGroup(
            foreign_key.table,
            partial(with_parent, source, foreign_key),
            list(_parent_checks(foreign_key)),
        )
    for table in SHOP_TABLES:
        uniqueness_check = Check("key", f"{table.key}_repeated", F.lit(True))
        yield CheckGroup(
            table,
            partial(repeated_keys, source[table], table.key, is_bucketed),
            [uniqueness_check],
        )


def _reconciliation_checks() -> Iterator[Check]:
    """Yield checks that reconcile an order with its line items, shipments and payments."""
    yield Check("total", "total_mismatch", reconciliation_outcome() == "mismatch")
    yield Check(
        "rule", "fulfilment", first_matching_label(rules.fulfilment_rules()).isNotNull()
    )
    yield from (
        _value_check(rule)
        for rule in rules.VALUE_RULES
        if rule.derive is orders_with_sums
    )


def _parent_checks(foreign_key: ForeignKey) -> Iterator[Check]:
    """Yield checks that validate a row against its parent row."""
    yield Check(
        "reference",
        f"{foreign_key.column}_dangling",
        F.isnotnull(foreign_key.column) & F.isnull("has_parent"),
    )
    if foreign_key == rules.SHIPMENT_TO_ORDER:
        yield Check(
            "rule", "delivery", first_matching_label(rules.delivery_rules()).isNotNull()
        )
    if foreign_key == rules.PAYMENT_TO_ORDER:
        yield Check(
            "rule",
            "payment_window",
            F.col("has_parent") & rules.PAYMENT_DEADLINE.problem.isNotNull(),
        )
    if foreign_key == rules.ORDER_TO_ADDRESS:
        yield Check(
            "rule", "own_address", rules.classify_address_violation().isNotNull()
        )


def _row_checks(table: SourceTable) -> Iterator[Check]:
    """Yield row-level checks, which depend only on the row itself."""
    for column in table.columns:
        yield Check(
            "key" if column == table.key else "null", f"{column}_null", F.isnull(column)
        )
    yield Check("text", "too_long", exceeds_max_lengths(table.max_lengths))
    for column in LABEL_COLUMNS.get(table.name, ()):
        yield Check("text", f"{column}_blank", F.trim(column) == "")
        yield Check(
            "spelling", f"{column}_irregular", clean_text(column) != F.col(column)
        )
    if table is ORDERS:
        yield Check("rule", "change_window", rules.CHANGE_DEADLINE.problem.isNotNull())
    yield from (
        _value_check(rule)
        for rule in rules.VALUE_RULES
        if rule.table is table and not rule.derive
    )


def _value_check(rule: rules.ValueRule) -> Check:
    return Check("rule", f"{rule.name}_not_allowed", rule.is_broken)
