"""Write to stored order tables while enforcing the source database's constraints."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.logic import first_matching_label, all_matching_labels
from strata.functions.text import is_blank, contains_ignore_case
from strata.functions.times import timestamp_ntz_literal
from strata.lake.statements import append_with_surrogate_keys, update_where
from strata.lake.table import Table
from strata.lake.versions import Version
from strata.operators.constraints import (
    exceeds_max_lengths,
    flag_known_keys,
    repeated_keys,
)
from strata.operators.frames import with_label_columns
from strata.plans.silver import clean_orders
from strata.runtime.scratch import StagingArea
from strata.sources.base import Source
from strata.sources.shop import ADDRESSES, COMPLETED, ORDERS, PENDING, UPDATED_AT, USERS

log = logging.getLogger(__name__)

COMPLETED_PER_RUN = 100


@dataclass(frozen=True)
class ValidationResult:
    accepted: int
    rejected: int


def complete_pending(
    table: Table, now: datetime, limit: int = COMPLETED_PER_RUN
) -> Version:
    """Set the first ``limit`` pending orders, by id, to Completed.

    An order is pending if its status contains "pending", ignoring case.
    """
    assignments = {
        "order_status": F.lit(COMPLETED),
        UPDATED_AT: timestamp_ntz_literal(now),
    }
    version = update_where(
        table,
        ORDERS.key,
        contains_ignore_case("order_status", PENDING),
        assignments,
        limit,
    )
    log.info("completed %d pending orders in %s", version.updated, table.path)
    return version


def append_valid_orders(
    table: Table,
    quarantine: Table,
    batch: DataFrame,
    parent_source: Source,
    batch_id: str,
) -> Version:
    """Append the orders in the batch that satisfy the primary key, length and foreign key constraints.

    Rejected rows are appended to ``quarantine`` with the ``batch_id`` and the first violated constraint as
    ``outcome``. Every row whose id is null or duplicated within the batch is rejected.
    Idempotent: rerunning a batch adds nothing to either table.
    """
    with StagingArea() as staging:
        batch, key = staging.stable(batch), ORDERS.key
        flagged_df = _with_parent_exists_flags(batch, parent_source, batch)
        for flag, keys_df in (
            ("_is_stored", table.candidates(batch, key)),
            ("_is_repeated", repeated_keys(batch, key)),
        ):
            flagged_df = flag_known_keys(
                flagged_df,
                key,
                keys_df.select(key),
                batch.columns,
                flag,
                keys_like=batch,
            )
        violations = {
            "null_key": F.isnull(key),
            "duplicate_key": F.col("_is_stored"),
            "repeated_key": F.col("_is_repeated"),
            "too_long": exceeds_max_lengths(ORDERS.max_lengths),
            **_foreign_key_violations(),
        }
        checked_df = staging.stage(
            flagged_df.select(
                *batch.columns, first_matching_label(violations).alias("outcome")
            )
        )
        # Write rejected rows first, so a retry after a failure between the two writes classifies the batch identically.
        if all(
            version.marks.get("batch_id") != batch_id
            for version in quarantine.versions()
        ):
            quarantine.append(
                with_label_columns(
                    checked_df.where("outcome IS NOT NULL"), batch_id=batch_id
                ),
                {"batch_id": batch_id},
            )
        version = table.append(
            checked_df.where("outcome IS NULL").select(*ORDERS.columns)
        )
    log.info(
        "appended %d orders of batch %s to %s", version.inserted, batch_id, table.path
    )
    return version


def assign_surrogate_keys(table: Table, orders_df: DataFrame, batch_no: int) -> Version:
    """Assign sequential ``order_key`` values to orders without one, by ascending order date with nulls last."""
    batch_df = orders_df.select(
        ORDERS.key, "order_date", F.lit(batch_no).alias("batch_no")
    )
    return append_with_surrogate_keys(
        table,
        batch_df,
        ORDERS.key,
        "order_key",
        [F.isnull("order_date"), F.col("order_date")],
    )


def load_validated(
    source: Source, clean_table: Table, quarantine: Table
) -> ValidationResult:
    """Write cleaned valid orders to ``clean_table`` and quarantine raw invalid orders with all their ``reasons``.

    The clean table is committed last and records the matching quarantine version, so
    :func:`read_validated` finds each order in exactly one of the two, even if a run fails partway.
    """
    violations = {
        "null_change_time": F.isnull(UPDATED_AT),
        "null_order_date": F.isnull("order_date"),
        **_foreign_key_violations(),
        "missing_status": is_blank("order_status"),
    }
    flagged_df = _with_parent_exists_flags(
        source[ORDERS], source, source.keys_like(ORDERS)
    )
    with StagingArea() as staging:
        checked_df = staging.stage(
            flagged_df.select(
                *ORDERS.columns, all_matching_labels(violations).alias("reasons")
            )
        )
        quarantine_version = quarantine.replace(checked_df.where("size(reasons) > 0"))
        valid_df = clean_orders(checked_df.where("size(reasons) = 0").drop("reasons"))
        result = ValidationResult(
            clean_table.replace(
                valid_df, {"quarantine": quarantine_version.number}
            ).rows,
            quarantine_version.rows,
        )
    log.info("validated the orders for %s: %s", clean_table.path, result)
    return result


def read_validated(
    clean_table: Table, quarantine: Table
) -> tuple[DataFrame, DataFrame]:
    """Return the accepted and rejected orders from the last completed :func:`load_validated` run."""
    version = clean_table.version()
    return clean_table.read(version), quarantine.read(
        quarantine.version(version.marks["quarantine"])
    )


def _with_parent_exists_flags(
    orders_df: DataFrame, parent_source: Source, keys_like: DataFrame
) -> DataFrame:
    for parent, flag in ((USERS, "_has_user"), (ADDRESSES, "_has_address")):
        orders_df = flag_known_keys(
            orders_df,
            parent.key,
            parent_source.known_keys(parent),
            ORDERS.key,
            flag,
            keys_like,
        )
    return orders_df


def _foreign_key_violations() -> dict[str, Column]:
    """Return violation conditions for the output of :func:`_with_parent_exists_flags`. Null foreign keys are allowed."""
    return {
        "unknown_user": F.expr("user_id IS NOT NULL AND NOT _has_user"),
        "unknown_address": F.expr("address_id IS NOT NULL AND NOT _has_address"),
    }
