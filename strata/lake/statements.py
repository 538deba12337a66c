"""DML statements for lake tables: merge, update and append.

Each statement commits a single new version, so an interrupted statement leaves the table unchanged.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from operator import gt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.errors import DuplicateKeyError, SchemaError
from strata.lake.table import Table
from strata.lake.versions import Checkpoints, Version
from strata.operators.frames import Keys, as_column_names
from strata.operators.latest import latest_per_key
from strata.operators.membership import anti_join, prefilter_by_key_range
from strata.operators.merge import (
    ACTION,
    UPDATE,
    Precedence,
    SchemaDrift,
    get_deletes,
    get_upserts,
    find_key_conflicts,
)
from strata.operators.ordered import in_order, row_number
from strata.runtime.scratch import StagingArea

log = logging.getLogger(__name__)

MAX_KEYS_IN_ERROR = 5


@dataclass(frozen=True)
class MergeResult:
    """A merge's committed version and schema drift. Matched rows count as updated even if no value changed."""

    version: Version
    drift: SchemaDrift


def merge_into(
    table: Table,
    batch: DataFrame,
    keys: Keys,
    *,
    columns: Sequence[str] | None = None,
    source_keys: DataFrame | None = None,
    allow_drift: bool = False,
    unique: bool = False,
    marks: Checkpoints | None = None,
) -> MergeResult:
    """Upsert the batch into the table: update rows that match on ``keys`` and insert the rest.

    Columns are matched by name. The merge is idempotent: reapplying a batch changes no rows.

    columns: write only these columns. The others are preserved on update and null on insert.
    source_keys: all keys still present in the source. Rows with other keys are deleted in the same commit.
    allow_drift: add new batch columns and treat missing ones as omitted from ``columns``, instead of
        failing the merge. Type changes are always rejected.
    unique: the batch is known to have one row per key. Otherwise this is checked before writing,
        and the merge fails if multiple batch rows match one target row.
    """
    base_version = table.version()
    keys = as_column_names(keys)
    if columns is not None:
        batch = batch.select(*dict.fromkeys([*keys, *columns]))
    drift = SchemaDrift.between(table.schema(base_version), batch.schema)
    _check_schema_drift(
        table, drift if columns is None else replace(drift, absent=()), allow_drift
    )

    with StagingArea() as staging:
        batch = staging.stable(batch)
        target_df = table.candidates(batch, keys, base_version)
        if not unique:
            _check_multiple_matches(table, target_df, batch, keys)
        changes_df = get_upserts(target_df, batch, keys)
        if source_keys is not None:
            # A row deleted from the source after the batch was read is handled by the next merge.
            active_keys_df = source_keys.select(*keys).unionByName(batch.select(*keys))
            changes_df = changes_df.unionByName(
                get_deletes(table.read(base_version), active_keys_df, keys),
                allowMissingColumns=True,
            )
        return MergeResult(
            table.apply(base_version, changes_df, keys, marks, widen=allow_drift), drift
        )


def merge_unique(
    table: Table,
    batch: DataFrame,
    key: str,
    position: str | None = None,
    wins: Precedence = gt,
    keys_like: DataFrame | None = None,
) -> Version:
    """Like :func:`merge_into` without validation or staging. The batch must have unique keys and be safe to read twice.

    position, wins: update a target row only if ``wins(batch position, target position)``.
    keys_like: a DataFrame that contains all of the batch's keys and is cheaper to read.
    """
    base_version = table.version()
    target_df = table.candidates(
        batch if keys_like is None else keys_like, key, base_version
    )
    return table.apply(
        base_version, get_upserts(target_df, batch, key, position, wins), key
    )


def merge_latest(
    table: Table, changes_df: DataFrame, key: str, position: str
) -> Version:
    """Upsert the latest change per key by ``position``, unless the target row is at least as recent.

    This tolerates late, out-of-order and duplicate changes.
    """
    return merge_unique(
        table,
        latest_per_key(changes_df, key, position),
        key,
        position,
        keys_like=changes_df,
    )


def update_where(
    table: Table,
    key: str,
    condition: Column,
    assignments: dict[str, Column],
    limit: int | None = None,
) -> Version:
    """Apply ``assignments`` to rows matching the condition, or to the first ``limit`` of them ordered by ``key``.

    The primary key identifies the row to update, so it cannot be assigned, and rows with a null key are skipped.
    """
    if key in assignments:
        raise SchemaError(f"{key} is the key of {table.path} and cannot be updated")
    base_version = table.version()
    matched_df = table.read(base_version).where(condition & F.isnotnull(key))
    if limit is not None:
        matched_df = matched_df.orderBy(key).limit(limit)
    return table.apply(
        base_version,
        matched_df.withColumns({**assignments, ACTION: F.lit(UPDATE)}),
        key,
    )


def append_new(table: Table, batch: DataFrame, key: str) -> Version:
    """Append rows whose key is not yet in the table. Rows sharing a key are assumed identical and deduplicated.

    The table is created if it does not exist. For keys that increase over time, only the recent range is scanned.
    """
    base_version = table.version()
    deduplicated_df = batch.distinct()
    if not base_version.rows:
        return table.append(deduplicated_df)
    existing_keys_df = prefilter_by_key_range(
        table.candidates(batch, key, base_version).select(key), batch, key
    )
    return table.apply(base_version, anti_join(deduplicated_df, existing_keys_df, key))


def get_max_key(table: Table, key: str) -> int:
    """Return the maximum value of an integer key, or 0 if the table is missing or empty."""
    return (
        table.read().agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
        if table.version().rows
        else 0
    )


def append_with_surrogate_keys(
    table: Table,
    batch: DataFrame,
    natural_key: str,
    key: str,
    order_by: Sequence[Column],
) -> Version:
    """Append rows with a new ``natural_key``, assigning sequential surrogate ``key`` values after the current maximum.

    Keys are assigned in ``order_by`` order, nulls first, with the unique natural key as the tie-breaker.
    """
    sort_columns = {f"_order_{i}": column for i, column in enumerate(order_by)}
    with StagingArea() as staging:
        if table.version().rows:
            batch = staging.stable(batch)
            existing_keys_df = table.candidates(batch, natural_key).select(natural_key)
            batch = staging.stage(anti_join(batch, existing_keys_df, natural_key))
        ordered = in_order(
            batch.withColumns(sort_columns),
            [],
            [*sort_columns, natural_key],
            staging.stage,
        )
        numbered_df = ordered.annotate(_number=row_number()).rows
        return table.append(
            numbered_df.select(
                *batch.columns, (F.col("_number") + get_max_key(table, key)).alias(key)
            )
        )


def _check_schema_drift(table: Table, drift: SchemaDrift, allow_drift: bool) -> None:
    if drift.retyped or (drift and not allow_drift):
        raise SchemaError(f"the batch does not fit {table.path}: {drift}")
    if drift:
        log.warning("merging into %s with %s", table.path, drift)


def _check_multiple_matches(
    table: Table, target_df: DataFrame, batch: DataFrame, keys: list[str]
) -> None:
    conflicts_df = find_key_conflicts(target_df, batch, keys).where(
        "conflict = 'multi_match'"
    )
    if examples := conflicts_df.orderBy(*keys).select(*keys).take(MAX_KEYS_IN_ERROR):
        formatted_keys = ", ".join(str(example.asDict()) for example in examples)
        raise DuplicateKeyError(
            f"several batch rows match one row of {table.path}, for example at {formatted_keys}"
        )
