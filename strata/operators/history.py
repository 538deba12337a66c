"""Version histories (type-2 slowly changing dimensions).

A history has one row per version of a key. A version is valid from ``valid_from`` (inclusive)
to ``valid_to`` (exclusive); the open version has a null ``valid_to``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampType

from strata.functions.logic import is_distinct_from, first_matching_label
from strata.functions.times import (
    temporal_literal,
    to_utc_timestamp_ntz,
    timestamp_ntz_literal,
)
from strata.operators.frames import (
    Keys,
    Transform,
    as_column_names,
    alias_columns,
    explode_by_label,
)
from strata.operators.merge import ACTION, INSERT, UPDATE, join_target_columns
from strata.operators.ordered import following, in_order, row_number
from strata.runtime.scratch import stage

# SCD metadata columns added by a snapshot.
VERSION_COLUMNS = (
    "scd_id",
    "version_no",
    "valid_from",
    "valid_to",
    "start_reason",
    "end_reason",
)

# Values of ``start_reason`` and ``end_reason``, respectively.
FIRST = "first"
CHANGED = "changed"
RETURNED = "returned"
REPLACED, DELETED = "replaced", "deleted"

# Flags deleted keys in a snapshot's source rows.
IS_DELETED = "_is_gone"


def valid_at(as_of: datetime | None) -> Column:
    """Return a filter for versions valid at ``as_of`` (start inclusive), or for open versions if it is None."""
    if as_of is None:
        return F.isnull("valid_to")
    timestamp = timestamp_ntz_literal(as_of)
    return (F.col("valid_from") <= timestamp) & (
        F.isnull("valid_to") | (F.col("valid_to") > timestamp)
    )


def snapshots_as_of(
    history: DataFrame, as_of_times: Mapping[str, datetime | None]
) -> DataFrame:
    """Return the versions valid at each named point in time, labelled by ``view_name``, in a single scan."""
    return explode_by_label(
        history,
        "view_name",
        {name: valid_at(as_of) for name, as_of in as_of_times.items()},
    )


def version_id(
    keys: Keys, start: Column, time_type: DataType, *extra_parts: Column
) -> Column:
    """Build a deterministic version id from the key, the start time and any non-null ``extra_parts``."""
    start_utc = (
        to_utc_timestamp_ntz(start) if isinstance(time_type, TimestampType) else start
    )
    keys = as_column_names(keys)
    key = (
        F.col(keys[0])
        if len(keys) == 1
        else F.to_json(F.struct(*keys), {"timeZone": "UTC"})
    )
    return F.md5(
        F.concat_ws(
            "|", *(part.cast("string") for part in (key, start_utc, *extra_parts))
        )
    )


def with_valid_from(states: DataFrame, change_column: str) -> DataFrame:
    """Set ``valid_from`` to the change time and drop rows where it is null."""
    return states.withColumn("valid_from", F.col(change_column)).where(
        "valid_from IS NOT NULL"
    )


def build_initial_versions(df: DataFrame, keys: Keys, change_column: str) -> DataFrame:
    """Create an open first version for each row with a non-null change time."""
    change_time = F.col(change_column)
    time_type = df.schema[change_column].dataType
    version_columns = _open_version_columns(
        version_id(keys, change_time, time_type),
        F.lit(1),
        change_time,
        time_type,
        F.lit(FIRST),
    )
    return df.where(change_time.isNotNull()).withColumns(version_columns)


def snapshot_changes(
    latest: DataFrame,
    source: DataFrame,
    keys: Keys,
    change_column: str,
    now: datetime | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Compute the versions to write by joining each key's ``latest`` version with its ``source`` row.

    A version is opened for a new key, a later change time, or a key whose latest version is closed; other
    differences are ignored. If ``now`` is given, a row flagged ``IS_DELETED`` closes the open version at that time.

    The first result holds the new latest versions. Their ``ACTION`` is ``INSERT`` for a first version, ``UPDATE``
    when an open version was closed, or ``RETURNED`` when the previous version was already closed. The second
    holds the superseded versions, which are final; it needs only the keys and change times from ``source``.
    """
    keys, change_time, time_type = (
        as_column_names(keys),
        F.col(change_column),
        source.schema[change_column].dataType,
    )
    # Pass the key columns through unchanged so Spark preserves their partitioning.
    stored_values = {
        f"_stored_value_{name}": F.col(name)
        for name in latest.columns
        if name not in keys
    }
    previous = {
        name: F.col(name if name in keys else f"_stored_value_{name}")
        for name in latest.columns
    }
    is_matched = F.isnotnull("_is_known")
    reason = F.col("_reason")
    start = F.col("_start")
    is_deleted, now = (
        (F.col(IS_DELETED), temporal_literal(now, time_type))
        if now
        else (F.lit(False), F.lit(None))
    )
    prev_start = previous["valid_from"]
    prev_end = previous["valid_to"]
    reasons = {
        FIRST: ~is_matched,
        RETURNED: prev_end.isNotNull(),
        CHANGED: change_time > F.col("_last_time"),
    }
    target_columns = alias_columns(
        {**stored_values, "_last_time": change_time, "_is_known": F.lit(True)}
    )
    joined = join_target_columns(source, latest, keys, *target_columns).withColumns(
        {
            "_reason": F.when(
                ~is_deleted & change_time.isNotNull(), first_matching_label(reasons)
            ),
            "_start": F.when(
                change_time <= prev_end, F.greatest(now, prev_end)
            ).otherwise(F.greatest(change_time, prev_start)),
        }
    )
    actions = {
        INSERT: reason == FIRST,
        UPDATE: (reason == CHANGED) | (is_deleted & is_matched & prev_end.isNull()),
        RETURNED: reason == RETURNED,
    }
    version_no = F.coalesce(previous["version_no"] + 1, F.lit(1))
    # If the start time equals the previous version's, include the version number to keep the id unique.
    scd_id = version_id(keys, start, time_type, F.when(start == prev_start, version_no))
    open_version = {
        name: F.col(name) for name in latest.columns
    } | _open_version_columns(scd_id, version_no, start, time_type, reason)
    closed_version = previous | {
        "valid_to": F.coalesce(
            prev_end, F.when(is_deleted, F.greatest(prev_start, now)).otherwise(start)
        ),
        "end_reason": F.coalesce(
            previous["end_reason"], F.when(is_deleted, DELETED).otherwise(REPLACED)
        ),
    }
    version = {
        name: (
            value
            if name in keys
            else F.when(is_deleted, closed_version[name]).otherwise(value)
        )
        for name, value in open_version.items()
    }
    changes = joined.select(
        *alias_columns(version), first_matching_label(actions).alias(ACTION)
    ).where(F.isnotnull(ACTION))
    return changes, joined.where(reason != FIRST).select(*alias_columns(closed_version))


def build_history_by_time(
    states: DataFrame,
    key: str,
    change_column: str,
    position: str,
    materialise: Transform = stage,
) -> DataFrame:
    """Build the full history from all known states, with one version per key and change time.

    States with the same change time are deduplicated by highest ``position``, with nulls sorting lowest.
    States with a null change time are dropped. Adds ``valid_from``, ``valid_to`` and ``version_no``.
    """
    deduplicated = in_order(
        with_valid_from(states, change_column), key, "valid_from", materialise
    ).one_per_position(prefer=position)
    return deduplicated.annotate(
        valid_to=following("valid_from"), version_no=row_number()
    ).rows


def build_history_by_content(
    states: DataFrame,
    key: str,
    position: str,
    tracked_columns: Sequence[str],
    time_column: str,
) -> DataFrame:
    """Build a history with a new version whenever ``tracked_columns`` differ from the key's previous state.

    States are ordered and deduplicated by ``position``. ``time_column`` supplies each version's start time.
    """
    version_starts = (
        in_order(states, key, position)
        .one_per_position()
        .run_starts(F.struct(*tracked_columns))
    )
    return version_starts.annotate(
        valid_to=following(time_column), version_no=row_number()
    ).rows.withColumn("valid_from", F.col(time_column))


def reconcile_late_arrivals(
    history: DataFrame,
    late_states: DataFrame,
    key: str,
    position: str,
    materialise: Transform = stage,
) -> DataFrame:
    """Return the versions to upsert in order to merge late-arriving states into the history.

    ``late_states`` must have a ``valid_from``; ties go to the highest ``position``. ``history`` only needs
    the versions of the affected keys. ``effect`` describes the change to the stored version: ``insert`` if
    it is new, ``replace`` if another state supersedes it, or ``reclose`` if only ``valid_to`` changed.
    """
    stored = history.select(
        *late_states.columns, F.struct(position, "valid_to").alias("_stored")
    )
    reconciled = (
        in_order(
            stored.unionByName(late_states, allowMissingColumns=True),
            key,
            "valid_from",
            materialise,
        )
        .one_per_position(prefer=position, _was=F.max("_stored"))
        .annotate(valid_to=following("valid_from"))
    )
    effects = {
        INSERT: F.isnull("_was"),
        "replace": is_distinct_from(position, F.col("_was")[position]),
        "reclose": is_distinct_from("valid_to", "_was.valid_to"),
    }
    return (
        reconciled.rows.withColumn("effect", first_matching_label(effects))
        .where("effect IS NOT NULL")
        .drop("_stored", "_was")
    )


def _open_version_columns(
    scd_id: Column,
    version_no: Column,
    start: Column,
    time_type: DataType,
    reason: Column,
) -> dict[str, Column]:
    """Return the SCD metadata columns for an open version."""
    values = (
        scd_id,
        version_no,
        start,
        F.lit(None).cast(time_type),
        reason,
        F.lit(None).cast("string"),
    )
    return dict(zip(VERSION_COLUMNS, values, strict=True))
