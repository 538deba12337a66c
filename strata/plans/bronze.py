"""Load the bronze layer, the raw copy of the source, through full rebuilds and incremental merges."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import functions as F

from strata.functions.times import as_timestamp_ntz, to_naive_utc
from strata.lake.layout import Lake
from strata.lake.parts import estimate_bucket_count
from strata.lake.statements import MergeResult, merge_into
from strata.lake.table import Table
from strata.lake.versions import Version
from strata.operators.frames import as_column_names
from strata.operators.merge import get_sync_changes
from strata.plans.entries import SHOP_TABLE_CONFIGS, TableConfig
from strata.plans.extract import (
    AUDIT_COLUMNS,
    select_parent_columns,
    extract_all,
    extract_changed,
    extract_children,
)
from strata.plans.runs import (
    MERGE,
    REBUILD,
    LoadReport,
    get_last_load_time,
    build_load_metadata,
    write_idempotent,
)
from strata.runtime.scratch import StagingArea
from strata.runtime.session import MIN_FILE_BYTES, run_concurrently
from strata.runtime.sizing import fits_broadcast, get_input_bytes_if_known
from strata.sources.base import ChangeWindow, Source
from strata.sources.shared import CachedSource

log = logging.getLogger(__name__)

INCREMENTAL = "incremental"


@dataclass(frozen=True)
class Lookback:
    """An interval start derived from the target table's high watermark instead of the schedule.

    The interval starts ``margin`` before the latest stored change time, so missed runs and
    late-committed rows are still picked up.
    """

    margin: timedelta

    def start(self, table: Table, change_column: str) -> datetime:
        version = table.version()
        target = table.read(version)
        watermark = target.agg(
            as_timestamp_ntz(
                F.max(change_column), target.schema[change_column].dataType
            )
        ).first()[0]
        # A future-dated change time must not push the start past the last load.
        return min(filter(None, (watermark, get_last_load_time(version)))) - self.margin


def load_bronze(
    source: Source,
    lake: Lake,
    interval_start: datetime | Lookback,
    load_time: datetime,
    entries: Sequence[TableConfig] = SHOP_TABLE_CONFIGS,
) -> list[LoadReport]:
    """Load the tables concurrently. If one fails, its error is raised after the others finish."""
    consumer_counts = Counter(
        entry.parent.name if entry.parent else entry.name for entry in entries
    )
    joined_tables = {
        table.name
        for entry in entries
        if entry.parent
        for table in (entry, entry.parent)
    }
    for table in (
        *(entry for entry in entries if entry.key),
        *(entry.parent for entry in entries if entry.parent),
    ):
        source.divide_by(table.name, as_column_names(table.key)[0])
    with StagingArea() as staging:
        cached_source = CachedSource(
            source,
            (name for name, count in consumer_counts.items() if count > 1),
            joined_tables,
            staging,
        )
        loads = (
            partial(
                _load,
                cached_source,
                lake.bronze(entry.name),
                entry,
                interval_start,
                load_time,
            )
            for entry in entries
        )
        return run_concurrently(lake.spark, loads)


def load_table(
    source: Source,
    lake: Lake,
    entry: TableConfig,
    interval_start: datetime | Lookback,
    load_time: datetime,
) -> LoadReport:
    """Merge the rows changed since ``interval_start``, or rebuild the table if it cannot be loaded incrementally."""
    return load_bronze(source, lake, interval_start, load_time, [entry])[0]


def _load(
    source: Source,
    table: Table,
    entry: TableConfig,
    interval_start: datetime | Lookback,
    load_time: datetime,
) -> LoadReport:
    def write() -> Version:
        reason = get_load_reason(table.version(), entry)
        if reason == INCREMENTAL:
            return merge_changes(
                source, table, entry, interval_start, load_time
            ).version
        return rebuild_table(source, table, entry, load_time, reason)

    return write_idempotent(
        table, entry.name, load_time, write, _format_start_marker(interval_start)
    )


def _format_start_marker(start: datetime | Lookback) -> str:
    return (
        f"{start.margin} before the newest change"
        if isinstance(start, Lookback)
        else str(to_naive_utc(start))
    )


def get_load_reason(version: Version, entry: TableConfig) -> str:
    """Return ``incremental`` if changes can be merged into the table, otherwise the reason it needs a rebuild."""
    if not version.exists:
        return "missing"
    if entry.change_column is None:
        return "no_change_column"
    return INCREMENTAL if version.rows else "empty"


def rebuild_table(
    source: Source,
    table: Table,
    entry: TableConfig,
    load_time: datetime,
    reason: str = "requested",
) -> Version:
    """Overwrite the table's data and schema with a full extract of the source.

    Rows already shuffled by the parent join are not shuffled again for the write: each join task writes
    one file per bucket, unless those files would be too small.
    """
    source = entry.source_within(source)
    entry.check(source)
    keys = entry.key if entry.change_column else ()
    num_partitions = _get_join_partition_count(source, entry)
    rows = extract_all(source, entry, load_time, num_partitions)
    num_buckets = estimate_bucket_count(rows) if num_partitions else 0
    meets_min_file_size = num_buckets and (
        get_input_bytes_if_known(rows) or 0
    ) >= num_partitions * num_buckets * MIN_FILE_BYTES.of(table.spark)
    return table.replace(
        rows,
        build_load_metadata(load_time, REBUILD, reason),
        keys,
        num_buckets if meets_min_file_size else 0,
    )


def _get_join_partition_count(source: Source, entry: TableConfig) -> int:
    """Return enough partitions that no task sorts more than a bucket of either side, or 0 if there is no shuffle."""
    if not entry.parent:
        return 0
    parents = select_parent_columns(source.read(entry.parent.name), entry)
    return (
        0
        if fits_broadcast(parents)
        else max(
            estimate_bucket_count(source.read(entry.name)),
            estimate_bucket_count(parents),
        )
    )


def merge_changes(
    source: Source,
    table: Table,
    entry: TableConfig,
    since: datetime | Lookback,
    load_time: datetime,
    columns: Sequence[str] | None = None,
) -> MergeResult:
    """Merge the rows changed at or after ``since``, writing only ``columns`` if given.

    There is no upper bound, so two loads may extract the same row. Merging it again is safe.
    """
    source = entry.source_within(source)
    entry.check(source)
    start = (
        since.start(table, entry.change_column)
        if isinstance(since, Lookback)
        else since
    )
    last_load_time = get_last_load_time(table.version())
    if last_load_time and last_load_time < to_naive_utc(start):
        log.warning(
            "%s misses the changes from its last load, %s, until %s",
            table.path,
            last_load_time,
            start,
        )
    with StagingArea() as staging:
        return merge_into(
            table,
            extract_changed(source, entry, load_time, start, pin=staging.stable),
            entry.key,
            columns=columns,
            source_keys=(
                source.keys(entry.name, as_column_names(entry.key))
                if entry.track_deletes
                else None
            ),
            allow_drift=entry.allow_drift,
            unique=entry.unique,
            marks=build_load_metadata(
                load_time, MERGE, INCREMENTAL, _format_start_marker(since)
            ),
        )


def merge_source_columns(
    source: Source,
    table: Table,
    entry: TableConfig,
    since: datetime | Lookback,
    load_time: datetime,
) -> MergeResult:
    """Merge only the source table's columns. Parent and audit columns are preserved on update and null on insert."""
    return merge_changes(
        source,
        table,
        entry,
        since,
        load_time,
        entry.columns or source.read(entry.name).columns,
    )


def repair_table(
    source: Source, table: Table, entry: TableConfig, load_time: datetime
) -> Version:
    """Reconcile an incrementally loaded table with its source, regardless of change times.

    Unlike a rebuild, this writes only missing, stale or deleted rows, so unchanged rows keep their
    load time and silver processes only the repaired ones. ``entry.key`` must be unique.
    """
    source = entry.source_within(source)
    entry.check(source)
    base_version = table.version()
    changes = get_sync_changes(
        table.read(base_version),
        extract_all(source, entry, load_time),
        entry.key,
        ignored=AUDIT_COLUMNS,
    )
    return table.apply(
        base_version,
        changes,
        entry.key,
        build_load_metadata(load_time, MERGE, "repair"),
    )


def extract_consistent_snapshot(
    source: Source,
    lake: Lake,
    parent: TableConfig,
    children: Sequence[TableConfig],
    since: datetime,
    cutoff: datetime,
) -> dict[str, Table]:
    """Write the parent rows changed in ``[since, cutoff)`` and all their child rows to the ``extracts`` layer.

    Child rows are selected using the written parent extract instead of rereading the source's parent table,
    so the extracts stay consistent even if the source changes mid-run. All use ``cutoff`` as the load time.
    """
    tables = {
        entry.name: lake.table("extracts", entry.name) for entry in (parent, *children)
    }
    parent.check(source)
    tables[parent.name].replace(
        extract_changed(source, parent, cutoff, since, before=cutoff)
    )
    window = ChangeWindow(parent.name, parent.change_column, since, cutoff)
    parents = tables[parent.name].read()

    def write_children(entry: TableConfig) -> None:
        entry.check(source)
        tables[entry.name].replace(
            extract_children(source, entry, window, parents, cutoff)
        )

    run_concurrently(lake.spark, (partial(write_children, entry) for entry in children))
    return tables
