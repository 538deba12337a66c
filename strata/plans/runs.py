"""Per-table load reports and idempotent writes for restartable loads.

A load is identified by its load time. Each table commits that timestamp together with the rows
that the load wrote, so there is no separate state that can get out of sync with the data.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession

from strata.errors import ConfigurationError
from strata.functions.times import to_naive_utc
from strata.lake.table import Table
from strata.lake.versions import Checkpoints, Version
from strata.operators.frames import from_rows

log = logging.getLogger(__name__)

REBUILD = "rebuild"
MERGE = "merge"
SNAPSHOT = "snapshot"

_REPORT_COLUMNS = {
    **dict.fromkeys(("table_name", "load_mode", "reason"), "string"),
    **dict.fromkeys(
        ("inserted", "updated", "deleted", "rows_written", "row_count"), "bigint"
    ),
}


@dataclass(frozen=True)
class LoadReport:
    """Load metrics for one table. For history tables, ``inserted`` and ``updated`` count opened and closed versions.

    reason: why this ``load_mode`` was chosen.
    row_count: number of rows in the table after the load.
    """

    table_name: str
    load_mode: str
    reason: str
    inserted: int
    updated: int
    deleted: int
    row_count: int

    @property
    def rows_written(self) -> int:
        """Number of rows rebuilt, rows merged (changed or not), or versions opened, depending on the load mode."""
        return (
            self.inserted
            if self.load_mode == SNAPSHOT
            else self.inserted + self.updated
        )


def build_load_metadata(
    load_time: datetime, load_mode: str, reason: str, start: str | None = None
) -> Checkpoints:
    """Build the commit metadata for a load. ``start`` is the position from which a merge read its changes."""
    return {
        "load_time": to_naive_utc(load_time).isoformat(),
        "load_mode": load_mode,
        "reason": reason,
        "start": start,
    }


def get_last_load_time(version: Version) -> datetime | None:
    load_time_iso = version.marks.get("load_time")
    return datetime.fromisoformat(load_time_iso) if load_time_iso else None


def is_already_loaded(table: Table, load_time: datetime) -> bool:
    """Return whether this load, or a later one, has written to the table."""
    return (get_last_load_time(table.version()) or datetime.min) >= to_naive_utc(
        load_time
    )


def write_idempotent(
    table: Table,
    table_name: str,
    load_time: datetime,
    write: Callable[[], Version],
    start: str | None = None,
) -> LoadReport:
    """Call ``write`` unless this load has already written to the table. Return the same report either way.

    Raise ``ConfigurationError`` if this load time was already used to merge from a different ``start``.
    """
    version = _find_load_version(table, to_naive_utc(load_time)) or write()
    if version.marks["start"] not in (None, start):
        raise ConfigurationError(
            f"the load of {load_time} has merged {table.path} from {version.marks['start']}; "
            f"to merge from {start}, give a later load time"
        )
    mode = version.marks["load_mode"]
    reason = version.marks["reason"]
    report = LoadReport(
        table_name,
        mode,
        reason,
        version.inserted,
        version.updated,
        version.deleted,
        version.rows,
    )
    log.info("load of %s into %s: %s", load_time, table.path, report)
    return report


def reports_to_dataframe(
    spark: SparkSession,
    run_column_ddl: str,
    reports_by_run: Mapping[object, Iterable[LoadReport]],
) -> DataFrame:
    """Combine reports from several runs. ``run_column_ddl`` is the column name and type for the mapping's keys."""
    get_values = attrgetter(*_REPORT_COLUMNS)
    rows = [
        (run, *get_values(report))
        for run, run_reports in reports_by_run.items()
        for report in run_reports
    ]
    return from_rows(
        spark,
        rows,
        ", ".join([run_column_ddl, *map(" ".join, _REPORT_COLUMNS.items())]),
    )


def _find_load_version(table: Table, load_time: datetime) -> Version | None:
    """Return the earliest version with this load time, since later maintenance versions inherit its metadata."""
    earliest = None
    for version in table.versions():
        if (get_last_load_time(version) or datetime.min) < load_time:
            break
        earliest = version
    if earliest and get_last_load_time(earliest) > load_time:
        raise ConfigurationError(
            f"a load of {load_time} would undo the later loads that {table.path} holds"
        )
    return earliest
