"""Incrementally refreshed tables that read only the upstream changes since their last refresh.

A downstream table commits the upstream version it reflects as a checkpoint, atomically with its rows.
If a job fails between the upstream and downstream writes, the next refresh picks up exactly the remaining changes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.money import sum_nulls_as_zero
from strata.lake.table import Table
from strata.lake.versions import Checkpoints, Version

UPSTREAM_CHECKPOINT_KEY = "follows"


@dataclass(frozen=True)
class PendingChanges:
    """Upstream changes that a downstream table has not processed yet.

    rows: upstream rows inserted or updated since ``seen``.
    seen: the last processed upstream version. None if the downstream table is new or the upstream
        table has since been replaced, in which case ``rows`` is the entire upstream table.
    marks: checkpoints to commit once the rows have been processed.
    deleted: the number of rows deleted since ``seen``.
    """

    rows: DataFrame
    seen: Version | None
    marks: Checkpoints
    deleted: int = 0


def get_pending_changes(upstream: Table, downstream: Table) -> PendingChanges:
    current = upstream.version()
    checkpoints = {UPSTREAM_CHECKPOINT_KEY: [current.lineage, current.number]}
    lineage, last_processed = downstream.version().marks.get(
        UPSTREAM_CHECKPOINT_KEY, (None, 0)
    )
    if lineage != current.lineage:
        return PendingChanges(upstream.read(current), None, checkpoints)
    deleted_count = sum(
        upstream.version(number).deleted
        for number in range(last_processed + 1, current.number + 1)
    )
    return PendingChanges(
        upstream.written_since(last_processed, current),
        upstream.version(last_processed),
        checkpoints,
        deleted_count,
    )


def refresh_aggregates(
    summary: Table,
    detail: Table,
    key: str | None,
    group_columns: Sequence[str],
    count_column: str,
    sum_columns: Mapping[str, str],
) -> Version:
    """Incrementally refresh per-group row counts and monetary sums from an append-only or upserted table.

    Each new row is added to its group, and the row it replaced is retracted from its previous
    group. Groups with no remaining rows are dropped.

    key: the upsert key of ``detail``; None if it is append-only.
    count_column: the name of the summary's row count column.
    sum_columns: maps each summary column to the ``detail`` column it sums; nulls count as 0.
    """

    def to_deltas(df: DataFrame, sign: int) -> DataFrame:
        amounts = (
            (F.col(column) * sign).alias(name) for name, column in sum_columns.items()
        )
        return df.select(*group_columns, F.lit(sign).alias(count_column), *amounts)

    pending = get_pending_changes(detail, summary)
    contributions_df = to_deltas(pending.rows, 1)
    if pending.seen:
        contributions_df = summary.read().unionByName(contributions_df)
    if pending.seen and key:
        replaced_df = detail.candidates(pending.rows, key, pending.seen).join(
            pending.rows.select(key), key, "left_semi"
        )
        contributions_df = contributions_df.unionByName(to_deltas(replaced_df, -1))
    totals_df = contributions_df.groupBy(*group_columns).agg(
        F.sum(count_column).alias(count_column),
        *(sum_nulls_as_zero(name).alias(name) for name in sum_columns),
    )
    return summary.replace(totals_df.where(F.col(count_column) > 0), pending.marks)
