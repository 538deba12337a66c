"""Temporal joins and aggregations whose cost scales with input and output size.

An equi-join with a time-range condition compares every pair of rows within a key. These functions
union and sort both sides instead.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.times import truncate_to_day, seconds_between
from strata.operators.frames import Keys, as_column_names
from strata.operators.ordered import following, in_order, last_known, running_sum
from strata.operators.skew import lookup
from strata.runtime.scratch import stable, stage

# Block size used when matching an interval against the versions of its key.
VERSIONS_PER_BLOCK = 32
# Maximum number of blocks that a single task generates for one interval.
BLOCKS_PER_TASK = 4096


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    key: str,
    time: str,
    event_id: str,
    change_column: str,
    position: str,
) -> DataFrame:
    """Join each event to the state of its key as of ``time``, returned in the ``state`` struct.

    The match is the state with the latest ``change_column`` at or before the event, with ties broken
    by the highest ``position``. ``state`` is null if there is no match. Events with the same
    ``event_id`` are assumed to be copies and are deduplicated.
    """
    state_rows = states.dropna(subset=[key, change_column]).select(
        key,
        F.col(change_column).alias("_time"),
        F.col(position).alias("_rank"),
        F.struct(*states.drop(key).columns).alias("_state"),
    )
    event_rows = events.select(
        key,
        F.col(time).alias("_time"),
        F.col(event_id).alias("_event_id"),
        F.struct(*events.drop(key).columns).alias("_event"),
    )
    timeline = state_rows.unionByName(event_rows, allowMissingColumns=True)
    # States have a null event ID, so they sort before events with the same timestamp.
    ordered = in_order(timeline, key, ["_time", "_event_id"]).one_per_position(
        prefer="_rank"
    )
    forward_filled = ordered.annotate(state=last_known("_state")).rows
    return (
        forward_filled.where("_event IS NOT NULL")
        .select(key, "_event.*", "state")
        .select(*events.columns, "state")
    )


def overlap_join(
    intervals: DataFrame, versions: DataFrame, key: str, interval_key: str
) -> DataFrame:
    """Split each interval into its overlaps with the versions of the same ``key``.

    Both sides need ``valid_from`` and ``valid_to``. A key's versions must be contiguous and numbered
    by ``version_no``; an interval is identified by ``interval_key`` and ``valid_from``. Each interval
    is joined only to the version blocks it overlaps, so at most two blocks' worth of comparisons
    are wasted, regardless of the length of the key's history.
    """
    intervals = stage(intervals.dropna(subset=[key]))
    versions = stage(versions)
    payload_columns = versions.drop(key, "valid_from", "valid_to", "version_no").columns
    version_blocks = versions.withColumnsRenamed(
        {"valid_from": "_from", "valid_to": "_to"}
    ).withColumn("_block", F.expr(f"version_no DIV {VERSIONS_PER_BLOCK}"))
    block_starts = version_blocks.where(
        f"version_no = _block * {VERSIONS_PER_BLOCK}"
    ).select(key, "_from")

    id_columns = [interval_key, "valid_from"]
    interval_blocks = stable(_with_blocks(intervals, block_starts, key, id_columns))
    candidates = lookup(
        interval_blocks,
        version_blocks,
        [key, "_block"],
        row_key=id_columns,
        how="inner",
    )
    overlap_bounds = {
        "valid_from": F.greatest("valid_from", "_from"),
        "valid_to": F.least("valid_to", "_to"),
    }
    overlaps = candidates.withColumns(overlap_bounds).where(
        "valid_to IS NULL OR valid_from < valid_to"
    )
    return overlaps.select(*intervals.columns, *payload_columns)


def _with_blocks(
    intervals: DataFrame, block_starts: DataFrame, key: str, id_columns: list[str]
) -> DataFrame:
    """Explode intervals into one row per candidate ``_block``. ``block_starts`` excludes each key's first block."""
    block_starts = stable(block_starts)
    multi_block_keys = block_starts.select(key).distinct()
    single_block_rows = lookup(
        intervals, multi_block_keys, key, id_columns, "left_anti"
    ).withColumn("_block", F.lit(0).cast("bigint"))

    # A timestamp's block index is the running count of block starts. Compute it for both interval endpoints.
    endpoints = lookup(
        intervals, multi_block_keys, key, id_columns, "left_semi"
    ).select(
        key,
        F.struct(*id_columns).alias("_id"),
        F.struct("*").alias("_interval"),
        F.explode(F.array("valid_from", "valid_to")).alias("_time"),
    )
    timeline = endpoints.unionByName(
        block_starts.toDF(key, "_time"), allowMissingColumns=True
    )
    timeline = timeline.withColumn("_is_forever", F.isnull("_time"))
    block_ranges = (
        in_order(timeline, key, ["_is_forever", "_time", "_id"])
        .annotate(_block=running_sum(F.isnull("_id").cast("int")))
        .rows.where("_id IS NOT NULL")
        .groupBy("_id")
        .agg(
            F.first("_interval").alias("_interval"),
            F.min("_block").alias("_first"),
            F.max("_block").alias("_last"),
        )
    )
    multi_block_rows = (
        block_ranges.selectExpr(
            "_id",
            "_interval",
            "_last",
            f"explode(sequence(_first, _last, {BLOCKS_PER_TASK})) AS _start",
        )
        .repartition("_id", "_start")
        .selectExpr(
            "_interval.*",
            f"explode(sequence(_start, least(_start + {BLOCKS_PER_TASK} - 1, _last))) AS _block",
        )
    )
    return single_block_rows.unionByName(multi_block_rows)


def get_state_transitions(
    states: DataFrame, key: str, change_column: str, position: str, label: str
) -> DataFrame:
    """Return each key's transitions between non-null ``label`` values, with the seconds spent in the prior state.

    Ties on change time are broken by the highest ``position``. States with a null change time are dropped.
    """
    timestamped = states.dropna(subset=[change_column]).select(
        key, change_column, position, label
    )
    run_starts = (
        in_order(timestamped, key, change_column)
        .one_per_position(prefer=position)
        .run_starts(F.col(label))
    )
    transitions = run_starts.annotate(
        _next=following(F.struct(label, change_column))
    ).rows.where("_next IS NOT NULL")
    return transitions.select(
        key,
        F.col(label).alias("from_label"),
        F.col("_next")[label].alias("to_label"),
        seconds_between(change_column, F.col("_next")[change_column]).alias("seconds"),
    )


def compute_daily_balances(
    history: DataFrame,
    group_keys: Keys,
    first_day: date,
    last_day: date,
    **amounts: Column,
) -> DataFrame:
    """Return the ``row_count`` and summed amounts of the versions valid at end of day, per ``day`` and group.

    Each version emits a positive delta on its start date and a negative one on its end date, which avoids
    cross joining the history with a calendar. The running sums process at most one row per group per day.
    """
    group_keys = as_column_names(group_keys)
    amounts = {"row_count": F.lit(1), **amounts}
    range_start = F.lit(first_day)
    range_end = F.lit(last_day)
    bounds = F.posexplode(
        F.array(truncate_to_day("valid_from"), truncate_to_day("valid_to"))
    ).alias("_bound", "_day")
    is_start = F.col("_bound") == 0
    deltas = (
        history.select("*", bounds)
        .where(F.col("_day") <= range_end)
        .groupBy(*group_keys, F.greatest("_day", range_start).alias("_since"))
        .agg(
            *(
                F.sum(F.when(is_start, amount).otherwise(-amount)).alias(name)
                for name, amount in amounts.items()
            )
        )
    )
    window = Window.partitionBy(*group_keys).orderBy("_since")
    valid_until = F.coalesce(F.date_sub(F.lead("_since").over(window), 1), range_end)
    balances = deltas.withColumns(
        {**{name: F.sum(name).over(window) for name in amounts}, "_until": valid_until}
    )
    day = F.explode(F.sequence("_since", "_until")).alias("day")
    return balances.where("row_count > 0").select(day, *group_keys, *amounts)
