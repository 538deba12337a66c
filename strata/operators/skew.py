"""Skew-aware joins and aggregations for data where one key holds a large share of the rows.

Hot keys are detected by sampling. The sample only affects how the work is partitioned, so false
positives and false negatives do not change the result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.frames import (
    Keys,
    Transform,
    as_column_names,
    key_hash_sql,
    alias_columns,
    cast_keys_like,
)
from strata.runtime.session import HOT_KEY_ROWS, get_shuffle_partitions
from strata.runtime.sizing import fits_broadcast, is_small, estimate_partition_count

# Any key outside the top 1,000 holds less than 0.1% of the rows.
MAX_HOT_KEYS = 1000
SAMPLED_ROWS_PER_HOT_KEY = 50
SAMPLE_SEED = 7

# Use more salts than partitions, because hash partitioning distributes them unevenly.
SALTS_PER_PARTITION = 8

_SALT = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """Estimated row counts of hot keys, indexed by key hash. Falsy if there are none."""

    keys: list[str]
    rows_by_hash: dict[int, int]

    def __bool__(self) -> bool:
        return bool(self.rows_by_hash)

    @property
    def is_hot(self) -> Column:
        hashes = ", ".join(f"{key_hash}L" for key_hash in self.rows_by_hash)
        return F.expr(f"{key_hash_sql(self.keys)} IN ({hashes})")


def find_hot_keys(rows: DataFrame, keys: Keys) -> HotKeys:
    """Find keys, including null, whose estimated row count exceeds ``HOT_KEY_ROWS`` and half a shuffle partition."""
    spark = rows.sparkSession
    keys = as_column_names(keys)
    if is_small(rows):
        return HotKeys(keys, {})
    threshold = HOT_KEY_ROWS.of(spark)
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / threshold)
    top_keys = (
        rows.select(*keys)
        .sample(fraction, SAMPLE_SEED)
        .selectExpr(f"{key_hash_sql(keys)} AS key_hash")
        .rollup("key_hash")
        .count()
        .where(F.col("count") > threshold * fraction)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS + 1)
    )
    estimates = {
        key_hash: int(count / fraction) for key_hash, count in top_keys.collect()
    }
    # The row with a null hash is the rollup's grand total.
    rows_per_partition = estimates.pop(None, 0) / get_shuffle_partitions(spark)
    return HotKeys(
        keys,
        {
            key_hash: count
            for key_hash, count in estimates.items()
            if count > rows_per_partition / 2
        },
    )


def get_salt_count(rows: DataFrame, hot_row_count: int) -> int:
    """Return the number of salts needed to spread ``hot_row_count`` rows across tasks."""
    spark = rows.sparkSession
    tasks = min(hot_row_count / HOT_KEY_ROWS.of(spark), get_shuffle_partitions(spark))
    return math.ceil(SALTS_PER_PARTITION * max(tasks, 1))


def lookup(
    rows: DataFrame,
    parents: DataFrame,
    on: Keys,
    row_key: Keys,
    how: str = "left",
    keys_like: DataFrame | None = None,
    tasks: int = 0,
) -> DataFrame:
    """Join ``rows`` to ``parents``, which must have one row, or a small bounded number, per join key.

    ``parents`` is broadcast if it fits the broadcast threshold. Otherwise hot keys are salted by ``row_key``,
    which keeps the salt deterministic across task retries, and only their parent rows are replicated.

    how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    keys_like: a stored table with roughly the same key distribution as ``rows`` that is cheaper
        to sample for hot keys.
    tasks: the number of partitions for a shuffle join; defaults to the session setting.
    """
    on = as_column_names(on)
    if fits_broadcast(parents):
        joined = rows.join(F.broadcast(parents), on, how)
    elif on != as_column_names(row_key) and (
        hot_keys := find_hot_keys(rows if keys_like is None else keys_like, on)
    ):
        joined = _salted_join(
            rows, parents, hot_keys, as_column_names(row_key), how, tasks
        )
    else:
        joined = _shuffle_join(rows, parents, on, how, tasks)
    return joined.select(*dict.fromkeys([*rows.columns, *joined.columns]))


def _shuffle_join(
    rows: DataFrame, parents: DataFrame, on: list[str], how: str, tasks: int
) -> DataFrame:
    if tasks:
        rows = rows.repartition(tasks, *on)
        parents = parents.repartition(tasks, *on)
    return rows.join(parents, on, how)


def _salted_join(
    rows: DataFrame,
    parents: DataFrame,
    hot_keys: HotKeys,
    row_key: list[str],
    how: str,
    tasks: int,
) -> DataFrame:
    num_salts = get_salt_count(rows, max(hot_keys.rows_by_hash.values()))
    salt = F.when(
        hot_keys.is_hot, F.pmod(F.xxhash64(*row_key), F.lit(num_salts)).cast("int")
    ).otherwise(0)
    all_salts = F.sequence(
        F.lit(0), F.when(hot_keys.is_hot, num_salts - 1).otherwise(0)
    )
    replicated = cast_keys_like(parents, rows, hot_keys.keys).withColumn(
        _SALT, F.explode(all_salts)
    )
    return _shuffle_join(
        rows.withColumn(_SALT, salt), replicated, [*hot_keys.keys, _SALT], how, tasks
    ).drop(_SALT)


def with_group_stats(
    rows: DataFrame, keys: Keys, keys_like: DataFrame | None = None, **stats: Column
) -> DataFrame:
    """Add the given group aggregates to every row, using null-safe key equality.

    Non-skewed groups are aggregated with a window. Hot-key rows are never shuffled: they are
    aggregated map-side, and the results (one row for each of at most ``MAX_HOT_KEYS`` groups)
    are broadcast-joined back. See :func:`lookup` for ``keys_like``.
    """
    keys = as_column_names(keys)
    window = Window.partitionBy(*keys)
    window_stats = {name: aggregate.over(window) for name, aggregate in stats.items()}
    hot_keys = find_hot_keys(rows if keys_like is None else keys_like, keys)
    if not hot_keys:
        return rows.withColumns(window_stats)

    hot_rows = rows.where(hot_keys.is_hot).withColumn("_group", F.struct(*keys))
    hot_stats = hot_rows.groupBy("_group").agg(*alias_columns(stats))
    hot_rows_with_stats = hot_rows.join(F.broadcast(hot_stats), "_group").drop("_group")
    return (
        rows.where(~hot_keys.is_hot)
        .withColumns(window_stats)
        .unionByName(hot_rows_with_stats)
    )


def repartition_unless_skewed(rows: DataFrame, keys: Keys) -> DataFrame:
    """Repartition by key so that nested aggregations within a key share one shuffle.

    If any key is hot, return the input unchanged so each aggregation can combine map-side before its own shuffle.
    """
    return (
        rows if find_hot_keys(rows, keys) else rows.repartition(*as_column_names(keys))
    )


def aggregate_with_skew_handling(
    rows: DataFrame, keys: Keys, aggregate: Transform, of_hot: Transform | None = None
) -> DataFrame:
    """Compute ``aggregate(rows)`` for a high-cardinality aggregation within ``keys`` (about one group per row).

    Map-side aggregation would fill task memory without reducing the shuffle, so the rows are repartitioned
    first, with a partition count that scales with the input. Only hot-key rows are aggregated map-side,
    using ``of_hot`` if provided.
    """
    if is_small(rows):
        return aggregate(rows)
    hot_keys = find_hot_keys(rows, keys)
    non_skewed = aggregate(
        (rows.where(~hot_keys.is_hot) if hot_keys else rows).repartition(
            estimate_partition_count(rows), *hot_keys.keys
        )
    )
    return (
        non_skewed.unionByName((of_hot or aggregate)(rows.where(hot_keys.is_hot)))
        if hot_keys
        else non_skewed
    )
