"""Row-level logic for keyed merges. Key comparison is not null-safe, so null keys never match."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from operator import gt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.functions.logic import (
    is_distinct_from,
    first_matching_label,
    all_matching_labels,
)
from strata.operators.frames import Keys, as_column_names, alias_columns
from strata.operators.membership import prefilter_by_keys, anti_join
from strata.operators.skew import aggregate_with_skew_handling

# The change-type column of a change set, and its possible values.
ACTION = "_action"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"

Precedence = Callable[[Column, Column], Column]


def upsert(target: DataFrame, batch: DataFrame, keys: Keys) -> DataFrame:
    """Return the target with matched rows replaced by batch rows and unmatched batch rows inserted."""
    return anti_join(target, batch.select(*as_column_names(keys)), keys).unionByName(
        batch
    )


def join_target_columns(
    batch: DataFrame, target: DataFrame, keys: list[str], *columns: Column | str
) -> DataFrame:
    """Left join the given target columns onto the batch by key."""
    # Aliasing the keys lets Spark keep their bucketing when the target is a union of bucketed tables.
    key_aliases = {f"_stored_key_{i}": F.col(key) for i, key in enumerate(keys)}
    join_condition = [F.col(name) == key for name, key in key_aliases.items()]
    return batch.join(
        target.select(*alias_columns(key_aliases), *columns), join_condition, "left"
    ).drop(*key_aliases)


def get_upserts(
    target: DataFrame,
    batch: DataFrame,
    keys: Keys,
    position: str | None = None,
    supersedes: Precedence = gt,
) -> DataFrame:
    """Tag batch rows with their ``ACTION``. Missing columns come from the matched target row, or are null.

    If ``position`` is given, a matched row is kept only when ``supersedes(batch position, target position)``.
    Null positions sort first.
    """
    keys = as_column_names(keys)
    missing_columns = [name for name in target.columns if name not in batch.columns]
    ordering = F.struct(position) if position else F.lit(True)
    joined = join_target_columns(
        batch, target, keys, *missing_columns, ordering.alias("_stored")
    )
    if position:
        joined = joined.where(
            F.isnull("_stored") | supersedes(ordering, F.col("_stored"))
        )
    return joined.withColumn(
        ACTION, F.expr(f"if(_stored IS NULL, '{INSERT}', '{UPDATE}')")
    ).drop("_stored")


def get_deletes(target: DataFrame, source: DataFrame, keys: Keys) -> DataFrame:
    """Return the target keys that are no longer in ``source``, tagged with the delete ``ACTION``."""
    keys = as_column_names(keys)
    return anti_join(
        target.select(*keys).dropna(), source.select(*keys), keys
    ).withColumn(ACTION, F.lit(DELETE))


def get_sync_changes(
    target: DataFrame, source: DataFrame, keys: Keys, ignored: Keys = ()
) -> DataFrame:
    """Return the inserts, updates and deletes that sync the target to ``source``, not comparing ``ignored`` columns."""
    keys = as_column_names(keys)
    values = F.struct(*(source.drop(*keys, *as_column_names(ignored)).columns or keys))
    target_values = target.dropna(subset=keys).select(*keys, values.alias("_stored"))
    joined = (
        source.dropna(subset=keys)
        .withColumn("_is_wanted", F.lit(True))
        .join(target_values, keys, "full")
    )
    actions = {
        DELETE: F.isnull("_is_wanted"),
        INSERT: F.isnull("_stored"),
        UPDATE: values != F.col("_stored"),
    }
    return joined.select(
        *source.columns, first_matching_label(actions).alias(ACTION)
    ).where(F.isnotnull(ACTION))


def find_key_conflicts(
    target: DataFrame, batch: DataFrame, keys: Keys, **stats: Column
) -> DataFrame:
    """Return the batch's duplicate keys with their ``batch_rows`` count and any extra aggregates in ``stats``.

    ``conflict`` is ``multi_match`` if the key exists in the target, otherwise ``double_insert``.
    """
    keys = as_column_names(keys)
    aggregates = (F.count("*").alias("batch_rows"), *alias_columns(stats))
    key_counts = aggregate_with_skew_handling(
        batch.dropna(subset=keys), keys, lambda df: df.groupBy(*keys).agg(*aggregates)
    )
    target_keys = (
        target.select(*keys).distinct().withColumn("conflict", F.lit("multi_match"))
    )
    return (
        key_counts.where("batch_rows > 1")
        .join(target_keys, keys, "left")
        .fillna("double_insert", "conflict")
    )


def compare_rows(old: DataFrame, new: DataFrame, keys: Keys) -> DataFrame:
    """Diff two DataFrames with a full outer join, returning each side's row as a struct (null if unmatched).

    ``comparison`` is ``old_only``, ``new_only``, ``different`` or ``identical``, based on the columns
    common to both sides. ``differing_columns`` lists those whose values differ, in alphabetical order.
    """
    keys = as_column_names(keys)
    common_columns = sorted(set(old.columns) & set(new.columns) - set(keys)) or keys
    joined = old.select(*keys, F.struct(*common_columns).alias("old")).join(
        new.select(*keys, F.struct(*common_columns).alias("new")), keys, "full"
    )
    is_different = F.col("old") != F.col("new")
    comparisons = {
        "old_only": F.isnull("new"),
        "new_only": F.isnull("old"),
        "different": is_different,
    }
    differences = {
        name: is_different & is_distinct_from(f"old.`{name}`", f"new.`{name}`")
        for name in common_columns
    }
    return joined.withColumns(
        {
            "comparison": first_matching_label(comparisons, otherwise="identical"),
            "differing_columns": all_matching_labels(differences),
        }
    )


def preview_merge(target: DataFrame, batch: DataFrame, keys: Keys) -> DataFrame:
    """Dry-run a merge and return a single row with the inserted, changed, identical and untouched row counts."""
    diff = compare_rows(prefilter_by_keys(target, batch, keys), batch, keys).select(
        "comparison"
    )
    target_rows = target.select(F.lit("stored").alias("comparison"))
    counts = diff.unionByName(target_rows).selectExpr(
        "count_if(comparison = 'new_only') AS inserted",
        "count_if(comparison = 'different') AS changed",
        "count_if(comparison = 'identical') AS identical",
        "count_if(comparison = 'stored') AS stored",
    )
    return counts.selectExpr(
        "inserted", "changed", "identical", "stored - changed - identical AS untouched"
    )


@dataclass(frozen=True)
class SchemaDrift:
    """Differences between the batch and target schemas. Falsy if there are none."""

    added: tuple[str, ...] = ()
    absent: tuple[str, ...] = ()
    retyped: tuple[str, ...] = ()

    @classmethod
    def between(cls, target: StructType, batch: StructType) -> SchemaDrift:
        target_types, batch_types = (
            {field.name: field.dataType.simpleString() for field in schema}
            for schema in (target, batch)
        )
        return cls(
            added=tuple(name for name in batch_types if name not in target_types),
            absent=tuple(name for name in target_types if name not in batch_types),
            retyped=tuple(
                name
                for name in target_types
                if name in batch_types and batch_types[name] != target_types[name]
            ),
        )

    def __bool__(self) -> bool:
        return bool(self.added or self.absent or self.retyped)

    def __str__(self) -> str:
        return "; ".join(
            f"{kind} columns: {', '.join(names)}"
            for kind, names in vars(self).items()
            if names
        )
