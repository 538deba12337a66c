"""Versioned Parquet tables with atomic commits and snapshot isolation for readers.

Spark cannot overwrite a Parquet directory atomically or while reading from it. Every write therefore
goes to a new directory and is committed by a small manifest that lists the table's directories::

    <table>/data/<write id>/part-*.parquet
    <table>/versions/00000001.json

Daily changes affect both old and new rows, so copy-on-write would rewrite the whole table. Tables
use merge-on-read instead: a base and the rows changed since are both bucketed by key and read as
``base ANTI JOIN changes UNION changes`` without a shuffle. A separate compaction step writes that
result as the new base. A table supports one writer at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from strata.errors import ConfigurationError, MissingTableError, SchemaError
from strata.functions.times import EPOCH, temporal_literal
from strata.lake.parts import (
    Part,
    estimate_bucket_count,
    repartition_by_bucket,
    scan_parts,
    write_part,
)
from strata.lake.versions import (
    Checkpoints,
    Version,
    find_latest_version_number,
    read_version,
    write_version,
)
from strata.operators.frames import Keys, Transform, as_column_names
from strata.operators.membership import semi_join, prefilter_by_keys, anti_join
from strata.operators.merge import ACTION, DELETE, INSERT, UPDATE, SchemaDrift
from strata.runtime.files import HadoopDirectory, OwnedDirectory
from strata.runtime.session import run_concurrently


class Table:
    """A versioned table stored in a single directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = HadoopDirectory(spark, path)
        self.path = self.folder.path
        self._made: list[OwnedDirectory] = []

    def version(self, number: int | None = None) -> Version:
        """Return the given version, or the latest one by default."""
        return read_version(
            self.folder,
            find_latest_version_number(self.folder) if number is None else number,
        )

    def versions(self) -> Iterator[Version]:
        """Iterate over all versions, newest first."""
        return map(self.version, range(find_latest_version_number(self.folder), 0, -1))

    def exists(self) -> bool:
        return self.version().exists

    def schema(self, version: Version) -> StructType:
        if not version.exists:
            raise MissingTableError(f"there is no table at {self.path}")
        return StructType.fromJson(version.schema)

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a snapshot of the given version (the latest by default). Later writes don't affect it."""
        version = version or self.version()
        if not version.closed:
            return self.changeable(version)
        closed_df = self._scan(version, version.closed)
        # The coalesce changes no values. It marks the column non-nullable so queries for open records skip these files.
        valid_to = F.coalesce(
            "valid_to", temporal_literal(EPOCH, closed_df.schema["valid_to"].dataType)
        )
        return self.changeable(version).unionByName(
            closed_df.withColumn("valid_to", valid_to)
        )

    def changeable(self, version: Version) -> DataFrame:
        """Return the mutable rows, i.e. everything except closed history records."""
        return _apply_changes(
            self._scan(version, version.base),
            self._actions(version, version.changes),
            version.keys,
        )

    def candidates(
        self, batch: DataFrame, keys: Keys, version: Version | None = None
    ) -> DataFrame:
        """Return a superset of the mutable rows that match the batch's keys, without shuffling the rest."""
        version = version or self.version()
        keys = as_column_names(keys)
        base_df = self._scan(version, version.base)
        buckets = version.buckets_by(keys)
        base_df = (
            semi_join(base_df, batch, keys, buckets)
            if buckets
            else prefilter_by_keys(base_df, batch, keys)
        )
        return _apply_changes(
            base_df, self._actions(version, version.changes), version.keys
        )

    def written_since(self, number: int, version: Version | None = None) -> DataFrame:
        """Return the mutable rows inserted or updated after version ``number``, which must have the same lineage."""
        version = version or self.version()
        commits = [self.version(n) for n in range(number + 1, version.number + 1)]
        return reduce(
            lambda rows, commit: _apply_changes(
                rows, self._actions(version, commit.batch), commit.keys
            ),
            commits,
            self._scan(version, []),
        )

    def create(self, schema: StructType) -> Version:
        """Create an empty table, replacing any existing one."""
        return self._publish(self._first_of_lineage(schema))

    def replace(
        self,
        rows: DataFrame,
        marks: Checkpoints | None = None,
        keys: Keys = (),
        buckets: int = 0,
    ) -> Version:
        """Overwrite the table's data and schema. Pass ``keys`` if the table will be a merge target.

        buckets: number of buckets to write without a shuffle. The caller must partition ``rows`` to match.
        """
        initial = self._first_of_lineage(rows.schema)
        keys = as_column_names(keys)
        base = (
            self._write_as_partitioned(rows, keys, buckets, {})[0]
            if keys and buckets
            else self._write(rows, keys)
        )
        row_count = sum(part.rows for part in base)
        return self._publish(
            replace(
                initial,
                keys=keys,
                base=base,
                rows=row_count,
                inserted=row_count,
                marks=dict(marks or {}),
            )
        )

    def append(self, rows: DataFrame, marks: Checkpoints | None = None) -> Version:
        """Append rows, resolving columns by name. Create the table if it does not exist."""
        before = self.version()
        return (
            self.apply(before, rows, marks=marks)
            if before.exists
            else self.replace(rows, marks)
        )

    def apply(
        self,
        before: Version,
        changes: DataFrame,
        keys: Keys = (),
        marks: Checkpoints | None = None,
        *,
        closed: DataFrame | None = None,
        widen: bool = False,
    ) -> Version:
        """Commit the inserts, updates and deletes computed against the version ``before``.

        ``changes`` has one row for every stored row that it updates or deletes, with the change type in
        ``ACTION``. Without ``keys`` there is no such column, and all rows are inserts.

        closed: permanently closed history records, which are stored separately.
        widen: evolve the table schema to include any new columns in ``changes``.
        """
        schema = self._schema_taking(
            before, (changes.drop(ACTION) if keys else changes).schema, widen
        )
        changes, keys = (
            (changes, as_column_names(keys))
            if keys
            else (changes.withColumn(ACTION, F.lit(INSERT)), before.keys)
        )
        if before.changes and keys != before.keys:
            raise ConfigurationError(
                f"compact {self.path} before changing it by other keys"
            )
        actions = {"inserted": INSERT, "updated": UPDATE, "deleted": DELETE}
        count_conditions = {
            name: F.col(ACTION) == action for name, action in actions.items()
        }
        write_batch = partial(
            self._write_counting,
            changes,
            keys,
            before.buckets_by(keys),
            count_conditions,
        )
        (batch, counts), closed_parts = run_concurrently(
            self.spark, [write_batch, partial(self._write, closed)]
        )

        counts["inserted"] += sum(part.rows for part in closed_parts)
        after = before.followed_by(
            schema=schema.toNullable().jsonValue(),
            keys=keys,
            batch=batch,
            closed=before.closed + closed_parts,
            rows=before.rows + counts["inserted"] - counts["deleted"],
            marks={**before.marks, **(marks or {})},
            **counts,
        )
        if not (keys and (before.base or before.changes)):
            return self._publish(replace(after, base=before.base + batch))
        return self._publish(replace(after, changes=self._joined_changes(after)))

    def compact(self, closed: bool = False) -> Version:
        """Compact the mutable rows into one directory that is read by a plain scan; optionally the ``closed`` rows too."""
        before, parts = self.version(), {}
        if before.changes or len(before.base) > 1:
            parts |= {
                "base": self._write(self.changeable(before), before.keys),
                "changes": [],
            }
        if closed and len(before.closed) > 1:
            parts |= {"closed": self._write(self._scan(before, before.closed))}
        return self._publish(before.followed_by(**parts)) if parts else before

    def rewrite(self, transform: Transform) -> Version:
        """Rewrite all rows, including closed ones, with ``transform``. Keys and job checkpoints are preserved."""
        before = self.version()
        base = self._write(transform(self.changeable(before)), before.keys)
        closed = (
            self._write(transform(self._scan(before, before.closed)))
            if before.closed
            else []
        )
        row_count = sum(part.rows for part in base + closed)
        parts = {"base": base, "changes": [], "closed": closed}
        return self._publish(
            before.followed_by(
                lineage=uuid4().hex,
                rows=row_count,
                deleted=before.rows - row_count,
                **parts,
            )
        )

    def drop(self) -> None:
        """Drop the table if it exists. Data files are retained for in-flight readers."""
        before = self.version()
        if before.exists:
            self._publish(Version(before.number + 1))

    def remove_own(self, paths: Iterable[str]) -> list[str]:
        """Delete the data directories in ``paths`` that this instance wrote, and return the remaining paths."""
        remaining = set(paths)
        for directory in self._made:
            if directory.path in remaining:
                directory.remove()
                remaining.remove(directory.path)
        return sorted(remaining)

    def _joined_changes(self, version: Version) -> list[Part]:
        """Merge the accumulated changes and the version's batch into one directory."""
        if not (version.changes and version.batch):
            return version.changes or version.batch
        existing_df, batch_df = (
            self._actions(version, parts) for parts in (version.changes, version.batch)
        )
        merged_df = _drop_superseded_rows(
            existing_df, batch_df, version.keys
        ).unionByName(batch_df)
        return self._write(merged_df, version.keys, version.buckets_by(version.keys))

    def _scan(self, version: Version, parts: Sequence[Part]) -> DataFrame:
        return scan_parts(self.spark, self.folder, parts, self.schema(version))

    def _actions(self, version: Version, parts: Sequence[Part]) -> DataFrame | None:
        schema = self.schema(version).add(ACTION, StringType())
        return scan_parts(self.spark, self.folder, parts, schema) if parts else None

    def _schema_taking(
        self, before: Version, source_schema: StructType, widen: bool
    ) -> StructType:
        target_schema = self.schema(before)
        drift = SchemaDrift.between(target_schema, source_schema)
        if drift.absent or drift.retyped or (drift.added and not widen):
            raise SchemaError(f"the rows do not fit {self.path}: {drift}")
        return StructType(
            [*target_schema, *(source_schema[name] for name in drift.added)]
        )

    def _first_of_lineage(self, schema: StructType) -> Version:
        if ACTION in schema.names:
            raise SchemaError(f"a table cannot have a column called {ACTION}")
        return Version(
            find_latest_version_number(self.folder) + 1,
            uuid4().hex,
            schema.toNullable().jsonValue(),
        )

    def _write(
        self, rows: DataFrame | None, keys: Sequence[str] = (), buckets: int = 0
    ) -> list[Part]:
        return (
            []
            if rows is None
            else self._write_counting(rows, list(keys), buckets, {})[0]
        )

    def _write_counting(
        self,
        rows: DataFrame,
        keys: list[str],
        buckets: int,
        count_conditions: dict[str, Column],
    ) -> tuple[list[Part], dict[str, int]]:
        """Write a part and return it (unless empty) with its counts. If 0, ``buckets`` is estimated from the data size."""
        buckets = (buckets or estimate_bucket_count(rows)) if keys else 0
        return self._write_as_partitioned(
            repartition_by_bucket(rows, keys, buckets), keys, buckets, count_conditions
        )

    def _write_as_partitioned(
        self,
        rows: DataFrame,
        keys: list[str],
        buckets: int,
        count_conditions: dict[str, Column],
    ) -> tuple[list[Part], dict[str, int]]:
        self._made.append(directory := self.folder.new_subfolder("data/"))
        part, counts = write_part(directory, rows, keys, buckets, **count_conditions)
        return [part] if part.rows else [], counts

    def _publish(self, version: Version) -> Version:
        write_version(self.folder, version)
        return version


def _apply_changes(
    rows: DataFrame, changes: DataFrame | None, keys: list[str]
) -> DataFrame:
    if changes is None:
        return rows
    upserts_df = changes.where(F.col(ACTION) != DELETE).drop(ACTION)
    return (_drop_superseded_rows(rows, changes, keys) if keys else rows).unionByName(
        upserts_df
    )


def _drop_superseded_rows(
    rows: DataFrame, changes: DataFrame, keys: list[str]
) -> DataFrame:
    return anti_join(rows, changes.where(F.col(ACTION) != INSERT).select(*keys), keys)
