"""Version manifests that list a table's Parquet directories. Writing a manifest commits a new snapshot."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from strata.errors import ConcurrentWriteError
from strata.lake.parts import Part
from strata.runtime.files import HadoopDirectory

Checkpoints = Mapping[str, Any]

_FOLDER_LIST_FIELDS = ("base", "changes", "closed", "batch")


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a table.

    lineage: ID shared by all versions since the table was last fully overwritten.
    keys: merge key columns; empty for an append-only table.
    base: the rows as of the last full write. A table without keys adds a directory with each append.
    changes: at most one directory, with the rows inserted, updated or deleted since the base was written.
    closed: history records that can no longer change.
    batch: at most one directory, with the rows this version wrote, for downstream tables to consume.
    inserted, updated, deleted: number of rows affected by this commit.
    marks: job checkpoints. They are committed atomically with the rows that they
        describe, and carried forward until they are overwritten or the table is replaced.
    """

    number: int = 0
    lineage: str = ""
    schema: dict | None = None
    keys: list[str] = field(default_factory=list)
    base: list[Part] = field(default_factory=list)
    changes: list[Part] = field(default_factory=list)
    closed: list[Part] = field(default_factory=list)
    batch: list[Part] = field(default_factory=list)
    rows: int = 0
    inserted: int = 0
    updated: int = 0
    deleted: int = 0
    marks: dict[str, Any] = field(default_factory=dict)

    @property
    def exists(self) -> bool:
        return self.schema is not None

    @property
    def parts(self) -> list[Part]:
        return [part for name in _FOLDER_LIST_FIELDS for part in getattr(self, name)]

    @property
    def changed_rows(self) -> int:
        """Number of change rows awaiting compaction. Every merge rewrites them until then."""
        return sum(part.rows for part in self.changes)

    def buckets_by(self, keys: list[str]) -> int:
        """Return the base's bucket count, or 0 if it is not bucketed by ``keys``."""
        return (
            self.base[0].buckets if [part.keys for part in self.base] == [keys] else 0
        )

    def followed_by(self, **overrides: Any) -> Version:
        defaults = {
            "number": self.number + 1,
            "batch": [],
            "inserted": 0,
            "updated": 0,
            "deleted": 0,
        }
        return replace(self, **defaults | overrides)


def read_version(table_dir: HadoopDirectory, number: int) -> Version:
    """Read a version's manifest. Version 0 is the state before the first write."""
    if not number:
        return Version()
    manifest = json.loads(table_dir.read_text(_version_file_path(number)))
    return Version(
        **manifest
        | {
            name: [Part(**part) for part in manifest[name]]
            for name in _FOLDER_LIST_FIELDS
        }
    )


def write_version(table_dir: HadoopDirectory, version: Version) -> None:
    if not table_dir.publish(
        _version_file_path(version.number), json.dumps(asdict(version)).encode()
    ):
        raise ConcurrentWriteError(
            f"version {version.number} of {table_dir.path} was written by another job"
        )


def find_latest_version_number(table_dir: HadoopDirectory) -> int:
    """Find the latest version by binary search. Version numbers are contiguous, so no directory listing is needed."""
    low, high = 0, 1
    while table_dir.has(_version_file_path(high)):
        low, high = high, high * 2
    while high - low > 1:
        mid = (low + high) // 2
        low, high = (
            (mid, high) if table_dir.has(_version_file_path(mid)) else (low, mid)
        )
    return low


def _version_file_path(number: int) -> str:
    return f"versions/{number:08d}.json"
