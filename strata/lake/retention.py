"""Identify data that a table no longer needs. Deleting it is left to the lake's owner."""

from __future__ import annotations

from itertools import islice

from strata.errors import ConfigurationError
from strata.lake.table import Table


def find_obsolete_folders(table: Table, keep_versions: int) -> list[str]:
    """List data folders not referenced by the latest ``keep_versions`` versions, including orphans of killed writers.

    Call this only when no writes are in progress. Retain enough versions to cover the longest-running
    reader, the least frequently refreshed downstream table and the version registered in the catalog.
    """
    if keep_versions < 1:
        raise ConfigurationError("at least the newest version has to be kept")
    all_folders = {"/".join(path) for path in table.folder.find("data/*")}
    referenced_folders = {
        part.folder
        for version in islice(table.versions(), keep_versions)
        for part in version.parts
    }
    return sorted(table.folder.join(name) for name in all_folders - referenced_folders)
