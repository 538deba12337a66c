"""Caching of table and change reads, so that all dependent tables in a load share a single read."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from strata.operators.frames import Transform
from strata.runtime.scratch import StagingArea
from strata.sources.base import ChangeWindow, Source


class CachedSource(Source):
    """A source wrapper that stages data on first access if a load reads it more than once.

    This avoids repeated source reads and gives an order's line items, payments and shipments the
    same change timestamp even if the order is updated during the load.

    shared: tables whose changed rows are needed by several tables.
    joined: tables that a rebuild joins, and therefore samples first. They are staged in full if the source is remote.
    """

    def __init__(
        self,
        source: Source,
        shared: Iterable[str],
        joined: Iterable[str],
        staging_area: StagingArea,
    ):
        super().__init__(source.spark, source.tables.values(), source.system)
        self._source, self._scratch = source, staging_area
        self._shared = set(shared)
        self._joined = set(joined if source.is_remote else ())
        self._locks = {name: Lock() for name in self._shared | self._joined}
        self._staged: dict[ChangeWindow | str, DataFrame] = {}

    def changed(self, window: ChangeWindow) -> DataFrame:
        if window.table not in self._shared:
            return self._source.changed(window)
        return self._once(window.table, window, self._source.changed)

    def read(self, name: str) -> DataFrame:
        return (
            self._once(name, name, self._source.read)
            if name in self._joined
            else self._source.read(name)
        )

    def keys(self, name: str, columns: list[str]) -> DataFrame:
        return self._source.keys(name, columns)

    def children_of_changed(
        self,
        name: str,
        key: str,
        parent_window: ChangeWindow,
        prefilter: Transform | None = None,
    ) -> DataFrame:
        children_df = self._source.children_of_changed(
            name, key, parent_window, prefilter
        )
        return self._scratch.stage(children_df) if name in self._joined else children_df

    def found_schema(self, name: str) -> StructType:
        return self._source.found_schema(name)

    def _once[T](
        self, table: str, request: T, read: Callable[[T], DataFrame]
    ) -> DataFrame:
        with self._locks[table]:
            if request not in self._staged:
                self._staged[request] = self._scratch.stage(read(request))
        return self._staged[request]
