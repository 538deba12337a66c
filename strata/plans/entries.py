"""Bronze ingestion config for source tables. To ingest a new table, add a ``TableConfig``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from strata.errors import ConfigurationError
from strata.operators.frames import Keys, as_column_names
from strata.plans.selections import Statement, select
from strata.sources import shop
from strata.sources.base import DataFrameSource, Source
from strata.sources.shop import UPDATED_AT, SourceTable


@dataclass(frozen=True)
class ParentConfig:
    """A parent table, joined on its unique ``key``, that supplies ``columns`` to a table with no change timestamp."""

    name: str
    key: str
    columns: Sequence[str]


@dataclass(frozen=True)
class TableConfig:
    """Settings for loading one source table into bronze.

    key: the merge key column or columns.
    change_column: the last-modified timestamp, from the table or its parent. Without one,
        every load is a full refresh.
    columns: the source columns to copy, in order. Defaults to all columns.
    unique: the source guarantees that ``key`` is unique, so loads can skip the uniqueness check.
    money_as_double: cast decimal columns to double.
    track_deletes: also remove rows deleted from the source. Requires reading all source keys.
    allow_drift: allow schema drift, so a merge adds new source columns and retains dropped ones.
    select: a SQL query, as a string or a sequence of lines, over tables named ``source_<name>``. Its result
        replaces the source table, so it can rename, cast and derive columns or join other tables.
    """

    name: str
    key: Keys = ()
    change_column: str | None = None
    parent: ParentConfig | None = None
    columns: Sequence[str] | None = None
    unique: bool = False
    money_as_double: bool = False
    track_deletes: bool = False
    allow_drift: bool = False
    select: Statement | None = None

    @classmethod
    def from_dict(cls, settings: Mapping[str, Any]) -> TableConfig:
        """Build a config from a mapping of field names to values, such as a parsed JSON object."""
        try:
            parent = (
                ParentConfig(**settings["parent"]) if settings.get("parent") else None
            )
            return cls(**{**settings, "parent": parent})
        except TypeError as error:
            raise ConfigurationError(
                f"{dict(settings)} is not an entry: {error}"
            ) from error

    def source_within(self, source: Source) -> Source:
        """Return a source that exposes the result of ``select``, or ``source`` itself if no query is set."""
        if self.select is None:
            return source
        if self.parent:
            raise ConfigurationError(
                f"{self.name} has a selection, which has to join its parent itself"
            )
        return DataFrameSource(
            source.spark,
            {self.name: select(self.select, source)},
            tables=(),
            system=source.system,
        )

    def check(self, source: Source) -> None:
        """Validate the config, raising if a referenced column is missing or the source differs from its declared schema."""
        if self.change_column and not self.key:
            raise ConfigurationError(
                f"{self.name} has a change column, but no key to merge on"
            )
        _require_columns(
            self.name, self.columns or (), _get_column_names(source, self.name)
        )
        table_columns = list(self.columns or _get_column_names(source, self.name))
        _require_columns(self.name, as_column_names(self.key), table_columns)
        if self.parent:
            _require_columns(self.name, [self.parent.key], table_columns)
            _require_columns(
                self.parent.name,
                [self.parent.key, *self.parent.columns],
                _get_column_names(source, self.parent.name),
            )
            if conflicts := sorted(set(table_columns) & set(self.parent.columns)):
                raise ConfigurationError(
                    f"{self.name} cannot borrow {', '.join(conflicts)}, which it has itself"
                )
        if self.change_column:
            _require_columns(
                self.name,
                [self.change_column],
                self.parent.columns if self.parent else table_columns,
            )


def _get_column_names(source: Source, table_name: str) -> list[str]:
    source.check(table_name)
    return source.schema(table_name).names


def _require_columns(
    table_name: str, required: Sequence[str], available: Sequence[str]
) -> None:
    if missing := [name for name in required if name not in available]:
        raise ConfigurationError(
            f"{table_name} has no column {', '.join(missing)}; there are {', '.join(available)}"
        )


def _build_table_config(table: SourceTable, **settings: Any) -> TableConfig:
    return TableConfig(
        table.name, table.key, unique=True, money_as_double=True, **settings
    )


_USER_PARENT = ParentConfig(shop.USERS.name, shop.USERS.key, ("created_at", UPDATED_AT))
_ORDER_PARENT = ParentConfig(shop.ORDERS.name, shop.ORDERS.key, (UPDATED_AT,))

USERS = _build_table_config(shop.USERS, change_column=UPDATED_AT)
ADDRESSES = _build_table_config(
    shop.ADDRESSES, change_column=UPDATED_AT, parent=_USER_PARENT
)
ORDERS = _build_table_config(
    shop.ORDERS,
    change_column=UPDATED_AT,
    columns=(
        "user_id",
        "order_id",
        "total_amount",
        "address_id",
        "order_date",
        "order_status",
        UPDATED_AT,
    ),
)
ORDER_ITEMS = _build_table_config(
    shop.ORDER_ITEMS, change_column=UPDATED_AT, parent=_ORDER_PARENT
)
PAYMENTS = _build_table_config(
    shop.PAYMENTS, change_column=UPDATED_AT, parent=_ORDER_PARENT
)
SHIPPING = _build_table_config(
    shop.SHIPPING, change_column=UPDATED_AT, parent=_ORDER_PARENT
)

# The catalogue tables are small, and a full refresh also removes deleted rows.
BRANDS = _build_table_config(shop.BRANDS)
CATEGORIES = _build_table_config(shop.CATEGORIES)
PRODUCTS = _build_table_config(shop.PRODUCTS)

SHOP_TABLE_CONFIGS = (
    USERS,
    ADDRESSES,
    BRANDS,
    CATEGORIES,
    PRODUCTS,
    ORDERS,
    ORDER_ITEMS,
    PAYMENTS,
    SHIPPING,
)
