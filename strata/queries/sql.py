"""Builders for DuckDB SQL fragments shared across queries."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from strata.sources.shop import (
    ADDRESSES,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    SHIPPING,
    USERS,
    SourceTable,
)


def union(selects: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({select})" for select in selects)


def clean_text(text: str) -> str:
    trimmed = f"trim(coalesce({text}, 'Unknown'), ' ')"
    # DuckDB also uses simple case mapping, except that it uppercases the sharp s (U+00DF).
    return f"(if({trimmed}[1] = 'ß', 'ß', upper({trimmed}[1])) || lower({trimmed}[2:]))"


def folded(text: str) -> str:
    return f"lower(trim({text}, ' '))"


def cast_money(amount: str) -> str:
    return f"CAST({amount} AS DECIMAL(38, 2))"


def seconds_between(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def states(table: SourceTable, before: datetime | None = None) -> str:
    """Build SQL for the union of the exported rows, with null ``change_id``, and the deduplicated change log."""
    commit_filter = f"committed_at < '{before}'" if before else "true"
    return f"(FROM {table.name} UNION ALL BY NAME SELECT DISTINCT * FROM {table.log} WHERE {commit_filter})"


def first_row_per_key(relation: str, key: str, order_by: str) -> str:
    # Avoid row_number(): DuckDB 2.0 rewrites it into a form that can sort a null before a negative number.
    return f"(FROM {relation} QUALIFY count(*) OVER (PARTITION BY {key} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING) = 1)"


def latest_state(table: SourceTable, before: datetime | None = None) -> str:
    """Build SQL for the table with its change log applied."""
    if not table.log:
        return table.name
    latest_rows = first_row_per_key(
        states(table, before), table.key, "change_id DESC NULLS LAST"
    )
    return f"(SELECT * EXCLUDE (change_id, committed_at) FROM {latest_rows})"


def versions(table: SourceTable, before: datetime | None = None) -> str:
    """Build SQL for SCD2 history: one row per key and ``updated_at``, with ``valid_from`` and ``valid_to``."""
    deduplicated = first_row_per_key(
        states(table, before), f"{table.key}, updated_at", "change_id DESC NULLS LAST"
    )
    return f"""(
        SELECT *, updated_at AS valid_from,
            lead(updated_at) OVER (PARTITION BY {table.key} ORDER BY updated_at) AS valid_to
        FROM {deduplicated} WHERE updated_at IS NOT NULL)"""


def upsert(target: str, batch: str, key: str) -> str:
    return f"(FROM {target} AS target ANTI JOIN {batch} AS batch USING ({key}) UNION ALL BY NAME FROM {batch})"


def seen(
    table: SourceTable,
    load_time: datetime,
    replay: bool = True,
    before: datetime | None = None,
) -> str:
    """Build SQL for the table's source extract, with audit columns and any timestamps inherited from its parent."""

    def relation_sql(source_table: SourceTable) -> str:
        return latest_state(source_table, before) if replay else source_table.name

    relation = relation_sql(table)
    if table is ADDRESSES:
        relation += f" LEFT JOIN (SELECT user_id, created_at, updated_at FROM {relation_sql(USERS)}) USING (user_id)"
    elif table in (ORDER_ITEMS, PAYMENTS, SHIPPING):
        relation += f" LEFT JOIN (SELECT order_id, updated_at FROM {relation_sql(ORDERS)}) USING (order_id)"
    return f"(SELECT *, TIMESTAMPTZ '{load_time}+00' AS _ingested_at, 'postgres_oltp' AS _source_system FROM {relation})"


def load_ctes(
    key: str, initial_rows: str, incremental_loads: Sequence[tuple[str, datetime]]
) -> str:
    """Build a WITH clause for a full load followed by incremental loads, given as (source rows, interval start) pairs.

    For load n, counted from 1, it defines ``batch<n>`` (the rows written to bronze), ``bronze<n>``,
    ``opened<n>`` (the SCD2 versions it inserts) and ``versions<n>`` (all versions so far).
    """
    ctes = [
        f"batch1 AS {initial_rows}",
        "bronze1 AS (FROM batch1)",
        "opened1 AS (FROM bronze1 WHERE updated_at IS NOT NULL)",
        "versions1 AS (FROM opened1)",
    ]
    for n, (relation, interval_start) in enumerate(incremental_loads, start=2):
        ctes += [
            f"batch{n} AS (FROM {relation} WHERE updated_at >= '{interval_start}' OR NOT EXISTS (FROM bronze{n - 1}))",
            f"bronze{n} AS {upsert(f'bronze{n - 1}', f'batch{n}', key)}",
            f"""opened{n} AS (
                FROM bronze{n} AS b ANTI JOIN versions{n - 1} AS v ON v.{key} = b.{key} AND v.updated_at >= b.updated_at
                WHERE b.updated_at IS NOT NULL)""",
            f"versions{n} AS (FROM versions{n - 1} UNION ALL FROM opened{n})",
        ]
    return "WITH " + ",\n".join(ctes)
