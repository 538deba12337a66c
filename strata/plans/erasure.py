"""Account erasure for a lake where loads never delete data and tables retain previous versions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.lake.layout import Lake
from strata.lake.retention import find_obsolete_folders
from strata.lake.table import Table
from strata.operators.constraints import flag_known_keys
from strata.operators.skew import lookup
from strata.runtime.scratch import StagingArea
from strata.runtime.session import run_concurrently
from strata.sources.shop import ADDRESSES, USERS

# Matching rows are deleted from tables with any of these columns. Other tables only have their foreign keys nulled.
PII_COLUMNS = {"email", "password_hash", "phone_number", "full_address"}


def erase_accounts(lake: Lake, user_ids: DataFrame) -> list[str]:
    """Delete the PII rows of the accounts in ``user_ids`` and null all references to them and their addresses.

    Rewrites every table with a ``user_id`` or ``address_id``, without opening, closing or removing any SCD2
    version. If interrupted, rerun with the same ids. Erase the accounts in the source too, or a later load
    may re-ingest them.

    Previous table versions still contain the accounts. Those written through this ``lake`` instance are deleted.
    Returns the folders of the remaining ones, which the lake's owner must delete to complete the erasure.
    """
    tables = {
        location: table
        for location, table in lake.tables(dropped=True).items()
        if _ever_had_account_keys(table)
    }
    addresses = lake.bronze(ADDRESSES.name)
    with StagingArea() as staging:
        erased = {
            USERS.key: staging.stage(user_ids.select(USERS.key).dropna().distinct())
        }
        if addresses.exists():
            user_addresses = lookup(
                addresses.read(),
                erased[USERS.key],
                USERS.key,
                ADDRESSES.key,
                "left_semi",
            )
            erased[ADDRESSES.key] = staging.stage(
                user_addresses.select(ADDRESSES.key).distinct()
            )
        # Rewrite addresses last, because a rerun needs them to find the address references still to be nulled.
        for batch in (
            [table for table in tables.values() if table is not addresses],
            [addresses],
        ):
            rewrites = (
                partial(table.rewrite, partial(_apply_erasure, erased))
                for table in batch
                if table.exists()
            )
            run_concurrently(lake.spark, rewrites)
    return [
        path
        for table in tables.values()
        for path in table.remove_own(find_obsolete_folders(table, keep_versions=1))
    ]


def _ever_had_account_keys(table: Table) -> bool:
    schemas = (table.schema(version) for version in table.versions() if version.exists)
    return any({USERS.key, ADDRESSES.key} & set(schema.names) for schema in schemas)


def _apply_erasure(erased: dict[str, DataFrame], rows: DataFrame) -> DataFrame:
    original_df = rows
    has_pii = bool(PII_COLUMNS & set(rows.columns))
    for column in (name for name in erased if name in original_df.columns):
        ids = erased[column].select(
            F.col(column).try_cast(original_df.schema[column].dataType)
        )
        rows = flag_known_keys(
            rows, column, ids, original_df.columns, "_is_erased", keys_like=original_df
        )
        is_retained = ~F.col("_is_erased")
        rows = (
            rows.where(is_retained)
            if has_pii
            else rows.withColumn(column, F.when(is_retained, F.col(column)))
        )
        rows = rows.drop("_is_erased")
    return rows
