"""Register lake tables under permanent names in the session catalog, for readers that don't use this library."""

from __future__ import annotations

from pyspark.sql.types import StructType

from strata.errors import ConfigurationError
from strata.lake.parts import Part
from strata.lake.table import Table

# Table property that identifies catalog entries created by this library. Its value is the lake table's path.
ORIGIN_PROPERTY = "strata.table"


def register(table: Table, database: str, name: str) -> None:
    """Compact the table and point the external Parquet table ``database.name`` at its current version.

    A snapshot-based SCD2 table becomes a view over two external tables, ``name_newest`` and ``name_closed``.

    Call this again after each load. Readers of a table switch to the new version atomically unless
    the schema has changed. With a Hive metastore, other engines can read the tables too.
    """
    spark = table.spark
    version = table.compact(closed=True)
    schema = table.schema(version)
    qualified_name, newest_name, closed_name = (
        f"`{database}`.`{name}{suffix}`" for suffix in ("", "_newest", "_closed")
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    if "scd_id" not in schema.names:
        _register_external_table(table, qualified_name, version.base, schema)
        return
    _is_registered(table, qualified_name)
    _register_external_table(table, closed_name, version.closed, schema)
    _register_external_table(table, newest_name, version.base, schema)
    escaped_path = table.path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"""CREATE OR REPLACE VIEW {qualified_name} TBLPROPERTIES ('{ORIGIN_PROPERTY}' = '{escaped_path}')
        AS SELECT * FROM {newest_name} UNION ALL SELECT * FROM {closed_name}"""
    )


def _register_external_table(
    table: Table, qualified_name: str, parts: list[Part], schema: StructType
) -> None:
    spark = table.spark
    location = table.folder.join(parts[0].folder if parts else "no_rows")
    if _is_registered(table, qualified_name):
        if spark.table(qualified_name).schema == schema:
            spark.sql(
                f"ALTER TABLE {qualified_name} SET LOCATION :location",
                {"location": location},
            )
            return
        # The table is external, so dropping it does not delete any data files.
        spark.sql(f"DROP TABLE {qualified_name}")
    spark.sql(
        f"""CREATE TABLE {qualified_name} ({schema.toDDL()}) USING parquet
        LOCATION :location TBLPROPERTIES ('{ORIGIN_PROPERTY}' = :origin)""",
        {"location": location, "origin": table.path},
    )


def _is_registered(table: Table, qualified_name: str) -> bool:
    """Return whether the name exists in the catalog. Raise if it refers to anything other than this table."""
    if not table.spark.catalog.tableExists(qualified_name):
        return False
    if (
        dict(table.spark.sql(f"SHOW TBLPROPERTIES {qualified_name}").collect()).get(
            ORIGIN_PROPERTY
        )
        != table.path
    ):
        raise ConfigurationError(
            f"{qualified_name.replace('`', '')} exists and is not the table at {table.path}"
        )
    return True
