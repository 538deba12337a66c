"""Run user-defined SQL against a source and a lake. Tables are named ``source_<name>`` and ``<layer>_<name>``."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from strata.errors import ConfigurationError
from strata.lake.layout import Lake
from strata.lake.table import Table
from strata.sources.base import Source

SOURCE_PREFIX = "source_"

# SQL as a single string or a sequence of lines.
Statement = str | Sequence[str]


def select(
    statement: Statement, source: Source | None = None, lake: Lake | None = None
) -> DataFrame:
    """Run a SELECT query against the current state of the tables. Other statement types are rejected.

    Tables are exposed as common table expressions around the query, so no temporary views remain in the session.
    """
    spark = (source or lake).spark
    sql_text = (
        (statement if isinstance(statement, str) else "\n".join(statement))
        .rstrip()
        .removesuffix(";")
    )
    lake_tables = {
        f"{layer}_{name}".lower(): table
        for (layer, name), table in (lake.tables() if lake else {}).items()
    }
    query = f"SELECT * FROM (\n{sql_text}\n)"
    table_dfs = {}
    try:
        for name in _get_referenced_tables(spark, query):
            if name.lower() in lake_tables:
                table_dfs[name.lower()] = lake_tables[name.lower()].read()
            elif source and name.lower().startswith(SOURCE_PREFIX):
                table_dfs[name.lower()] = source.read(name[len(SOURCE_PREFIX) :])
        if table_dfs:
            cte_definitions = ", ".join(
                f"{name} AS (SELECT * FROM {{{name}}})" for name in table_dfs
            )
            query = (
                f"WITH {cte_definitions} {query.replace('{', '{{').replace('}', '}}')}"
            )
        return spark.sql(query, **table_dfs)
    except AnalysisException as error:
        raise ConfigurationError(
            f"the statement cannot be run: {str(error).strip().splitlines()[0]}"
        ) from error


def materialise_query(
    statement: Statement, source: Source | None, lake: Lake, name: str
) -> Table:
    """Write the full query result to ``marts_<name>``. An existing table is replaced only if the write succeeds."""
    table = lake.mart(name)
    table.replace(select(statement, source, lake))
    return table


def _get_referenced_tables(spark: SparkSession, query: str) -> set[str]:
    """Return the table names in the query's parsed logical plan, excluding its own CTEs."""
    plan_text = (
        spark._jsparkSession.sessionState().sqlParser().parsePlan(query).treeString()
    )
    cte_names = {
        name
        for names in re.findall(r"CTE \[([\w, ]+)\]", plan_text)
        for name in names.split(", ")
    }
    return set(re.findall(r"UnresolvedRelation \[(\w+)\]", plan_text)) - cte_names
