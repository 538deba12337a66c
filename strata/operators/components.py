"""Connected components of rows that are linked, directly or transitively, by shared values.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The iteration count is logarithmic in the length of the longest chain,
the edge count never grows, and a value shared by n rows produces O(n) edges rather than O(n^2).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from strata.operators.skew import lookup, with_group_stats
from strata.runtime.scratch import StagingArea, stage


def group_linked_records(
    df: DataFrame, key: str, link_columns: list[Column]
) -> DataFrame:
    """Return each ``key`` with its component's minimum key (``group_id``) and size (``group_size``).

    Two rows are linked if they have equal non-null values for any one of ``link_columns``.
    """
    link_values = df.select(
        F.col(key).alias("node"),
        F.posexplode(F.array(*link_columns)).alias("kind", "value"),
    )
    with_min_node = with_group_stats(
        link_values.where("value IS NOT NULL"), ["kind", "value"], low=F.min("node")
    )
    edges = with_min_node.where("low < node").select(F.col("node").alias("high"), "low")

    components = find_connected_components(edges)
    sizes = components.groupBy("low").agg((F.count("*") + 1).alias("group_size"))
    members = lookup(components, sizes, "low", row_key="high").select(
        "high", "low", "group_size"
    )
    grouped = members.union(sizes.select("low", "low", "group_size")).toDF(
        key, "group_id", "group_size"
    )
    return lookup(df.select(key), grouped, key, row_key=key).select(
        key,
        F.coalesce("group_id", key).alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Reduce ``high``-to-``low`` edges to one edge from each non-root node to its component's minimum node."""
    with StagingArea() as staging:
        edges = staging.stage(edges)
        while True:
            observation = Observation()
            next_edges = _small_star(_large_star(edges)).observe(
                observation, F.count_if("moved").alias("moved")
            )
            edges = staging.stage(next_edges.drop("moved"))
            if not observation.get["moved"]:
                return stage(edges)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = (
        edges.groupBy("high").agg(F.min("low").alias("lower")).toDF("low", "lower")
    )
    return lookup(edges, min_neighbours, "low", row_key="high").select(
        "high",
        F.coalesce("lower", "low").alias("low"),
        F.col("lower").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    moved = F.col("moved") | (F.col("low") != F.col("lowest"))
    source = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        with_group_stats(edges, "high", lowest=F.min("low"))
        .groupBy(source.alias("high"), F.col("lowest").alias("low"))
        .agg(F.bool_or(moved).alias("moved"))
    )
