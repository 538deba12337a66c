"""Tests that operators stay correct and keep partitions balanced when one key holds a third of the rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.latest import earliest_per_key, latest_per_key
from strata.operators.membership import prefilter_by_keys
from strata.operators.merge import upsert
from strata.operators.skew import find_hot_keys, lookup, with_group_stats
from tests.support import (
    LARGE_INPUT_CONF,
    to_multiset,
    largest_partition_share,
    get_physical_plan,
    create_session,
)

ROW_COUNT = 6000
# Twice the share each of the 16 partitions would hold if rows were evenly distributed.
MAX_PARTITION_SHARE = 0.125


@pytest.fixture(scope="module")
def cluster(spark):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
    }
    return create_session(spark, LARGE_INPUT_CONF | shuffle_conf)


@pytest.fixture(scope="module")
def rows(cluster):
    """Return skewed rows: a third have key 0, a tenth a null key. ``place`` is a permutation of ``id``."""
    return cluster.range(ROW_COUNT, numPartitions=16).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 != 0 THEN id % 500 END AS key",
        f"id * 7919 % {ROW_COUNT} AS place",
        "if(id % 400 < 4, id, NULL) AS value",
    )


def test_find_hot_keys_detects_skewed_keys_including_null(rows):
    hot_keys = find_hot_keys(rows, "key")
    assert to_multiset(
        rows.where(hot_keys.is_hot).select("key").distinct()
    ) == to_multiset([(0,), (None,)])
    assert not find_hot_keys(rows, "id")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_plain_join_without_skew(cluster, rows, how):
    lookup_df = cluster.range(400).selectExpr("int(id) AS key", "id * 2 AS double")
    result_df = lookup(rows, lookup_df, "key", "id", how)
    assert to_multiset(result_df) == to_multiset(
        rows.join(lookup_df, "key", how).select(*result_df.columns)
    )
    assert largest_partition_share(result_df) < MAX_PARTITION_SHARE
    assert "Broadcast" not in get_physical_plan(result_df)


def test_group_stats_match_window_aggregates_without_skew(rows):
    window = Window.partitionBy("key")
    result_df = with_group_stats(rows, "key", size=F.count("*"), first=F.min("id"))
    assert to_multiset(result_df) == to_multiset(
        rows.select("*", F.count("*").over(window), F.min("id").over(window))
    )
    assert largest_partition_share(result_df) < MAX_PARTITION_SHARE


def test_latest_and_earliest_per_key_keep_whole_rows_and_sort_nulls_first(spark):
    states_df = spark.sql(
        "VALUES (1, NULL, 'a'), (1, 2, NULL), (1, 1, 'b'), (2, NULL, 'c') AS states(key, place, value)"
    )
    assert to_multiset(latest_per_key(states_df, "key", "place")) == to_multiset(
        [(1, 2, None), (2, None, "c")]
    )
    assert to_multiset(earliest_per_key(states_df, "key", "place")) == to_multiset(
        [(1, None, "a"), (2, None, "c")]
    )


def test_target_is_prefiltered_only_when_batch_fits_broadcast_threshold(spark, cluster):
    assert (
        prefilter_by_keys(spark.range(1000), spark.range(0, 1000, 4), "id").count()
        == 250
    )
    target_df = cluster.range(10**13)
    batch_df = cluster.range(10**11)
    assert "Broadcast" not in get_physical_plan(
        upsert(target_df, batch_df, "id")
    ) + get_physical_plan(prefilter_by_keys(target_df, batch_df, "id"))
