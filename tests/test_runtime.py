"""Tests for staging, size estimation and concurrent job execution."""

from pathlib import Path
from threading import Event
from unittest.mock import Mock

import pytest

from strata.errors import ConfigurationError
from strata.runtime.scratch import StagingArea, get_shared_dir, stable
from strata.runtime.session import run_concurrently
from strata.runtime.sizing import fits_broadcast, is_small


def test_staging_area_writes_to_shared_dir_and_cleans_up_on_exit(spark):
    with StagingArea() as staging:
        files = [
            Path(file.removeprefix("file://"))
            for file in staging.stage(spark.range(5)).inputFiles()
        ]
        assert files and all(
            file.exists() and file.is_relative_to(get_shared_dir(spark))
            for file in files
        )
    assert not any(file.exists() for file in files)
    assert get_shared_dir(spark) == spark.conf.get("spark.checkpoint.dir")


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_only_large_input_is_staged(spark, large):
    assert not stable(spark.range(5)).inputFiles()
    assert stable(large.range(5)).inputFiles()


def test_size_checks_ignore_filter_selectivity(spark):
    filtered_df = spark.range(10**10).where("id % 1000000000 = 0")
    assert not is_small(filtered_df) and not fits_broadcast(filtered_df)
    assert is_small(spark.range(10)) and fits_broadcast(spark.range(10))


def test_run_concurrently_waits_for_all_jobs_before_raising_first_error(spark):
    failure_event, results = Event(), []

    def fail():
        failure_event.set()
        raise ValueError("first")

    with pytest.raises(ValueError, match="first"):
        run_concurrently(
            spark,
            [
                fail,
                lambda: results.append(failure_event.wait() and spark.range(3).count()),
            ],
        )
    assert results == [3]
