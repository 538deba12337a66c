import os
from pathlib import Path

import pytest

from strata.lake.layout import Lake
from strata.runtime.session import build_session
from tests.odd_shop import generate_edge_case_rows, write_export
from tests.support import LARGE_INPUT_CONF, create_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    # Disable the optimising JIT compiler: thousands of tiny jobs run faster without it.
    java_options = f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.system.home={base_dir}"
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": java_options,
    }
    session = build_session("strata-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def large(spark):
    """Return a non-UTC session that treats every input as large and disables size-based broadcasts."""
    return create_session(spark, LARGE_INPUT_CONF)


@pytest.fixture(params=["spark", "large"], ids=["small", "large"])
def session(request):
    """Run a test against both the small-table and large-table code paths."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path / "lake")


@pytest.fixture
def table(session, tmp_path):
    return Lake(session, tmp_path).bronze("things")


@pytest.fixture(scope="session")
def exports():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_export(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("odd"), generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_export(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def shops(spark, large, exports, odd_export, empty_export):
    """Map each shop dataset to the session and export used to check queries end to end against reference SQL."""
    return {
        "usual": (spark, exports / "sf0.001"),
        "odd": (large, odd_export),
        "empty": (spark, empty_export),
    }
