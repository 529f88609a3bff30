from __future__ import annotations

import os

import pytest

from staycast import build_session
from tests import awkward
from tests.support import setting, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "5000",
        # The tests run thousands of tiny jobs, so JIT compilation and plan descriptions would dominate the runtime.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("staycast-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write the small edge-case tables and return their directory."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    (data_dir / "forecasts").mkdir()
    return write_tables(data_dir)


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins, so that every lookup takes the code path for large tables."""
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield
