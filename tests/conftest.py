import os
from pathlib import Path

import pytest

from playlens.session import build_session
from tests import odd_rows
from tests.support import settings

TEST_SPARK_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.buffer.pageSize": "1m",
    "spark.log.level": "ERROR",
    # Test queries are too short to benefit from the optimizing JIT compiler or a large young generation.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC -Xmn200m",
    "spark.driver.memory": "2g",
}


def _get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", TEST_SPARK_SETTINGS)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory) -> str:
    """Return a directory containing the small sample tables plus edge-case rows."""
    data_dir = tmp_path_factory.mktemp("odd")
    odd_rows.write_edge_case_tables(small_dir, data_dir)
    return str(data_dir)


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def as_if_large(spark):
    """Simulate large-table query plans by disabling automatic broadcast joins and AQE partition coalescing."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield
