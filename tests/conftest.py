import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from imagelens.plans.joins import BROADCAST_BYTES_SETTING
from imagelens.plans.ordering import SLICE_KEYS_SETTING
from imagelens.session import build_session
from imagelens.sources.warehouse import Warehouse
from tests.awkward_tables import make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def crowded_spark(spark) -> SparkSession:
    """Return a session with small-data optimisations disabled, so tiny inputs exercise the large-data query plans."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, -1)
    session.conf.set(SLICE_KEYS_SETTING, 7)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 3)
    return session


@pytest.fixture(params=["spark", "crowded_spark"])
def any_spark(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=0)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
