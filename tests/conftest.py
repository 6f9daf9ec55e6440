"""Shared fixtures for the Spark session and the input table directories."""

import os

import pytest
from pyspark.sql import SparkSession

from eventlake.session import get_spark
from eventlake.sources.inputs import INPUT_SCHEMAS
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables

# VFORK is the cheapest way to spawn the chmod process that Hadoop runs for each local file.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xmn600m -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
    " -Djdk.lang.Process.launchMechanism=VFORK"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = get_spark(
        {
            "spark.master": "local[*,2]",
            "spark.buffer.pageSize": "2m",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.driver.memory": "4g",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(INPUT_SCHEMAS, [])
    )


@pytest.fixture(params=["medium_data", "awkward_data"])
def any_data(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
