import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward_data import (
    generate_edge_case_tables,
    generate_learnable_tables,
    write_tables,
)
from tests.support import LOW_THRESHOLD_SETTINGS, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(samples) -> str:
    return f"{samples}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(samples) -> str:
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def learnable_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("learnable"), **generate_learnable_tables()
    )


@pytest.fixture
def tight_limits(spark) -> Iterator[None]:
    with session_settings(spark, LOW_THRESHOLD_SETTINGS):
        yield
