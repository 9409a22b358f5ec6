import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from leafledger.sources import Database
from tests.odd_farm import generate_edge_case_farm
from tests.support import write_input_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Use a time zone with daylight saving time to verify that results are zone-independent.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = (
        SparkSession.builder.master("local[*]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_folder():
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_folder():
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_folder():
    return _sample_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return write_input_folder(
        tmp_path_factory.mktemp("odd"), generate_edge_case_farm(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_input_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def database(spark, tmp_path):
    return Database(spark, tmp_path / "database")
