import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from sensorloom.operators.slicing import SLICE_ROWS_SETTING
from sensorloom.session import build_session, preferring
from sensorloom.storage.database import Database
from tests import awkward
from tests.rows import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        {
            # Retry failed tasks once to mimic task retries on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # A time zone with a half-hour UTC offset exposes any dependence on local time.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def data_folder(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def database(spark) -> Database:
    return Database.scratch(spark)


@pytest.fixture
def small_slices(spark) -> Iterator[None]:
    """Lower the slice size so that keys with more than a few rows are split like skewed keys."""
    with preferring(spark, {SLICE_ROWS_SETTING: "7"}):
        yield
