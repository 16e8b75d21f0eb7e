import pytest
from pyspark.sql import DataFrame

from sensorloom.llm.frames import materialize
from tests.llm.corpus import documents, make_edge_case_rows


@pytest.fixture(scope="session")
def odd() -> list[tuple]:
    return make_edge_case_rows()


@pytest.fixture(scope="session")
def odd_docs(spark, odd) -> DataFrame:
    return materialize(documents(spark, odd), "odd")


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return documents(spark, [])
