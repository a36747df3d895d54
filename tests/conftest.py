import os
from pathlib import Path

import pytest

from tests.support import awkward
from tests.support.folders import write_input_tables
from tillcast.session import build_session, get_local_spark_conf


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session with an unusual time zone and tiny Arrow batches. Neither should affect results."""
    session = build_session(
        {
            **get_local_spark_conf(cores=4, memory="4g"),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the sample tables at the smallest scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_tables() -> dict[str, list[dict]]:
    return awkward.tables()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, spark, awkward_tables) -> str:
    return write_input_tables(tmp_path_factory.mktemp("awkward"), awkward_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, spark) -> str:
    """Input folder in which all tables are empty except for settings and models."""
    return write_input_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def folder_with(tmp_path_factory, spark):
    """Factory that writes the given tables to a new input folder."""
    return lambda **tables: write_input_tables(tmp_path_factory.mktemp("input"), tables)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
