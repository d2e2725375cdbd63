import os
from pathlib import Path

import pytest

from nextreel.session import session_builder
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """SparkSession in a time zone with DST, since results must not depend on the time zone."""
    session = (
        session_builder("tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("scratch")))
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory with all input tables, large enough to train models on."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Directory with small versions of all input tables, filled with edge-case rows."""
    data_dir = tmp_path_factory.mktemp("odd")
    odd_tables.write_tables(data_dir, odd_tables.make_rows())
    return str(data_dir)
