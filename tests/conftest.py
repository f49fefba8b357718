import os

import pytest

from scorekeep.session import build_session, session_settings
from scorekeep.sources.tables import create_scratch_schema
from tests import awkward
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession that retries a failed task once, to mimic a cluster."""
    session = build_session(
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, spark):
    """Yield a directory of input tables.

    The edge-case dataset is read in a time zone with a DST transition inside its date range.
    """
    time_zone = "America/New_York" if request.param == "awkward" else "UTC"
    with session_settings(spark, {"spark.sql.session.timeZone": time_zone}):
        yield request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def schema(spark):
    return create_scratch_schema(spark)
