import os

import pytest

from fraudsieve.schema import TABLE_SCHEMAS
from fraudsieve.session import build_session
from tests.odd_tables import make_edge_case_tables
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with daylight saving time to catch jobs that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001/ and sf0.01/."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def data_dir():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(params=["data_dir", "odd_dir"])
def any_dir(request):
    """Parametrize a test over the sample tables and the handwritten edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    tables = {name: [] for name in TABLE_SCHEMAS} | {
        "scorer_terms": make_edge_case_tables()["scorer_terms"]
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture
def as_if_large(spark):
    """Disable partition coalescing and automatic broadcast joins so small inputs exercise large-input code paths."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, overrides):
        yield
