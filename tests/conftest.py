"""Fixtures shared by all tests."""

import os
from itertools import count
from pathlib import Path

import pytest

from ringledger import Warehouse, build_session
from tests.awkward import generate_edge_case_tables
from tests.samples import write_feeds


@pytest.fixture(scope="session")
def spark():
    """Create a session in a zone with its own DST transitions to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.ui.retainedExecutions": "5",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_feeds(data_dir) -> str:
    """Return the path to six months of realistic sample feeds."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_feeds(spark, tmp_path_factory) -> str:
    """Write small feeds with many nulls, ties, duplicates and boundary values."""
    return write_feeds(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session", params=["sample_feeds", "awkward_feeds"])
def any_feeds(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def feeds_with(spark, tmp_path):
    """Return a factory that writes the given rows as feeds, leaving all other inputs empty."""
    counter = count()
    return lambda **tables: write_feeds(tmp_path / f"feeds{next(counter)}", **tables)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
