"""Shared fixtures, including a small Spark session reused by all tests."""

import os
from pathlib import Path

import pytest

from slopeworks.session import get_or_create_session
from slopeworks.sources.folders import Folder
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    return get_or_create_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "2g",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "4",
            # The test data spans a DST transition in this time zone, which must not affect results.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sf0.01", "awkward"])
def tables(request, data_root, awkward_tables):
    """Return the input directory: standard tables, or small ones with edge cases and duplicates."""
    return awkward_tables if request.param == "awkward" else data_root / request.param


@pytest.fixture
def configure(spark):
    """Override Spark config values for the duration of a test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "out"))
