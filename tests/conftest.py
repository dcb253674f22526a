"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from dialscope.operators import skew
from dialscope.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with a midnight DST gap. Results must not depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample data sets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def tiny_splits(spark):
    """Limit input splits to 16 KB."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.fixture(params=["whole files", "in splits"])
def any_split_size(request):
    """Run a test with both whole files and small input splits."""
    if request.param == "in splits":
        request.getfixturevalue("tiny_splits")


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins by treating every table as over the size threshold."""
    monkeypatch.setattr(skew, "BROADCAST_LIMIT_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
