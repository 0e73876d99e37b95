import os
from pathlib import Path

import pytest

from candlewick import cli
from candlewick.session import build_session, session_settings
from candlewick.sources.table import BUCKETS_SETTING
from tests import awkward
from tests.builders import write_datasets

# Tests process too few rows to benefit from the optimising JIT compiler.
_FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseTransparentHugePages"


def pytest_addoption(parser):
    parser.addoption(
        "--datasets",
        default="awkward,empty,sf0.001",
        help="comma-separated data sets to run every query on: awkward, empty, or sample folders",
    )


def pytest_generate_tests(metafunc):
    if "dataset" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("datasets").split(",")
        metafunc.parametrize("dataset", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a daylight saving time zone, to catch code that assumes UTC."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
        # Listing a few local directories on the driver is faster than launching a Spark job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("tests", "local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write a small dataset of ties, nulls and other edge cases, and return its directory."""
    return write_datasets(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_datasets()
    )


@pytest.fixture(scope="session")
def dataset(request, tmp_path_factory) -> str:
    """Return the directory of one of the datasets selected by ``--datasets``."""
    if request.param == "awkward":
        return request.getfixturevalue("awkward_dir")
    if request.param == "empty":
        return write_datasets(tmp_path_factory.mktemp("empty"))
    return str(request.getfixturevalue("data_root") / request.param)


@pytest.fixture
def four_buckets(spark):
    """Configure new tables with four buckets, so symbols A and B hash to different buckets."""
    with session_settings(spark, {BUCKETS_SETTING: "4"}):
        yield


@pytest.fixture
def run_command(spark, monkeypatch):
    """Return a function that runs the CLI on the test session and returns its exit code."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    return lambda *args: cli.main(list(map(str, args)))
