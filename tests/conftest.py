import os
from pathlib import Path

import pytest

from lineworks.session import build_session
from tests.samples import generate_dirty_tables, write_tables

# The tests run thousands of tiny jobs, too short to benefit from the optimising JIT compiler.
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Some tests aggregate stage metrics. Above this limit, Spark evicts even recent stages.
            "spark.ui.retainedStages": "100000",
            # The DST transition on 2024-03-31 skips an hour, which exposes unintended time zone conversions.
            "spark.sql.session.timeZone": "Europe/Berlin",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _sample_tables_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables.")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_plant() -> str:
    return _sample_tables_path("sf0.001")


@pytest.fixture(scope="session")
def medium_plant() -> str:
    return _sample_tables_path("sf0.01")


@pytest.fixture(scope="session")
def large_plant() -> str:
    return _sample_tables_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_plant(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_dirty_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_plant(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def many_partitions(spark):
    """Disable automatic broadcast joins and partition coalescing, so small inputs are planned like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
