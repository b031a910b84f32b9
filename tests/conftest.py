"""Shared fixtures for the Spark session and sample data folders."""

import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from haggle.session import start_session, with_defaults
from tests.generated import create_edge_case_data_folder

# Each example runs a full Spark job over many generated rows, so a few examples are enough.
settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    session = start_session(
        "haggle-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The suite runs many short jobs, which do not benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time to catch wall-clock values that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def edgy_tables(spark, tmp_path_factory) -> str:
    return create_edge_case_data_folder(tmp_path_factory.mktemp("edgy"))


@pytest.fixture(params=["data_dir", "edgy_tables"])
def any_tables(request) -> str:
    """Parametrise a test over the sample and edge-case data folders."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def start_ahead(request):
    """Yield a helper that submits a function for each selected test case in a module and returns futures by case.

    Query planning dominates the runtime on small tables, so running cases concurrently saves minutes.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield lambda func: {
            tuple(case.values()): pool.submit(func, **case) for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def configured(spark):
    """Yield a function that overrides Spark session settings for one test."""
    with ExitStack() as stack:

        def configure(overrides: dict[str, str]) -> None:
            for key, value in overrides.items():
                stack.callback(spark.conf.set, key, spark.conf.get(key))
                spark.conf.set(key, value)

        yield configure


@pytest.fixture(scope="module")
def as_if_large(spark):
    """Simulate large-table query plans by disabling automatic broadcast joins and partition coalescing."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with with_defaults(spark, conf):
        yield
