"""Shared fixtures, including the Spark session and test data directories."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from matinee.runtime import SETTINGS_PREFIX, local_session, get_work_accumulator
from matinee.sources import files, versions
from tests import samples


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        help="run all query tests on this folder under TEST_DATA_DIR, such as sf0.01",
    )


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Allow one retry per task to mimic cluster behavior.
    session = local_session(4, "6g", {"spark.master": "local[4, 2]"})
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def given_folder(request: pytest.FixtureRequest) -> str:
    return os.path.join(
        os.environ["TEST_DATA_DIR"],
        request.config.getoption("--tables", None) or "sf0.001",
    )


@pytest.fixture(scope="session")
def sample_folder(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Return a directory of synthetic tables from ``samples``, unless overridden by ``--tables``."""
    if request.config.getoption("--tables", None):
        return request.getfixturevalue("given_folder")
    return samples.write_tables(tmp_path_factory.mktemp("tables"))


@pytest.fixture(scope="session")
def folder_of() -> Callable[[str], str]:
    """Return a function mapping a scale factor to its test data directory, for search pruning tests."""
    return lambda scale: os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture
def work(spark: SparkSession) -> Callable[[], Counter]:
    """Return a function that reports tile work metrics since its last call or the start of the test."""
    accumulator = get_work_accumulator(spark)
    snapshots = [accumulator.value.copy()]

    def get_delta() -> Counter:
        snapshots.append(accumulator.value.copy())
        return snapshots[-1] - snapshots[-2]

    return get_delta


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def task_sizes(settings: Callable[[dict[str, str]], None]) -> Callable[..., None]:
    """Override task sizes for one test so that small inputs exercise the code paths for large, skewed tables."""
    return lambda **sizes: settings(
        {SETTINGS_PREFIX + name: str(size) for name, size in sizes.items()}
    )


@pytest.fixture
def stopped(monkeypatch):
    """Return a function that runs a job and interrupts it once everything but the commit marker is written."""
    original_create_file = files.create_file

    def fail_on_marker(spark, path, text=""):
        if versions.MARKERS_DIR in path:
            raise InterruptedError
        original_create_file(spark, path, text)

    def run_interrupted(job, *args):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(files, "create_file", fail_on_marker)
            job(*args)

    return run_interrupted
