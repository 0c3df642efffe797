"""Shared fixtures: a local Spark session and the input data directories for tests."""

import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cinetally.sources import filesystem, keyed_table
from tests.awkward_tables import make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    """Yield a session with a large UTC offset to expose any dependence on its time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .appName("cinetally-tests")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config(
            "spark.executorEnv.PYTHONPATH", str(Path(__file__).resolve().parents[1])
        )
        .config("spark.buffer.pageSize", "1m")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), genre_names=[("Drama",), ("Comedy",)]
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a context manager that injects a failure just before or after a keyed table commit."""

    @contextmanager
    def inject_failure(number=1, committed=False):
        commit_counter = count(1)

        def commit_or_fail(spark, folder):
            should_fail = next(commit_counter) == number
            if committed or not should_fail:
                filesystem.mark_committed(spark, folder)
            if should_fail:
                raise OSError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(keyed_table, "mark_committed", commit_or_fail)
            yield

    return inject_failure
