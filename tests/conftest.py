"""Shared pytest fixtures for the Spark session and input data directories."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from claimloom.cli import find_jobs
from claimloom.operators import joins
from claimloom.session import session_builder
from tests.support.compare import collect_rows
from tests.support.folders import write_tables
from tests.support.made_up import generate_dirty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # Use a non-UTC time zone to verify that results do not depend on it.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory):
    """Return a directory of synthetic tables covering every type of data quality issue."""
    return write_tables(tmp_path_factory.mktemp("dirty"), generate_dirty_tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def sample_dir():
    """Return the sample dataset directory (about 1,000 beneficiaries)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(params=["dirty_dir", "sample_dir"])
def data_dir(request):
    """Parametrize a test over the dirty and sample data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Force large-table code paths: no broadcast joins, no partition coalescing, small shards."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 20)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the jobs for the module's selected tests and yield a ``(name, folder)`` result lookup.

    Jobs run concurrently because query planning dominates the runtime on small tables.
    """
    cases = [
        (test.callspec.params["name"], test.callspec.params["folder"])
        for test in request.session.items
        if test.module is request.module and "results" in test.fixturenames
    ]
    data_dirs = {folder: request.getfixturevalue(folder) for _, folder in cases}

    def run_job(name, folder):
        return collect_rows(find_jobs()[name](spark.newSession(), data_dirs[folder]))

    with ThreadPoolExecutor(4) as pool:
        futures = {case: pool.submit(run_job, *case) for case in dict.fromkeys(cases)}
        yield lambda name, folder: futures[name, folder].result()
        pool.shutdown(cancel_futures=True)
