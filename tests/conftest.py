"""Shared pytest fixtures, including the Spark session and the input data directories."""

import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, randn

from tests.helpers import SimulatedJobFailure, get_formatted_plan
from tests.odd_tables import write_edge_case_tables
from tillcast.session import get_session
from tillcast.sources.scratch import materialize


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the smallest sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    """Return the directory of a sample dataset ten times larger, for accuracy tests."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write small synthetic tables of edge-case rows and return their directory."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session", params=["sample_dir", "odd_dir"])
def data_dir(request):
    """Parametrize a test over the sample and edge-case directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def planted(spark):
    """Return synthetic data with collinear and constant features and a target with a nonlinear component."""
    random_df = spark.range(4_000, numPartitions=3).withColumns(
        {"a": randn(1), "b": randn(20), "noise": randn(300)}
    )
    a, b = col("a"), col("b")
    derived_cols = {
        "twice_a": 2 * a + 1,
        "flat": lit(0.3),
        "zero": lit(0.0),
        "year": 2013 + col("id") % 6,
    }
    return materialize(
        random_df.withColumns(
            derived_cols | {"y": 100 + 5 * a + 20 * F.abs(b) + col("noise")}
        )
    )


@pytest.fixture
def stop_at():
    """Return a context manager that injects a failure into a function and asserts that it propagates.

    The first ``after`` calls run normally; every later call raises ``SimulatedJobFailure``.
    """

    @contextmanager
    def inject_failure(target, name, after=0):
        original = getattr(target, name)
        call_counter = count()

        def call_or_fail(*args, **kwargs):
            if next(call_counter) >= after:
                raise SimulatedJobFailure
            return original(*args, **kwargs)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedJobFailure):
            patch.setattr(target, name, call_or_fail)
            yield

    return inject_failure


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of every Parquet write in the test, in order."""
    plans = []

    def capture_plan_and_write(writer, *args, write=DataFrameWriter.parquet, **kwargs):
        plans.append(get_formatted_plan(writer._df))
        write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
