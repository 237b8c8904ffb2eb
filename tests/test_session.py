"""Tests for session configuration, task sizing and concurrent execution."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle

from tillcast import session
from tillcast.models.linear import ridge


def test_explicit_setting_overrides_recommended_default(spark, configure):
    explicit_key, default_key, *_ = session.RECOMMENDED_SETTINGS
    configure({explicit_key: "false"})
    conf = session.get_session().conf
    assert (conf.get(explicit_key), conf.get(default_key)) == (
        "false",
        session.RECOMMENDED_SETTINGS[default_key],
    )


def test_task_count_respects_rows_per_task_bounds(spark):
    assert (
        session.compute_task_count(spark, 0)
        == session.compute_task_count(spark, session.MIN_ROWS_PER_TASK)
        == 1
    )
    assert (
        session.compute_task_count(spark, 10**12) == 10**12 / session.MAX_ROWS_PER_TASK
    )


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert session.run_concurrently(
        spark, [spark.range(num_rows).count for num_rows in (3, 1, 2)]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])


def test_task_code_unpickles_without_package_installed(tmp_path):
    script = "import pickle, sys; sys.modules['tillcast'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(ridge),
        cwd=tmp_path,
        check=True,
    )
