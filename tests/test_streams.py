"""Tests that streaming jobs match a single-pass run across incremental input, failures and restarts."""

import json
import os
import shutil
import time
from datetime import date, timedelta
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import to_arrow_table, assert_same_rows, run_sql, run_sql_to_pandas
from tests.odd_tables import utc_timestamp
from tillcast.plans.ingest.staging_sql import STAGED_TURNOVER
from tillcast.sources.merge_table import MergeTable
from tillcast.streaming import arrivals, arrivals_sql, monitors, monitors_sql


class FileStreamSource:
    """A copy of the raw tables with one table replaced by a landing directory for incoming files."""

    def __init__(self, source, base_dir, table):
        shutil.copytree(
            source, base_dir / "in", ignore=shutil.ignore_patterns(f"{table}.parquet")
        )
        # copytree preserves the source's permissions, which may be read-only.
        (base_dir / "in").chmod(0o700)
        self.data_dir = str(base_dir / "in")
        self.output_dir = str(base_dir / "out")
        self.rows = pq.read_table(f"{source}/{table}.parquet")
        self.inbox = Path(self.data_dir, f"{table}.parquet")
        self.inbox.mkdir()

    def deliver(self, rows):
        """Write a file with an mtime 30 days before the previous one's, simulating a copy from an archive."""
        file_index = len(list(self.inbox.iterdir()))
        pq.write_table(rows, self.inbox / f"{file_index}.parquet")
        os.utime(
            self.inbox / f"{file_index}.parquet",
            (0, time.time() - timedelta(days=30 * file_index).total_seconds()),
        )

    def deliver_third(self, offset):
        self.deliver(self.rows.take(list(range(offset, len(self.rows), 3))))

    def run(self, spark, job):
        return job(spark, self.data_dir, self.output_dir, files_per_batch=1)


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (arrivals.stream_file_restage, "turnover_files", arrivals_sql.RESTAGED_LINES),
        (monitors.stream_daily_totals, "turnover", monitors_sql.DAILY_TOTALS),
        (monitors.stream_series_state, "turnover", monitors_sql.SERIES_STATE),
        (monitors.stream_outlier_alerts, "turnover", monitors_sql.OUTLIER_ALERTS),
        (monitors.stream_forecast_errors, "turnover", monitors_sql.MONTHLY_ERRORS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_mid_batch_failure_causes_no_data_loss_or_duplicates(
    spark, odd_dir, tmp_path, monkeypatch, job, table, statement
):
    source = FileStreamSource(odd_dir, tmp_path, table)
    if job is monitors.stream_outlier_alerts:
        job(spark, odd_dir, tmp_path / "whole")
        shutil.copytree(tmp_path / "whole/alert_fences", tmp_path / "out/alert_fences")
    source.deliver_third(0)
    source.run(spark, job)

    def replace_then_fail(*args, original_replace=MergeTable.replace):
        original_replace(*args)
        raise OSError("stopped after the first table was written")

    source.deliver_third(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped after"
    ):
        patch.setattr(MergeTable, "replace", replace_then_fail)
        source.run(spark, job)
    source.deliver_third(2)
    assert_same_rows(source.run(spark, job).toArrow(), run_sql(odd_dir, statement))


def test_enriched_and_quarantined_bookings_are_appended_exactly_once(
    spark, odd_dir, tmp_path
):
    source = FileStreamSource(odd_dir, tmp_path, "turnover")
    for offsets in ([0], [1, 2], []):
        for offset in offsets:
            source.deliver_third(offset)
        enriched_df = source.run(spark, arrivals.stream_enrich_turnover)
    assert_same_rows(
        enriched_df.toArrow(), run_sql(odd_dir, arrivals_sql.ENRICHED_TURNOVER)
    )
    quarantined_df = spark.read.parquet(
        f"{source.output_dir}/quarantine/null_revenue_stream"
    )
    assert enriched_df.count() + quarantined_df.count() == len(source.rows)


def test_restart_scores_new_requests_with_saved_model(spark, odd_dir, tmp_path):
    source = FileStreamSource(odd_dir, tmp_path, "forecast_requests")
    source.deliver_third(0)
    source.run(spark, arrivals.stream_score_requests)
    pq.write_table(
        to_arrow_table("turnover", []), f"{source.data_dir}/turnover.parquet"
    )
    source.deliver_third(1)
    source.deliver_third(2)
    resumed_df = source.run(spark, arrivals.stream_score_requests)
    assert_same_rows(
        resumed_df.toArrow(), arrivals.stream_score_requests(spark, odd_dir).toArrow()
    )


def test_malformed_lines_in_streamed_files_are_quarantined(spark, odd_dir, tmp_path):
    arrivals.stream_file_restage(spark, odd_dir, tmp_path)
    expected = run_sql_to_pandas(odd_dir, STAGED_TURNOVER).query("status != 'ok'")
    assert sorted(
        pd.read_parquet(tmp_path / "quarantine/restaged_lines").status
    ) == sorted(expected.status)


def test_outlier_alert_is_raised_updated_and_cleared(spark, odd_dir, tmp_path):
    source = FileStreamSource(odd_dir, tmp_path, "turnover")
    day = date(2018, 1, 2)
    baseline_rows = [
        (i, 1, 1, date(2017, 1, 1) + timedelta(i), 1, 100.0 + i, utc_timestamp(day))
        for i in range(20)
    ]
    source.deliver(to_arrow_table("turnover", baseline_rows))
    for row_id, revenue, expected in (
        (20, 5.0, [(5.0, "low")]),
        (21, 500.0, [(505.0, "high")]),
        (22, -400.0, []),
    ):
        source.deliver(
            to_arrow_table(
                "turnover", [(row_id, 1, 1, day, 1, revenue, utc_timestamp(day))]
            )
        )
        alerts_df = source.run(spark, monitors.stream_outlier_alerts)
        assert [
            (alert.total, alert.direction) for alert in alerts_df.collect()
        ] == expected


def count_rewritten_partitions(source, table):
    """Return the number of partitions rewritten by the last load and the table's total partition count."""
    manifest = json.loads(
        max(Path(source.output_dir, table, "manifests").glob("*.json")).read_text()
    )
    return len(manifest["last_touched"]), len(manifest["folders"])


@pytest.mark.parametrize(
    ("job", "table", "stored"),
    [
        (arrivals.stream_file_restage, "turnover_files", "current_files"),
        (monitors.stream_series_state, "turnover", "series_state"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_small_batch_rewrites_one_bucket_and_keeps_initial_bucketing(
    spark, odd_dir, tmp_path, job, table, stored
):
    source = FileStreamSource(odd_dir, tmp_path, table)
    source.deliver(source.rows[1:])
    source.run(spark, job)
    source.deliver(source.rows[:1])
    resumed_df = job(spark, source.data_dir, source.output_dir, buckets=2)
    rewritten_count, total_count = count_rewritten_partitions(source, stored)
    assert rewritten_count == 1 and total_count > 4
    assert_same_rows(resumed_df.toArrow(), job(spark, odd_dir).toArrow())


def test_small_batch_prunes_forecast_partitions(
    spark, sample_dir, tmp_path, monkeypatch
):
    source = FileStreamSource(sample_dir, tmp_path, "turnover")
    partitions_read = {}
    source.deliver(source.rows)
    expected = source.run(spark, monitors.stream_forecast_errors).toArrow()

    def spy_read(table, partitions=None, original_read=MergeTable.read):
        partitions_read[Path(table.path).name] = partitions
        return original_read(table, partitions)

    monkeypatch.setattr(MergeTable, "read", spy_read)
    source.deliver(
        run_sql(
            sample_dir,
            "FROM turnover SEMI JOIN past_forecasts USING (row_id) WHERE revenue > 0 LIMIT 1",
        )
    )
    assert_same_rows(
        source.run(spark, monitors.stream_forecast_errors).toArrow(), expected
    )
    assert (
        len(partitions_read["forecasts_by_id"])
        == 1
        < count_rewritten_partitions(source, "forecasts_by_id")[1]
    )


def test_request_batch_pushes_date_filter_down_to_weather_scan(
    spark, odd_dir, tmp_path, stored_plans
):
    source = FileStreamSource(odd_dir, tmp_path, "forecast_requests")
    source.deliver(
        to_arrow_table(
            "forecast_requests",
            [(row_id, 1, 10, date(2018, 8, 7), 1) for row_id in range(9)],
        )
    )
    source.run(spark, arrivals.stream_score_requests)
    assert (
        "GreaterThanOrEqual(obs_date,2018-08-07)" in stored_plans[-1]
        and "_salt" in stored_plans[-1]
    )
