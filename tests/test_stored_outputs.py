"""Tests for the side effects of batch jobs: validation, persisted outputs and reports."""

import shutil
from datetime import date
from urllib.parse import unquote, unquote_plus

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    to_arrow_table,
    assert_same_rows,
    to_pandas,
    read_csv_folder,
    run_sql,
    run_sql_to_pandas,
    write_tables,
)
from tests.odd_tables import WEATHER_FILES, utc_timestamp
from tillcast.errors import DataCheckError, MissingInputError
from tillcast.plans.features import splits
from tillcast.plans.ingest import (
    csv_import,
    incremental,
    incremental_sql,
    staging,
    validation,
)
from tillcast.plans.scoring import handed_in
from tillcast.sources.outputs import OutputStore

DAY = date(2018, 1, 1)
BOOKING = (1, 1, 1, DAY, 1, 5.0, utc_timestamp(DAY))


def read_in_file_order(directory):
    return pd.concat(
        pd.read_parquet(path) for path in sorted(directory.glob("*.parquet"))
    )


def test_rerun_overwrites_staged_and_quarantined_lines(
    spark, sample_dir, odd_dir, tmp_path
):
    for data_dir in (sample_dir, odd_dir):
        lines = to_pandas(staging.stage_turnover_files(spark, data_dir, tmp_path))
        readings = to_pandas(staging.stage_weather_files(spark, data_dir, tmp_path))
    quarantined = pd.read_parquet(tmp_path / "quarantine/turnover_lines")
    staged = pd.read_parquet(tmp_path / "staged_turnover")
    assert len(staged) == (lines.status == "ok").sum() == len(lines) - len(quarantined)
    assert (
        dict(zip(quarantined.raw_line, quarantined.status))["1,,2018-01-06,NaN"]
        == "bad_revenue"
    )
    for station, count in readings.station.value_counts().items():
        assert len(pd.read_parquet(tmp_path / f"staged_weather_{station}")) == count
    assert sorted(pd.read_parquet(tmp_path / "quarantine/weather_lines").status) == [
        "bad_date",
        "bad_shape",
    ]


def test_all_bookings_are_written_in_sorted_order(spark, odd_dir, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    splits.sorted_table_ends(spark, odd_dir, tmp_path)
    expected = run_sql_to_pandas(
        odd_dir, "FROM turnover ORDER BY sale_date, shop_id, product_group, row_id"
    )
    assert list(read_in_file_order(tmp_path / "sorted_turnover").row_id) == list(
        expected.row_id
    )


def test_weather_upsert_is_idempotent(spark, odd_dir, tmp_path):
    first, second = (
        incremental.weather_upsert(spark, odd_dir, tmp_path).toArrow() for _ in range(2)
    )
    assert_same_rows(second, first)
    assert len(list((tmp_path / "weather/manifests").glob("*.json"))) == 2


def test_late_arriving_weather_file_does_not_overwrite_newer_data(
    spark, odd_dir, tmp_path
):
    initial_dir = shutil.copytree(odd_dir, tmp_path / "early")
    pq.write_table(
        to_arrow_table("weather_files", WEATHER_FILES[:1]),
        initial_dir / "weather_files.parquet",
    )
    incremental.weather_upsert(spark, str(initial_dir), tmp_path)
    merged_df = incremental.weather_upsert(spark, odd_dir, tmp_path)
    assert_same_rows(
        merged_df.toArrow(), run_sql(odd_dir, incremental_sql.UPSERTED_WEATHER)
    )


def test_late_arriving_bookings_are_merged_into_panel(spark, odd_dir, tmp_path):
    landing_dir = tmp_path / "in/turnover.parquet"
    landing_dir.mkdir(parents=True)
    for batch_index, predicate_prefix in enumerate(["NOT", "", "false AND"]):
        batch_query = f"FROM turnover WHERE {predicate_prefix} (year(sale_date) = 2016 AND row_id % 3 = 0)"
        pq.write_table(
            run_sql(odd_dir, batch_query), landing_dir / f"{batch_index}.parquet"
        )
        merged_df = incremental.panel_incremental_merge(
            spark, str(landing_dir.parent), tmp_path, cutoffs=[]
        )
    assert_same_rows(
        merged_df.toArrow(), run_sql(odd_dir, incremental_sql.MERGED_PANEL)
    )
    assert (
        len(
            incremental.get_panel_table(
                OutputStore(spark, tmp_path)
            ).superseded_folders()
        )
        == 12
    )


def test_failed_panel_merge_resumes_from_next_load(
    spark, odd_dir, tmp_path, monkeypatch
):
    def fail_after_two_loads(
        panel, load_id, bookings_df, original_merge=incremental.merge_bookings
    ):
        if len(panel.applied_loads()) == 2:
            raise OSError("stopped")
        original_merge(panel, load_id, bookings_df)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(incremental, "merge_bookings", fail_after_two_loads)
        incremental.panel_incremental_merge(spark, odd_dir, tmp_path)
    resumed_df = incremental.panel_incremental_merge(spark, odd_dir, tmp_path)
    assert_same_rows(
        resumed_df.toArrow(), run_sql(odd_dir, incremental_sql.MERGED_PANEL)
    )
    assert (
        len(incremental.get_panel_table(OutputStore(spark, tmp_path)).applied_loads())
        == 4
    )


def test_incremental_panel_merge_adds_only_new_bookings(spark, odd_dir, tmp_path):
    initial_dir = write_tables(tmp_path / "early")
    pq.write_table(
        run_sql(odd_dir, "FROM turnover WHERE received_at < '2018-05-20'"),
        f"{initial_dir}/turnover.parquet",
    )
    incremental.panel_incremental_merge(spark, initial_dir, tmp_path)
    merged_df = incremental.panel_incremental_merge(
        spark, odd_dir, tmp_path, [date(2017, 1, 1), date(2018, 6, 9)]
    )
    assert_same_rows(
        merged_df.toArrow(), run_sql(odd_dir, incremental_sql.MERGED_PANEL)
    )


def test_export_writes_sorted_file_per_model_for_any_model_name(
    spark, odd_dir, tmp_path
):
    summary = to_pandas(
        handed_in.export_submissions(spark, odd_dir, tmp_path)
    ).set_index("model")
    partition_dirs = list(tmp_path.glob("submissions/model=*"))
    assert len(partition_dirs) == len(summary)
    for partition_dir in partition_dirs:
        submission = read_csv_folder(partition_dir)
        model_name = unquote_plus(unquote(partition_dir.name.removeprefix("model=")))
        assert (
            list(submission.columns) == ["id", "umsatz"]
            and submission.id.is_monotonic_increasing
            and submission.id.is_unique
        )
        assert len(submission) == summary.n.get(model_name, summary.n[""])


class TestCsvImport:
    # Synthetic exports for a single shop; one booking has a deliberately invalid date.
    EXPORTS = {
        "turnover": "Datum,Warengruppe,Umsatz\r\n2018-01-01,1,10.5\r\n2018-01-02,1,NaN\r\n2018-02-30,1,3\r\n",
        "forecast_requests": "id,Datum,Warengruppe\n1808011,2018-08-01,1\n",
        "weather_main": "\ufeffDatum,Temperatur,Wettercode\n2018-01-01,4.5,61.0\n",
        "festival_days": "Datum,Stadtfest\n2018-01-02,1\n",
        "holidays": 'Date,Holiday Name (English)\n01.01.2018,"New Year, first day"\n',
    }

    def test_table_without_export_keeps_existing_rows(self, spark, tmp_path):
        raw_dir = write_tables(tmp_path / "raw", festival_days=[(1, DAY, 1)])
        (tmp_path / "turnover.csv").write_text(self.EXPORTS["turnover"])
        csv_import.import_csv_files(spark, str(tmp_path), raw_dir)
        assert len(pd.read_parquet(f"{raw_dir}/festival_days.parquet")) == 1

    def test_error_identifies_missing_export_or_column(self, spark, tmp_path):
        with pytest.raises(MissingInputError, match="turnover export"):
            csv_import.import_csv_files(spark, str(tmp_path), tmp_path / "raw")
        (tmp_path / "turnover.csv").write_text("Warengruppe,Umsatz\n1,2\n")
        with pytest.raises(DataCheckError, match="sale_date"):
            csv_import.import_csv_files(spark, str(tmp_path), tmp_path / "raw")
