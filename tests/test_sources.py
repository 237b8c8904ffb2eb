"""Tests for readers, scratch storage and MergeTable."""

import time
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, timestamp_seconds, unix_seconds

from tillcast.errors import DataCheckError, MissingInputError, TillcastError
from tillcast.sources import files, scratch, tables
from tillcast.sources.csv_text import parse_csv_lines, field
from tillcast.sources.merge_table import (
    MergeTable,
    partition_by_month,
    read_merge_table,
)
from tillcast.sources.outputs import OutputStore
from tillcast.sources.scratch import create_literal_df

JANUARY = date(2018, 1, 5)
FEBRUARY = date(2018, 2, 5)


def test_missing_table_error_includes_table_name(spark, tmp_path):
    for reader in (tables.read_table, tables.stream_table):
        with pytest.raises(MissingInputError, match="input table turnover"):
            reader(spark, str(tmp_path), "turnover")


def test_schema_check_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    pq.write_table(
        pa.table({"row_id": ["1"], "model": ["m"]}), tmp_path / "past_forecasts.parquet"
    )
    with pytest.raises(
        DataCheckError,
        match="row_id should be bigint but is string; predicted .* is absent",
    ):
        tables.check_table_schema(spark, str(tmp_path), "past_forecasts")


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rows = [(1, ' a "quoted", padded text ', 0.1 + 0.2), (2, None, 1e-7)]
    schema = "id int, note string, x double"
    outputs = OutputStore(spark, tmp_path)
    outputs.write_csv("notes", create_literal_df(spark, rows, schema))
    assert (
        sorted(
            map(tuple, tables.read_csv(spark, outputs.path("notes"), schema).collect())
        )
        == rows
    )


def test_parse_csv_lines_preserves_line_numbers_and_header_across_chunks(spark):
    text = "\n".join(
        [
            "x,own_number",
            *("" if line_no % 5 == 0 else f"x,{line_no}" for line_no in range(2, 24)),
        ]
    )
    lines_df = parse_csv_lines(
        create_literal_df(spark, [(1, text)], "file_id int, text string"),
        "text",
        lines_per_chunk=4,
    )
    actual = sorted(
        map(tuple, lines_df.select("line_no", field("own_number")).collect())
    )
    assert actual == [
        (line_no, str(line_no)) for line_no in range(2, 24) if line_no % 5
    ]


def test_load_rejects_partially_written_table(spark, tmp_path):
    (tmp_path / "half").mkdir()
    pq.write_table(pa.table({"id": [1]}), tmp_path / "half" / "part-0.parquet")
    with pytest.raises(MissingInputError, match="finished table half"):
        OutputStore(spark, tmp_path).load("half", "id bigint")


def test_publish_json_does_not_overwrite_existing_file(spark, tmp_path):
    files.publish_json(spark, f"{tmp_path}/note.json", {"name": "Ä"})
    with pytest.raises(FileExistsError):
        files.publish_json(spark, f"{tmp_path}/note.json", {})
    assert files.read_json(spark, f"{tmp_path}/note.json") == {"name": "Ä"}
    assert files.list_names(spark, str(tmp_path)) == ["note.json"]


class TestScratch:
    @staticmethod
    def cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    def test_shared_dir_is_read_from_session_config(self):
        assert (
            scratch.get_shared_dir(
                self.cluster_session({"spark.checkpoint.dir": "hdfs:///s"})
            )
            == "hdfs:///s"
        )

    def test_cluster_requires_checkpoint_dir(self):
        with pytest.raises(TillcastError, match="spark.checkpoint.dir"):
            scratch.get_shared_dir(self.cluster_session({}))

    @pytest.mark.parametrize(
        "rows", [scratch.MAX_COLLECTED_ROWS, scratch.MAX_COLLECTED_ROWS + 1]
    )
    def test_summary_over_collect_limit_is_fully_written_to_storage(self, spark, rows):
        summary_df = scratch.materialize_summary(spark.range(rows))
        assert (summary_df.count(), bool(summary_df.inputFiles())) == (
            rows,
            rows > scratch.MAX_COLLECTED_ROWS,
        )

    def test_large_summary_is_computed_once(self, spark):
        row_counter = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                row_counter.add(len(batch))
                yield batch

        scratch.materialize_summary(
            spark.range(2 * scratch.MAX_COLLECTED_ROWS).mapInArrow(
                count_rows, "id long"
            )
        )
        assert row_counter.value == 2 * scratch.MAX_COLLECTED_ROWS

    def test_metrics_are_collected_during_materialization(self, spark):
        for num_rows, expected in ((0, [0, None]), (10, [10, 45])):
            materialized_df, metrics = scratch.materialize_with_metrics(
                spark.range(num_rows).distinct(), count("*"), F.sum("id")
            )
            assert (materialized_df.count(), metrics) == (num_rows, expected)

    def test_scope_cleans_up_only_its_own_directories(self, spark):
        unscoped_dir = scratch.create_scratch_dir(spark)
        with scratch.scratch_scope():
            scoped_dir = scratch.create_scratch_dir(spark)
            assert files.exists(spark, scoped_dir)
        assert files.exists(spark, unscoped_dir) and not files.exists(spark, scoped_dir)

    def test_materialized_timestamps_are_independent_of_system_time_zone(
        self, spark, monkeypatch
    ):
        with monkeypatch.context() as patch:
            patch.setenv("TZ", "Asia/Tokyo")
            time.tzset()
            summary_df = scratch.materialize_summary(
                spark.range(1).select(
                    timestamp_seconds(lit(1_500_000_000)).alias("instant")
                )
            )
        time.tzset()
        assert summary_df.select(unix_seconds("instant")).first()[0] == 1_500_000_000


class TestMergeTable:
    SCHEMA = "day date, n bigint"

    @pytest.fixture
    def table(self, spark, tmp_path):
        table = MergeTable(spark, str(tmp_path), self.SCHEMA, partition_by_month("day"))
        self.add(table, "first", (JANUARY, 1), (FEBRUARY, 2))
        return table

    def add(self, table, load_id, *rows):
        def sum_by_day(existing_df, updates_df):
            return (
                existing_df.union(updates_df).groupBy("day").agg(F.sum("n").alias("n"))
            )

        table.merge(
            load_id, create_literal_df(table.spark, rows, self.SCHEMA), sum_by_day
        )

    def test_merge_is_idempotent_and_rewrites_only_affected_partitions(self, table):
        january_files = table.read(["201801"]).inputFiles()
        self.add(table, "second", (FEBRUARY, 10))
        self.add(table, "second", (FEBRUARY, 10))
        assert dict(table.read().collect()) == {JANUARY: 1, FEBRUARY: 12}
        assert table.applied_loads() == ["first", "second"]
        assert table.read(["201801"]).inputFiles() == january_files
        assert [Path(folder).name for folder in table.superseded_folders()] == [
            "part=201802"
        ]

    def test_failed_merge_leaves_table_unchanged_and_can_be_retried(
        self, table, monkeypatch
    ):
        def fail_publish(*_):
            raise OSError("stopped")

        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(files, "publish_json", fail_publish)
            self.add(table, "second", (FEBRUARY, 10))
        assert dict(table.read().collect()) == {JANUARY: 1, FEBRUARY: 2}
        self.add(table, "second", (FEBRUARY, 10))
        assert dict(table.read().collect()) == {JANUARY: 1, FEBRUARY: 12}

    def test_replace_with_no_rows_clears_partition(self, table):
        table.replace("second", ["201801"], table.read([]))
        assert dict(table.read().collect()) == {FEBRUARY: 2}

    def test_read_merge_table_requires_only_path(self, spark, table):
        assert dict(read_merge_table(spark, table.path).collect()) == {
            JANUARY: 1,
            FEBRUARY: 2,
        }
        with pytest.raises(MissingInputError, match="no manifest"):
            read_merge_table(spark, f"{table.path}/elsewhere")
