"""Write a job's tables, forecast files and reports to its output directory."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col

from tillcast.functions.numeric import null_counts
from tillcast.session import run_concurrently
from tillcast.sources import files
from tillcast.sources.scratch import create_scratch_dir, create_literal_df
from tillcast.sources.tables import column_names

log = logging.getLogger(__name__)

# The ``_SUCCESS`` marker distinguishes complete writes from partial ones, but some clusters disable it by default.
SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Codec for booking-level tables, where file size matters more than compression time.
HIGH_COMPRESSION_CODEC = "zstd"


class OutputStore:
    """Named outputs under one directory. Writing to an existing name overwrites it.

    If no directory is given, outputs go to shared scratch space and last for the lifetime of the application.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        self.spark = spark
        self.folder = (
            str(output_dir).rstrip("/") if output_dir else create_scratch_dir(spark)
        )

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def store(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        codec: str | None = None,
    ) -> DataFrame:
        """Write a Parquet table, by default with the session's codec, and return a DataFrame that reads it back."""
        writer = df.write.option(SUCCESS_MARKER_OPTION, True)
        writer.parquet(
            self.path(name),
            mode="overwrite",
            partitionBy=partition_by,
            compression=codec,
        )
        log.info("Wrote table %s", self.path(name))
        stored_df = self.spark.read.schema(df.schema).parquet(self.path(name))
        return stored_df.select(df.columns) if partition_by else stored_df

    def store_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Store several tables concurrently."""
        write_actions = (partial(self.store, name, df) for name, df in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, write_actions)))

    def store_counting_nulls(
        self, name: str, df: DataFrame, codec: str | None = None
    ) -> tuple[DataFrame, dict[str, int]]:
        """Like :meth:`store`, but also return per-column null counts collected during the write."""
        observation = Observation()
        stored_df = self.store(
            name, df.observe(observation, *null_counts(df.columns)), codec=codec
        )
        return stored_df, observation.get

    def has(self, name: str) -> bool:
        """Return whether the named table was written completely, based on its ``_SUCCESS`` marker."""
        return files.exists(self.spark, self.path(f"{name}/_SUCCESS"))

    def load(self, name: str, schema: str) -> DataFrame:
        """Read a table stored by an earlier job. Raises ``MissingInputError`` if it is missing or incomplete."""
        files.require_path(
            self.spark, self.path(f"{name}/_SUCCESS"), f"a finished table {name}"
        )
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .select(column_names(schema))
        )

    def settle(self, name: str, value_factory: Callable[[], Any]) -> Any:
        """Get or create a small JSON value, such as a table's layout. The first run persists it for later runs."""
        path = self.path(f"{name}.json")
        if not files.exists(self.spark, path):
            files.publish_json(self.spark, path, value_factory())
        return files.read_json(self.spark, path)

    def write_csv(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Write CSV files with a header. If ``df`` is sorted, reading the files in name order preserves the sort."""
        df.write.partitionBy([partition_by] if partition_by else []).csv(
            self.path(name),
            mode="overwrite",
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        log.info("Wrote CSV %s", self.path(name))

    def report(self, name: str, df: DataFrame) -> None:
        """Write a human-readable CSV report under ``reports``. Array columns are cast to strings."""
        string_casts = {
            column: col(column).cast("string")
            for column, dtype in df.dtypes
            if dtype.startswith("array")
        }
        self.write_csv(f"reports/{name}", df.withColumns(string_casts))

    def report_rows(self, name: str, rows: Iterable[Sequence], schema: str) -> None:
        """Write a few rows that are already on the driver as a single-file report."""
        self.report(name, create_literal_df(self.spark, rows, schema).coalesce(1))

    def report_all(self, reports: Mapping[str, DataFrame]) -> None:
        """Write several reports concurrently."""
        run_concurrently(
            self.spark, (partial(self.report, name, df) for name, df in reports.items())
        )
