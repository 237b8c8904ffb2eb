"""A versioned, incrementally refreshed store with one linear model per key, such as a shop.

Models are stored as rows in Parquet tables, so the store scales to any number of keys. A refresh writes them in
batches, and a batch is visible only once its ledger record is committed. The store is append-only and supports a single
writer; a concurrent writer fails when its batch or run number already exists.
"""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, pmod, xxhash64

from tillcast.sources.ledger import Ledger
from tillcast.sources.scratch import materialize_with_metrics, create_literal_df
from tillcast.sources.tables import column_names

log = logging.getLogger(__name__)

MODEL_COLUMNS = (
    "version int, settings string, fingerprint string, trained_in_run int, n_train bigint, intercept double, "
    "coefficients map<string,double>"
)
RUN_SCHEMA = "run int, n_trained bigint, n_skipped bigint"
KEYS_PER_BATCH = 1_000_000


@dataclass(frozen=True)
class Run:
    """A completed refresh, with the number of input keys trained and the number skipped as already trained."""

    run: int
    n_trained: int
    n_skipped: int


class KeyedModelStore:
    """Stores models in a folder, with ``version`` starting at 1 for each value of the integer column ``key``."""

    def __init__(self, spark: SparkSession, folder: str, key: str) -> None:
        self.spark = spark
        self.key = key
        self._schema = f"{key} bigint, {MODEL_COLUMNS}"
        self._batches = Ledger(spark, f"{folder}/batches")
        self._runs = Ledger(spark, f"{folder}/runs")

    def models(self) -> DataFrame:
        """Return all model versions with the ``MODEL_COLUMNS``, flagging the latest per key as ``is_current``."""
        latest_version = F.max("version").over(Window.partitionBy(self.key))
        return self._read(self._batches.keys()).withColumn(
            "is_current", col("version") == latest_version
        )

    def runs(self) -> DataFrame:
        """Return the completed refresh runs."""
        return self._runs.table(RUN_SCHEMA)

    def refresh(
        self,
        inputs_df: DataFrame,
        settings: Mapping[str, Any],
        train_fn: Callable[[DataFrame], DataFrame],
        keys_per_batch: int = KEYS_PER_BATCH,
    ) -> Run:
        """Train and append a new version for each key that has no model for its current input and these settings.

        ``inputs_df`` has one row per key with input data, including that data's ``fingerprint``. ``train_fn`` takes a
        DataFrame of keys and returns their ``n_train``, ``intercept`` and ``coefficients``. After an interruption, the
        next call resumes the unfinished run, reusing its run number and committed batches.
        """
        run_id = len(self._runs.keys()) + 1
        batch_ids = self._batches.keys()
        settings_json = json.dumps(settings, sort_keys=True)
        plan_df, (n_input, n_pending, n_skipped) = materialize_with_metrics(
            self._plan(inputs_df, self._read(batch_ids), settings_json),
            count("*"),
            count_if(isnull("trained_in_run")),
            count_if(col("trained_in_run") < run_id),
        )
        metadata_cols = {"settings": lit(settings_json), "trained_in_run": lit(run_id)}
        pending_df = plan_df.where(isnull("trained_in_run")).withColumns(metadata_cols)
        n_batches = math.ceil(n_pending / keys_per_batch)
        for batch_index in range(n_batches):
            batch_df = pending_df.where(
                pmod(xxhash64(self.key), lit(n_batches)) == batch_index
            )
            location = self._batches.new_location()
            trained_df = train_fn(batch_df.select(self.key)).join(batch_df, self.key)
            trained_df.select(column_names(self._schema)).write.parquet(
                self._batches.path(location)
            )
            self._batches.add(
                f"{len(batch_ids) + batch_index + 1:08d}",
                {"run": run_id, "location": location},
            )

        completed_run = Run(run_id, n_input - n_skipped, n_skipped)
        self._runs.add(f"{run_id:08d}", asdict(completed_run))
        log.info("%s", completed_run)
        return completed_run

    def _plan(
        self, inputs_df: DataFrame, stored_df: DataFrame, settings_json: str
    ) -> DataFrame:
        """Join each input to the next ``version`` for its key and to the run that already trained it, if any."""
        matching_df = stored_df.where(col("settings") == settings_json).select(
            self.key, "fingerprint", "trained_in_run"
        )
        next_versions_df = stored_df.groupBy(self.key).agg(
            (F.max("version") + 1).alias("version")
        )
        joined_df = inputs_df.join(next_versions_df, self.key, "left").join(
            matching_df, [self.key, "fingerprint"], "left"
        )
        return joined_df.fillna({"version": 1})

    def _read(self, batch_ids: list[str]) -> DataFrame:
        if paths := [
            self._batches.path(self._batches.get(batch_id)["location"])
            for batch_id in batch_ids
        ]:
            return self.spark.read.schema(self._schema).parquet(*paths)
        return create_literal_df(self.spark, [], self._schema)
