"""The weather-only linear baseline used to benchmark other models."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tillcast.functions.metrics import metric_columns
from tillcast.models.linear import LinearModel, fit_least_squares, compute_moments
from tillcast.operators.evaluate import as_metric_rows
from tillcast.operators.impute import fit_medians
from tillcast.operators.split import split_random
from tillcast.plans.inputs import WEATHER, Inputs
from tillcast.sources import files
from tillcast.sources.outputs import OutputStore
from tillcast.sources.scratch import materialize

FEATURES = [*WEATHER, "is_festival"]


@dataclass(frozen=True)
class WeatherBaseline:
    """A linear model and the medians used to impute missing weather values."""

    model: LinearModel
    medians: dict[str, float]

    @classmethod
    def fit(cls, rows: DataFrame, is_train: Column | bool = True) -> WeatherBaseline:
        """Compute medians over all rows, then standardise and fit using only the rows matching ``is_train``."""
        medians = fit_medians(rows, WEATHER)
        train_df = _fill_with_medians(rows.where(lit(is_train)), medians)
        return cls(
            fit_least_squares(compute_moments(train_df, FEATURES, "revenue")), medians
        )

    def transform(self, df: DataFrame, output: str) -> DataFrame:
        """Impute missing weather in a batch or streaming DataFrame and add predictions as the ``output`` column."""
        return self.model.transform(_fill_with_medians(df, self.medians), output)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model and medians to a single new JSON file."""
        files.publish_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WeatherBaseline:
        """Load a saved baseline."""
        files.require_path(spark, path, "the saved weather baseline")
        payload = files.read_json(spark, path)
        return cls(LinearModel(**payload["model"]), payload["medians"])


def build_baseline_features(inputs: Inputs) -> DataFrame:
    """Return unimputed ``FEATURES`` for bookings with revenue, materialized because fitting takes multiple passes."""
    return materialize(
        inputs.with_conditions(inputs.takings()).select("row_id", "revenue", *FEATURES)
    )


def weather_baseline_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_share: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Fit the baseline on a random split of the bookings (80% by default) and report test ``baseline_metrics``."""
    split_df = split_random(
        build_baseline_features(Inputs(spark, data_dir)), "row_id", test_share, seed
    )
    scored_df = WeatherBaseline.fit(split_df, col("split") == "train").transform(
        split_df, "predicted"
    )
    metrics_df = scored_df.where(col("split") == "test").agg(
        *metric_columns("revenue", "predicted", "rmse", "mae", "r2")
    )
    OutputStore(spark, output_dir).report(
        "baseline_metrics", as_metric_rows(metrics_df.toDF("RMSE", "MAE", "R2"))
    )
    return scored_df.select("row_id", "revenue", "split", "predicted")


def _fill_with_medians(rows: DataFrame, medians: dict[str, float]) -> DataFrame:
    return rows.withColumns(
        {name: coalesce(name, lit(median)) for name, median in medians.items()}
    )
