"""Empty input tables produce empty results, or a clear error if the job needs to fit a model."""

import pytest

from tests.helpers import write_tables
from tillcast.jobs import get_all_jobs


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize(
    "name",
    [
        "panel_incremental_merge",
        "weather_upsert",
        "strict_export_gate",
        "forecast_from_exports",
        "fraction_split",
        "export_submissions",
        "model_store_refresh",
        "champion_forecast",
        "errors_by_demand_regime",
        "stream_file_restage",
        "stream_enrich_turnover",
        "stream_outlier_alerts",
        "stream_forecast_errors",
    ],
)
def test_empty_input_returns_empty_result(spark, empty_dir, name):
    assert get_all_jobs()[name](spark, empty_dir).collect() == []


def test_summary_of_empty_input_includes_all_columns(spark, empty_dir):
    summary = get_all_jobs()["first_look_summary"](spark, empty_dir).collect()
    assert [(column_stats.n, column_stats.mean) for column_stats in summary] == [
        (0, None)
    ] * 8
