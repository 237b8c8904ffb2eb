"""Tests for independent shops' CSV exports: permissive import, strict validation and per-shop forecasts."""

import numpy as np
import pandas as pd
import pytest

from tests.helpers import to_pandas, read_csv_folder, run_sql, write_tables
from tests.odd_tables import VALID_EXPORT, make_csv_export_rows
from tillcast.errors import DataCheckError, MissingInputError
from tillcast.plans.forecasts import independent, linear
from tillcast.plans.ingest import exports, exports_sql


def test_import_nulls_invalid_numbers_and_missing_columns_and_quarantines_bad_lines(
    spark, odd_dir, tmp_path
):
    imported_df = (
        exports.import_csv_exports(spark, odd_dir, tmp_path)
        .where("shop_id = 2")
        .orderBy("file_id", "line_no")
    )
    assert imported_df.where("table_name = 'turnover'").select(
        "row_id", "product_group", "revenue"
    ).collect() == [
        (123456789012345678, 1, None),
        (None, None, -3.5),
    ]
    assert imported_df.where("table_name = 'weather_main'").select(
        "temperature", "cloud_cover"
    ).first() == (4.5, None)
    quarantined = pd.read_parquet(tmp_path / "quarantine/export_lines")
    assert (
        dict(zip(quarantined.raw_line, quarantined.status))["2018-01-01,Wrong form"]
        == "bad_date"
    )
    assert {table_dir.name for table_dir in (tmp_path / "imported").iterdir()} == set(
        exports.EXPORTED_TABLES
    )
    with pytest.raises(MissingInputError, match="csv_exports"):
        exports.import_csv_exports(spark, str(tmp_path))


def test_validation_reports_most_severe_error_per_file(spark, odd_dir, tmp_path):
    results = exports.strict_export_gate(spark, odd_dir, tmp_path).collect()
    assert {row.shop_id for row in results if row.accepted} == {1}
    assert {row.table_name: row[3:6] for row in results if row.shop_id == 2} == {
        "turnover": ("no_revenue", 1, 2),
        "forecast_requests": ("no_column", 0, None),
        "weather_main": ("repeated_date", 2, 4),
        "weather_second": ("empty", 0, None),
        "festival_days": ("bad_shape", 1, 3),
        "holidays": ("bad_date", 1, 2),
    }
    assert read_csv_folder(
        tmp_path / "reports/missing_exports"
    ).shop_id.value_counts().to_dict() == {4: 6}


def test_strict_validation_raises_with_file_and_line_of_invalid_date(spark, tmp_path):
    def validate(files_by_shop):
        return exports.strict_export_gate(
            spark,
            write_tables(tmp_path, csv_exports=make_csv_export_rows(files_by_shop)),
            strict=True,
        )

    assert validate({1: VALID_EXPORT.items()}).where("accepted").count() == 6
    with pytest.raises(
        DataCheckError, match=r"'2018-02-30' in festival_days.csv \(file 4\), line 3"
    ):
        validate(
            {
                1: (
                    VALID_EXPORT
                    | {"festival_days.csv": "Datum\n2018-02-28\n2018-02-30"}
                ).items()
            }
        )
    with pytest.raises(DataCheckError, match="lack a file.*holidays"):
        validate({1: list(VALID_EXPORT.items())[:5]})


def test_per_shop_forecast_matches_chain_forecast_on_same_data(
    spark, sample_dir, tmp_path
):
    forecasts = to_pandas(
        independent.forecast_from_exports(spark, sample_dir, tmp_path / "out")
    )
    shop_forecast = forecasts[
        forecasts.shop_id
        == forecasts.dropna().sort_values(["spec", "shop_id"]).shop_id.iloc[-1]
    ].sort_values("id")

    def select_shop_rows(table_name, columns, sql_suffix=""):
        source_sql = f"({exports_sql.IMPORTED_LINES}) WHERE shop_id = {shop_forecast.shop_id.iloc[0]} AND table_name = '{table_name}'"
        result = run_sql(sample_dir, f"SELECT {columns} FROM {source_sql} {sql_suffix}")
        return list(zip(*(column.to_pylist() for column in result.columns)))

    key_columns = "0, town_id, shop_id, row_date, product_group"
    group_filter = "AND product_group IS NOT NULL"
    weather_columns = "DISTINCT ON (row_date) town_id, row_date, cloud_cover, temperature, wind_speed, weather_code"
    single_shop_dir = write_tables(
        tmp_path / "alone",
        turnover=select_shop_rows(
            "turnover", f"{key_columns}, revenue, NULL", group_filter
        ),
        forecast_requests=select_shop_rows(
            "forecast_requests", key_columns, group_filter
        ),
        weather_main=select_shop_rows(
            "weather_main", weather_columns, "ORDER BY file_id DESC, line_no DESC"
        ),
        festival_days=select_shop_rows("festival_days", "town_id, row_date, 1"),
        holidays=select_shop_rows(
            "holidays", "strftime(row_date, '%d.%m.%Y'), day_name, name_en, name_local"
        ),
    )
    expected = to_pandas(
        linear.linear_forecast_submission(spark, single_shop_dir, tmp_path / "chain")
    ).sort_values("id")
    best_spec = (
        read_csv_folder(tmp_path / "chain/reports/spec_comparison")
        .query("is_best")
        .iloc[0]
    )
    assert list(shop_forecast.id) == list(expected.id) and set(shop_forecast.spec) == {
        best_spec.spec
    }
    np.testing.assert_allclose(
        [*shop_forecast.forecast, shop_forecast.val_mae.iloc[0]],
        [*expected.forecast, best_spec.mae],
        atol=1e-6,
    )
    assert (
        len(read_csv_folder(tmp_path / "out/forecasts/own_models"))
        == forecasts.forecast.count()
    )


def test_shops_without_training_data_get_no_model_and_do_not_fail_job(
    spark, odd_dir, tmp_path
):
    forecasts = independent.forecast_from_exports(spark, odd_dir, tmp_path).collect()
    assert sorted(forecasts) == [
        (shop, shop, "1808011", None, None, None) for shop in (1, 3)
    ]
    assert sorted(
        read_csv_folder(tmp_path / "reports/shops_without_model").shop_id
    ) == [1, 2, 3, 4]
