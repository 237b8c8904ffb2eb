"""Test column expressions against published or hand-computed values."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from tillcast.functions import calendar, metrics, numeric, parsing, student
from tillcast.sources.scratch import create_literal_df


def evaluate(spark, column_fn, data_type, values):
    result_df = create_literal_df(spark, zip(values), f"x {data_type}").select(
        column_fn(col("x"))
    )
    return [result for (result,) in result_df.collect()]


def test_easter_sunday_handles_years_requiring_correction(spark):
    easter_dates = [
        (1818, 3, 22),
        (1943, 4, 25),
        (1954, 4, 18),
        (1981, 4, 19),
        (2000, 4, 23),
        (2016, 3, 27),
        (2049, 4, 18),
    ]
    years = [year for year, _, _ in easter_dates]
    assert evaluate(spark, calendar.easter_sunday, "int", years) == [
        date(*date_parts) for date_parts in easter_dates
    ]


def test_new_years_eve_belongs_to_next_iso_year(spark):
    df = create_literal_df(
        spark, [(date(2018, 12, 31), 2)], "sale_date date, product_group int"
    )
    derived_columns = calendar.calendar_columns("sale_date") | {
        "id": calendar.format_forecast_id("sale_date", "product_group")
    }
    row = df.withColumns(derived_columns).first()
    assert (row.day_of_week, row.iso_week, row.is_month_end, row.season, row.id) == (
        0,
        1,
        1,
        1,
        "1812312",
    )


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2018, 5, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500, tzinfo=UTC),
    ]
    assert evaluate(spark, calendar.utc_date, "timestamp", timestamps) == [
        date(2018, 5, 1),
        date(1969, 12, 31),
    ]


@pytest.mark.parametrize(
    ("reader", "readable", "unreadable"),
    [
        (
            parsing.iso_date,
            {"2016-02-29": date(2016, 2, 29)},
            ["2015-02-29", "2016-2-9", "2016-02-09\n", "0000-01-01"],
        ),
        (
            parsing.dotted_date,
            {"03.10.2013": date(2013, 10, 3)},
            ["31.02.2014", "3.10.2013", "2013-10-03"],
        ),
        (
            parsing.decimal_number,
            {"-0.50": -0.5, "12": 12.0},
            ["NaN", "Infinity", "1e3", "1,5", "+1", "1.", "1d"],
        ),
        (
            parsing.code_number,
            {"007": 7, "999999999": 999_999_999},
            ["1234567890", "-1", "1.0", "٣"],
        ),
    ],
)
def test_parsers_accept_only_exact_format(spark, reader, readable, unreadable):
    unreadable = [*unreadable, "", None]
    parsed = evaluate(spark, reader, "string", [*readable, *unreadable])
    assert parsed == [*readable.values(), *[None] * len(unreadable)]


def test_csv_fields_preserves_quoted_commas_and_trailing_empty_fields(spark):
    lines = ['a,"b, c", "d" ,', ",", '"say ""a,b""",x']
    assert [
        len(fields) for fields in evaluate(spark, parsing.csv_fields, "string", lines)
    ] == [4, 2, 2]


def test_floor_at_zero_preserves_nulls(spark):
    assert evaluate(spark, numeric.floor_at_zero, "double", [-1.0, None, 2.0]) == [
        0.0,
        None,
        2.0,
    ]


def test_recode_nulls_or_keeps_unmapped_codes(spark):
    assert evaluate(spark, lambda x: numeric.recode(x, {1: "one"}), "int", [1, 2]) == [
        "one",
        None,
    ]
    assert evaluate(
        spark, lambda x: numeric.recode(x, {1: "one"}, True), "int", [1, 2]
    ) == ["one", "2"]


def test_error_metrics(spark):
    df = create_literal_df(
        spark,
        [(100.0, 110.0), (200.0, 180.0), (400.0, 400.0)],
        "actual double, predicted double",
    )
    result = df.agg(
        *metrics.metric_columns("actual", "predicted", "mae", "rmse", "r2", "mape")
    ).first()
    assert tuple(result) == pytest.approx((10, 12.909944, 0.989286, 6.666667), abs=1e-6)


def test_error_metrics_with_zero_actual(spark):
    df = create_literal_df(spark, [(0.0, 1.0)], "actual double, predicted double")
    result = df.agg(
        *metrics.metric_columns(
            "actual", "predicted", "mape", "r2", "safe_mape", "shifted_mape"
        )
    ).first()
    assert tuple(result) == pytest.approx((None, None, 1e8, 1e12))


@pytest.mark.parametrize(
    ("level", "table"),
    [
        (
            0.95,
            {
                0: None,
                1: 12.706205,
                4: 2.776445,
                30: 2.042272,
                120: 1.979930,
                1000: 1.962339,
                10**12: 1.959964,
            },
        ),
        (0.99, {2: 9.924843, 10: 3.169273, 200: 2.600634}),
    ],
)
def test_critical_values_match_published_t_table(spark, level, table):
    result = evaluate(
        spark, lambda dof: student.critical_value(dof, level), "bigint", table
    )
    assert result == pytest.approx(list(table.values()), abs=1e-6)


@pytest.mark.parametrize("t", [0.0, 0.3, -1.96, 4.0])
def test_exact_and_asymptotic_p_values_agree_at_dof_threshold(t):
    dof_threshold = student.MAX_EXACT_TAIL_DOF
    assert student.two_sided_p_value(t, dof_threshold) == pytest.approx(
        student.two_sided_p_value(t, dof_threshold + 1), abs=5e-9
    )
