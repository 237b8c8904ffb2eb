"""DuckDB SQL for the two compact feature tables, each with 13 features."""

from tillcast.plans.inputs_sql import (
    TRAIN_AND_TEST_ROWS,
    CYCLES,
    IS_FESTIVAL,
    PREVIOUS_7_ROWS,
    TOWN_SERIES_WINDOW,
    WEATHER,
)

_UNIMPUTED_SQL = f"""
SELECT *, {IS_FESTIVAL} AS is_festival, (isodow(sale_date) >= 6)::INT AS is_weekend, {CYCLES},
       lag(revenue, 1) OVER series AS lag_1, lag(revenue, 7) OVER series AS lag_7,
       if(count(revenue) OVER {PREVIOUS_7_ROWS} >= {{needs}}, avg(revenue) OVER {PREVIOUS_7_ROWS}, NULL) AS rolling_7
FROM (SELECT town_id, shop_id, product_group, sale_date, sum(revenue) AS revenue FROM ({{rows}}) GROUP BY ALL) t
LEFT JOIN ({WEATHER}) USING (town_id, sale_date) WINDOW {TOWN_SERIES_WINDOW}
"""
_median_fill_sql = "coalesce({0}, (SELECT median({0}) FROM unfilled WHERE revenue IS NOT NULL), 0) AS {0}".format

COMPACT_FEATURES = f"""
WITH unfilled AS MATERIALIZED ({_UNIMPUTED_SQL.format(rows=TRAIN_AND_TEST_ROWS, needs=1)})
SELECT town_id, shop_id, product_group, sale_date, revenue,
       {_median_fill_sql("temperature")}, {_median_fill_sql("cloud_cover")}, {_median_fill_sql("wind_speed")}, {_median_fill_sql("weather_code")},
       is_festival, is_weekend, dow_sin, dow_cos, doy_sin, doy_cos,
       {_median_fill_sql("lag_1")}, {_median_fill_sql("lag_7")}, {_median_fill_sql("rolling_7")}
FROM unfilled
"""

UNIMPUTED_STUDY_FEATURES = _UNIMPUTED_SQL.format(
    rows="FROM turnover WHERE revenue IS NOT NULL", needs=7
)

STUDY_FEATURES = f"""
WITH unfilled AS MATERIALIZED ({UNIMPUTED_STUDY_FEATURES})
SELECT town_id, shop_id, product_group, sale_date, if(sale_date < DATE '2018-01-01', 'train', 'test') AS split, revenue,
       {_median_fill_sql("cloud_cover")}, {_median_fill_sql("temperature")}, {_median_fill_sql("wind_speed")},
       coalesce(weather_code, (SELECT weather_code FROM unfilled GROUP BY ALL
                               ORDER BY count(weather_code) DESC, weather_code LIMIT 1), 0) AS weather_code,
       is_festival, is_weekend, dow_sin, dow_cos, doy_sin, doy_cos,
       {_median_fill_sql("lag_1")}, {_median_fill_sql("lag_7")}, {_median_fill_sql("rolling_7")}
FROM unfilled
"""
