"""DuckDB SQL for the regression feature table and its scaled, one-hot encoded version."""

from tillcast.plans.features.weather_sql import ANOMALIES
from tillcast.plans.ingest.master_sql import CLEAN_TABLE
from tillcast.plans.inputs_sql import (
    PREVIOUS_7_ROWS,
    PREVIOUS_28_ROWS,
    SPLIT,
    TOWN_SERIES_WINDOW,
)

REGRESSION_FEATURES = f"""
WITH cleaned AS ({CLEAN_TABLE}),
days AS (SELECT town_id, sale_date, any_value(temperature) AS temperature FROM cleaned GROUP BY ALL),
panel AS (
    SELECT town_id, shop_id, product_group, sale_date, sum(revenue) AS revenue, day_of_week, month,
           (holiday_name IS NOT NULL)::INT AS is_holiday, is_festival
    FROM cleaned GROUP BY ALL
)
SELECT town_id, shop_id, product_group, sale_date, {SPLIT} AS split, revenue, day_of_week, month, is_holiday,
       is_festival, temperature, anomaly AS temp_anomaly,
       lag(revenue, 1) OVER series AS lag_1, lag(revenue, 7) OVER series AS lag_7,
       lag(revenue, 14) OVER series AS lag_14,
       if(count(revenue) OVER {PREVIOUS_7_ROWS} >= 3, avg(revenue) OVER {PREVIOUS_7_ROWS}, NULL) AS roll_mean_7,
       if(count(revenue) OVER {PREVIOUS_28_ROWS} >= 7, avg(revenue) OVER {PREVIOUS_28_ROWS}, NULL) AS roll_mean_28,
       if(count(revenue) OVER {PREVIOUS_28_ROWS} >= 7, stddev_samp(revenue) OVER {PREVIOUS_28_ROWS}, NULL) AS roll_std_28
FROM panel JOIN ({ANOMALIES}) USING (town_id, sale_date) WINDOW {TOWN_SERIES_WINDOW}
"""

_WEATHER_COLUMNS = "cloud_cover temperature wind_speed temperature_2 wind_speed_2 cloud_cover_2 precipitation_2".split()
_HISTORY_COLUMNS = [
    "lag_1",
    "lag_7",
    "lag_14",
    "roll_mean_7",
    "roll_mean_28",
    "roll_std_28",
]
_SCALED = ", ".join(
    f"coalesce(({expr} - (SELECT avg({expr}) FROM training))"
    f" / (SELECT if(stddev_pop({expr}) > 0, stddev_pop({expr}), 1) FROM training), 0)"
    for expr in [
        *_WEATHER_COLUMNS,
        "dayofyear(sale_date)",
        "temp_anomaly",
        *(f"coalesce({name}, 0)" for name in _HISTORY_COLUMNS),
    ]
)
_CATEGORICAL_COLUMNS = [
    "product_group",
    "day_of_week",
    "month",
    "is_holiday",
    "is_festival",
]
_LEVELS = ", ".join(
    f"(SELECT list_sort(list(DISTINCT {name})) FROM joined) AS all_{name}"
    for name in _CATEGORICAL_COLUMNS
)
_ONE_HOT_COLUMNS = " || ".join(
    f"[(level = {name})::DOUBLE FOR level IN all_{name}]"
    for name in _CATEGORICAL_COLUMNS
)

NETWORK_FEATURES = f"""
WITH joined AS MATERIALIZED (
    FROM ({REGRESSION_FEATURES})
    JOIN (SELECT DISTINCT ON (town_id, sale_date) town_id, sale_date, cloud_cover, wind_speed,
                 temperature_2, wind_speed_2, cloud_cover_2, precipitation_2
          FROM ({CLEAN_TABLE})) USING (town_id, sale_date)
), training AS (FROM joined WHERE split = 'train')
SELECT town_id, shop_id, product_group, sale_date, split, revenue, (scaled || {_ONE_HOT_COLUMNS})::FLOAT[] AS features
FROM (SELECT *, [{_SCALED}] AS scaled, {_LEVELS} FROM joined)
"""
