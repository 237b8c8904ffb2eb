"""DuckDB SQL for the features of the six-model forecaster."""

from tillcast.plans.features.encodings_sql import CALENDAR_COLUMNS
from tillcast.plans.features.series_sql import ALL_LAGS, STATISTICS
from tillcast.plans.features.wide import HISTORY_FEATURES
from tillcast.plans.inputs_sql import (
    TRAIN_AND_TEST_ROWS,
    DAYS_TO_FESTIVAL,
    IS_FESTIVAL,
    SHORT_HORIZON,
    TOWN_SERIES_WINDOW,
    WEATHER,
)

_PANEL = f"""
SELECT town_id, shop_id, product_group, sale_date, count(revenue) > 0 AS is_labelled, sum(revenue) AS revenue
FROM ({TRAIN_AND_TEST_ROWS}) WHERE source = 'train' OR {SHORT_HORIZON} GROUP BY ALL
"""

WIDE_WEATHER = f"""
WITH joined AS (FROM ({_PANEL}) LEFT JOIN ({WEATHER}) USING (town_id, sale_date)),
modes AS (
    SELECT town_id, is_labelled, first(weather_code ORDER BY n DESC, weather_code) AS commonest
    FROM (SELECT town_id, is_labelled, weather_code, count(weather_code) AS n FROM joined GROUP BY ALL) GROUP BY ALL
)
SELECT town_id, shop_id, product_group, sale_date, is_labelled,
       coalesce(cloud_cover, median(cloud_cover) OVER (PARTITION BY town_id, is_labelled)) AS cloud_cover,
       coalesce(temperature, avg(temperature) OVER same_month) AS temperature,
       coalesce(wind_speed, avg(wind_speed) OVER same_month) AS wind_speed,
       coalesce(weather_code, commonest) AS weather_code,
       {IS_FESTIVAL} AS is_festival, {DAYS_TO_FESTIVAL} AS days_to_festival
FROM joined t JOIN modes USING (town_id, is_labelled)
WINDOW same_month AS (PARTITION BY town_id, is_labelled, month(sale_date))
"""

_ROLLING_COLUMNS = ", ".join(
    f"{agg_func}(revenue) OVER (series ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING) AS {name}_{window_size}"
    for window_size in (7, 14, 28)
    for name, agg_func in STATISTICS.items()
)
_NEAREST_FILL_COLUMNS = ", ".join(
    f"coalesce(first_value({name} IGNORE NULLS) OVER (kind ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),"
    f" last_value({name} IGNORE NULLS) OVER (kind ROWS UNBOUNDED PRECEDING)) AS {name}"
    for name in HISTORY_FEATURES
)
_median_fill_sql = "coalesce({0}, (SELECT median({0}) FROM unfilled WHERE is_labelled), {1}) AS {0}".format

WIDE_HISTORY = f"""
WITH RECURSIVE panel AS MATERIALIZED ({_PANEL}),
known AS MATERIALIZED (SELECT *, row_number() OVER series AS step FROM panel WHERE is_labelled WINDOW {TOWN_SERIES_WINDOW}),
means AS (
    SELECT town_id, shop_id, product_group, sale_date + 1 AS sale_date, 2::BIGINT AS step,
           revenue AS ewma_7, revenue AS ewma_28
    FROM known WHERE step = 1
    UNION ALL
    SELECT town_id, shop_id, product_group, known.sale_date + 1, step + 1,
           ewma_7 + (revenue - ewma_7) * 2 / 8, ewma_28 + (revenue - ewma_28) * 2 / 29
    FROM means JOIN known USING (town_id, shop_id, product_group, step)
), history AS (
    SELECT panel.*, {ALL_LAGS}, {_ROLLING_COLUMNS}, ewma_7, ewma_28
    FROM panel ASOF LEFT JOIN means USING (town_id, shop_id, product_group, sale_date) WINDOW {TOWN_SERIES_WINDOW}
), unfilled AS MATERIALIZED (
    SELECT * REPLACE ({_NEAREST_FILL_COLUMNS}) FROM history
    WINDOW kind AS (PARTITION BY town_id, shop_id, product_group, is_labelled ORDER BY sale_date)
)
SELECT * REPLACE ({", ".join(_median_fill_sql(name, "NULL") for name in HISTORY_FEATURES)}) FROM unfilled
"""

_NULLABLE_FEATURES = [
    *HISTORY_FEATURES,
    "cloud_cover",
    "temperature",
    "wind_speed",
    "weather_code",
]

WIDE_FEATURES = f"""
WITH unfilled AS MATERIALIZED (
    FROM ({WIDE_HISTORY}) JOIN ({WIDE_WEATHER}) USING (town_id, shop_id, product_group, sale_date, is_labelled)
)
SELECT town_id, shop_id, sale_date, is_labelled, revenue, product_group,
       {", ".join(_median_fill_sql(name, 0) for name in _NULLABLE_FEATURES)}, is_festival, days_to_festival, {CALENDAR_COLUMNS}
FROM unfilled
"""
