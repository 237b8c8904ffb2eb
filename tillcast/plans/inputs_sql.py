"""Shared DuckDB SQL fragments and base queries over the raw tables, used by the other SQL modules.

All of these queries favour clarity over scalability and expect each raw table to be a view of the same name.
"""

TRAINING = "sale_date BETWEEN DATE '2013-07-01' AND DATE '2017-07-31'"
VALIDATION = "sale_date BETWEEN DATE '2017-08-01' AND DATE '2018-07-31'"
TEST = "sale_date BETWEEN DATE '2018-08-01' AND DATE '2019-07-31'"
LABELLED = "sale_date BETWEEN DATE '2013-07-01' AND DATE '2018-07-31'"
WORKING = "sale_date BETWEEN DATE '2013-07-01' AND DATE '2019-07-31'"
SEASONAL_STUDY = "sale_date BETWEEN DATE '2013-07-01' AND DATE '2019-07-30'"
SHORT_HORIZON = "sale_date BETWEEN DATE '2018-08-01' AND DATE '2018-12-28'"
SPLIT = f"CASE WHEN {TRAINING} THEN 'train' WHEN {VALIDATION} THEN 'validation' WHEN {TEST} THEN 'test' ELSE 'outside' END"

WEEKDAY = "(isodow(sale_date) - 1)::INT"
CYCLES = f"""
sin(2 * pi() * {WEEKDAY} / 7) AS dow_sin, cos(2 * pi() * {WEEKDAY} / 7) AS dow_cos,
sin(2 * pi() * dayofyear(sale_date) / 365) AS doy_sin, cos(2 * pi() * dayofyear(sale_date) / 365) AS doy_cos
"""

WEATHER = """
SELECT DISTINCT town_id, obs_date AS sale_date, cloud_cover, temperature, wind_speed, weather_code FROM weather_main
"""

PARSED_HOLIDAYS = r"""
SELECT *, CASE WHEN regexp_full_match(date_text, '\d{2}\.\d{2}\.\d{4}')
               THEN try_strptime(date_text, '%d.%m.%Y')::DATE END AS holiday_date
FROM holidays
"""

# Correlated subqueries on town and date. The outer table must be aliased as `t`.
IS_FESTIVAL = "EXISTS (FROM festival_days f WHERE f.town_id = t.town_id AND f.event_date = t.sale_date)::INT"
IS_HOLIDAY = f"EXISTS (FROM ({PARSED_HOLIDAYS}) h WHERE h.holiday_date = t.sale_date AND h.name_en IS NOT NULL)::INT"
DAYS_TO_FESTIVAL = """
least(365, (SELECT min(abs(f.event_date - t.sale_date)) FROM festival_days f WHERE f.town_id = t.town_id))::INT
"""

TRAIN_AND_TEST_ROWS = """
SELECT row_id, town_id, shop_id, sale_date, product_group, 'train' AS source, revenue FROM turnover
UNION ALL
SELECT row_id, town_id, shop_id, sale_date, product_group, 'test', NULL FROM forecast_requests
"""

BOOKINGS_WITH_CONDITIONS = f"""
SELECT row_id, town_id, shop_id, sale_date, product_group, revenue,
       cloud_cover, temperature, wind_speed, weather_code, {IS_FESTIVAL} AS is_festival
FROM turnover t LEFT JOIN ({WEATHER}) USING (town_id, sale_date)
"""

BOOKINGS_WITH_EVENTS = f"SELECT *, {IS_HOLIDAY} AS is_holiday, {IS_FESTIVAL} AS is_festival FROM turnover t"

PANEL = "SELECT shop_id, product_group, sale_date, sum(revenue) AS revenue FROM turnover GROUP BY ALL"
NON_NULL_PANEL = f"FROM ({PANEL}) WHERE revenue IS NOT NULL"

SHOP_SERIES_WINDOW = (
    "series AS (PARTITION BY shop_id, product_group ORDER BY sale_date)"
)
TOWN_SERIES_WINDOW = (
    "series AS (PARTITION BY town_id, shop_id, product_group ORDER BY sale_date)"
)
PREVIOUS_7_ROWS = "(series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)"
PREVIOUS_28_ROWS = "(series ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)"

ERROR_METRICS = """
avg(abs(actual - predicted)) AS mae, sqrt(avg((actual - predicted) ^ 2)) AS rmse,
100 * avg(abs((actual - predicted) / nullif(actual, 0))) AS mape
"""
