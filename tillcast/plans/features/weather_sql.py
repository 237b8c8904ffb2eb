"""DuckDB SQL for the imputed weather features."""

from tillcast.plans.inputs_sql import BOOKINGS_WITH_CONDITIONS, WEATHER, WORKING

_MEASURES = ("temperature", "wind_speed", "cloud_cover")
_IMPUTED_COLUMNS = ", ".join(
    f"coalesce({name}, avg({name}) OVER peers) AS {name}" for name in _MEASURES
)
_NULL_COUNT = " + ".join(f"({name} IS NULL)::INT" for name in _MEASURES)

IMPUTED_WEATHER = f"""
WITH calendar AS (
    SELECT town_id, unnest(generate_series(DATE '2013-07-01', DATE '2019-07-31', INTERVAL 1 DAY))::DATE AS sale_date
    FROM (SELECT DISTINCT town_id FROM ({WEATHER}) WHERE {WORKING})
), by_day AS (
    SELECT town_id, sale_date, {_NULL_COUNT} AS gaps, {_IMPUTED_COLUMNS}
    FROM calendar LEFT JOIN ({WEATHER}) USING (town_id, sale_date)
    WINDOW peers AS (PARTITION BY town_id, month(sale_date), day(sale_date))
), overall AS (SELECT * REPLACE ({_IMPUTED_COLUMNS}) FROM by_day WINDOW peers AS (PARTITION BY town_id))
SELECT town_id, sale_date AS obs_date, temperature, wind_speed, cloud_cover, gaps - ({_NULL_COUNT}) AS n_filled FROM overall
"""

# Imputes temperature and computes its deviation from the day-of-year mean. Requires a relation named ``days``.
ANOMALIES = """
SELECT *, coalesce(temperature - normal, 0) AS anomaly, reading IS NULL AND temperature IS NOT NULL AS was_filled
FROM (SELECT *, coalesce(reading, normal, avg(coalesce(reading, normal)) OVER (PARTITION BY town_id)) AS temperature
      FROM (SELECT town_id, sale_date, temperature AS reading,
                   avg(temperature) OVER (PARTITION BY town_id, dayofyear(sale_date)) AS normal
            FROM days))
"""

TEMPERATURE_ANOMALY = f"""
WITH days AS ({WEATHER})
SELECT town_id, sale_date AS obs_date, temperature, normal, anomaly, was_filled FROM ({ANOMALIES})
"""

IMPUTATION_REPORT = f"""
WITH cells AS (
    SELECT town_id, sale_date < DATE '2018-01-01' AS trains,
           unnest(['temperature', 'cloud_cover', 'wind_speed', 'weather_code']) AS feature,
           unnest([temperature, cloud_cover, wind_speed, weather_code::DOUBLE]) AS value
    FROM ({BOOKINGS_WITH_CONDITIONS})
), modes AS (
    SELECT town_id, feature, first(value ORDER BY n DESC, value) AS commonest
    FROM (SELECT town_id, feature, value, count(*) AS n FROM cells WHERE trains AND value IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
)
SELECT town_id, feature, if(feature = 'weather_code', 'mode', 'median') AS method,
       if(feature = 'weather_code', any_value(commonest), median(value) FILTER (trains)) AS fill_value,
       count(*) FILTER (trains AND value IS NULL) AS n_missing_train,
       count(*) FILTER (NOT trains AND value IS NULL) AS n_missing_test
FROM cells LEFT JOIN modes USING (town_id, feature) GROUP BY town_id, feature
"""
