"""DuckDB SQL for the relationships between revenue and weather or calendar features."""

from tillcast.plans.ingest.master_sql import CLEAN_TABLE
from tillcast.plans.inputs_sql import BOOKINGS_WITH_CONDITIONS, LABELLED, WEEKDAY
from tillcast.plans.reports.relations import MATRIX_VARIABLES

_PEARSON = """
count(x + y) AS n,
CASE WHEN min(x + 0 * y) < max(x + 0 * y) AND min(y + 0 * x) < max(y + 0 * x) THEN corr(x, y) END AS r
"""
_GROUP_INDICATORS = ", ".join(
    f"(product_group = {group_id})::INT AS group_{group_id}" for group_id in range(1, 7)
)

CORRELATION_MATRIX = f"""
WITH vectors AS (
    SELECT [{", ".join(MATRIX_VARIABLES)}]::DOUBLE[] AS vector
    FROM (SELECT *, (holiday_name IS NOT NULL)::INT AS is_holiday, {_GROUP_INDICATORS} FROM ({CLEAN_TABLE}) WHERE {LABELLED})
), pairs AS (
    SELECT i, x, generate_subscripts(vector, 1) AS j, unnest(vector) AS y
    FROM (SELECT vector, generate_subscripts(vector, 1) AS i, unnest(vector) AS x FROM vectors)
)
SELECT {MATRIX_VARIABLES}[i] AS variable_a, {MATRIX_VARIABLES}[j] AS variable_b, {_PEARSON} FROM pairs GROUP BY i, j
"""

REVENUE_CORRELATIONS_BY_TOWN = f"""
SELECT *, abs(r) AS abs_r,
       row_number() OVER (PARTITION BY town_id ORDER BY round(r, 9) DESC NULLS LAST, driver)::INT AS position
FROM (SELECT town_id, driver, {_PEARSON}
      FROM (SELECT town_id, revenue AS y,
                   unnest(['temperature', 'cloud_cover', 'wind_speed', 'weather_code', 'is_festival', 'month',
                           'day_of_week']) AS driver,
                   unnest([temperature, cloud_cover, wind_speed, weather_code, is_festival, month(sale_date),
                           {WEEKDAY}]) AS x
            FROM ({BOOKINGS_WITH_CONDITIONS}))
      GROUP BY town_id, driver)
"""

# 2D histogram with 30 x 30 bins for each `name` in the `points` table.
GRID_TEMPLATE = """
SELECT name, x_bin, y_bin, x_low + x_bin * x_span / 30 AS x_from, y_low + y_bin * y_span / 30 AS y_from, count(*) AS n
FROM (SELECT *, if(x_span = 0, 0, least(floor((x - x_low) * 30 / x_span), 29))::INT AS x_bin,
             if(y_span = 0, 0, least(floor((y - y_low) * 30 / y_span), 29))::INT AS y_bin
      FROM points JOIN (SELECT name, min(x) AS x_low, max(x) - min(x) AS x_span, min(y) AS y_low,
                               max(y) - min(y) AS y_span FROM points GROUP BY ALL) USING (name))
GROUP BY ALL
"""

REVENUE_WEATHER_GRID = f"""
WITH points AS (
    UNPIVOT (SELECT revenue AS y, temperature, cloud_cover, wind_speed FROM ({BOOKINGS_WITH_CONDITIONS})
             WHERE revenue IS NOT NULL)
    ON temperature, cloud_cover, wind_speed INTO NAME name VALUE x
)
SELECT name AS driver, x_bin AS driver_bin, y_bin AS revenue_bin, x_from AS driver_from, y_from AS revenue_from, n
FROM ({GRID_TEMPLATE})
"""

REVENUE_BY_WEATHER_CODE = f"""
SELECT product_group, weather_code, description_en, weather_class, rating, count(*) AS n_rows,
       avg(revenue) AS mean_revenue
FROM ({BOOKINGS_WITH_CONDITIONS}) LEFT JOIN weather_codes USING (weather_code)
WHERE weather_code IS NOT NULL GROUP BY ALL
"""
