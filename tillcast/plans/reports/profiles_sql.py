"""DuckDB SQL for the profiling reports on the joined data."""

from tillcast.plans.inputs_sql import BOOKINGS_WITH_CONDITIONS, WEEKDAY

COLUMN_SUMMARY = f"""
SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
       quantile_cont(value, 0.25) AS q1, median(value) AS median, quantile_cont(value, 0.75) AS q3,
       max(value) AS max_value
FROM (SELECT unnest(['revenue', 'product_group', 'cloud_cover', 'temperature', 'wind_speed', 'weather_code',
                     'is_festival', 'day_of_week']) AS column_name,
             unnest([revenue, product_group, cloud_cover, temperature, wind_speed, weather_code,
                     is_festival, {WEEKDAY}]) AS value
      FROM ({BOOKINGS_WITH_CONDITIONS}))
GROUP BY ALL
"""

_NUMERIC_EXPRESSIONS = {
    **{
        name: name
        for name in (
            "row_id",
            "town_id",
            "shop_id",
            "product_group",
            "revenue",
            "is_festival",
        )
    },
    **{
        name: name
        for name in ("cloud_cover", "temperature", "wind_speed", "weather_code")
    },
    "sale_date": "sale_date - DATE '1970-01-01'",
}
_PROFILE_TEMPLATE = """
SELECT '{0}' AS column_name, count(*) AS n_rows, count(*) - count({0}) AS n_null, n_null / n_rows AS null_share,
       count(DISTINCT {0}) AS n_distinct, min({1})::DOUBLE AS min_value, max({1})::DOUBLE AS max_value
FROM combined
"""

COLUMN_PROFILE = f"""
WITH combined AS MATERIALIZED ({BOOKINGS_WITH_CONDITIONS})
{" UNION ALL ".join(_PROFILE_TEMPLATE.format(name, expr) for name, expr in _NUMERIC_EXPRESSIONS.items())}
"""

MISSING_PATTERNS = f"""
SELECT revenue IS NULL AS no_revenue, cloud_cover IS NULL AS no_cloud_cover, temperature IS NULL AS no_temperature,
       wind_speed IS NULL AS no_wind_speed, weather_code IS NULL AS no_weather_code,
       count(*) AS n_rows, count(*) / (SELECT count(*) FROM turnover) AS share
FROM ({BOOKINGS_WITH_CONDITIONS}) GROUP BY 1, 2, 3, 4, 5
"""

HISTOGRAMS = f"""
WITH cells AS (
    UNPIVOT (SELECT revenue, temperature, wind_speed, cloud_cover FROM ({BOOKINGS_WITH_CONDITIONS}))
    ON COLUMNS(*) INTO NAME column_name VALUE x
), axes AS (
    SELECT column_name, count(*) AS n, min(x) AS low, max(x) - min(x) AS span,
           quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr,
           CASE WHEN span = 0 THEN 1 WHEN column_name = 'revenue' THEN 50
                ELSE ceil(greatest(log2(n) + 1, span * cbrt(n) / (2 * nullif(iqr, 0)))) END::INT AS bins
    FROM cells GROUP BY column_name
), counts AS (
    SELECT column_name, if(span = 0, 0, least(floor((x - low) * bins / span), bins - 1))::INT AS bin, count(*) AS found
    FROM cells JOIN axes USING (column_name) GROUP BY ALL
)
SELECT column_name, bin, low + bin * span / bins AS lower_edge, span / bins AS width, coalesce(found, 0) AS n_values,
       n_values / nullif(n * width, 0) AS density
FROM (SELECT *, unnest(range(bins))::INT AS bin FROM axes) LEFT JOIN counts USING (column_name, bin)
"""

REVENUE_DENSITY = """
WITH grid AS (
    SELECT point, low + point * (high - low) / 199 AS x, bandwidth
    FROM (SELECT unnest(range(200))::INT AS point, *
          FROM (SELECT min(revenue) AS low, max(revenue) AS high,
                       stddev_samp(revenue) * pow(count(revenue), -0.2) AS bandwidth FROM turnover)
          WHERE low < high)
)
SELECT *, (SELECT avg(exp(-0.5 * ((x - revenue) / bandwidth) ^ 2)) FROM turnover) / (bandwidth * sqrt(2 * pi()))
          AS density
FROM grid
"""
