"""DuckDB SQL for the seasonal reports."""

from tillcast.plans.inputs_sql import (
    NON_NULL_PANEL,
    PREVIOUS_7_ROWS,
    SEASONAL_STUDY,
    SHOP_SERIES_WINDOW,
    WEEKDAY,
)

_REVENUE_ROWS = f"FROM turnover WHERE revenue IS NOT NULL AND {SEASONAL_STUDY}"
_BY_PERIOD = f"""
SELECT *, unnest(['year', 'month', 'weekday']) AS period,
       unnest([year(sale_date), month(sale_date), {WEEKDAY}])::INT AS ordinal,
       unnest([year(sale_date)::VARCHAR, monthname(sale_date), dayname(sale_date)]) AS label
FROM ({_REVENUE_ROWS})
"""

# Student's t density. The critical value is found with Newton's method, integrating the density by Simpson's rule.
_T_DENSITY = "exp(lgamma(n / 2) - lgamma((n - 1) / 2)) / sqrt((n - 1) * pi()) * pow(1 + ({}) ^ 2 / (n - 1), -n / 2)"

SEASONAL_INTERVALS = f"""
WITH RECURSIVE means AS MATERIALIZED (
    SELECT shop_id, period, ordinal, label, count(*) AS n, avg(revenue) AS mean, stddev_samp(revenue) AS std
    FROM ({_BY_PERIOD}) WHERE period <> 'year' GROUP BY ALL
), critical AS (
    SELECT DISTINCT n, 0 AS attempt, 1.9::DOUBLE AS t FROM means WHERE n > 1
    UNION ALL
    SELECT n, attempt + 1,
           t + (0.475 - t / 1200 * list_sum([if(i % 400 = 0, 1, 2 + 2 * (i % 2)) * {_T_DENSITY.format("t * i / 400")}
                                             FOR i IN range(401)])) / ({_T_DENSITY.format("t")})
    FROM critical WHERE attempt < 8
)
SELECT means.*, std / sqrt(n) AS std_error, std_error * t AS half_width
FROM means LEFT JOIN (FROM critical WHERE attempt = 8) USING (n)
"""

SEASONAL_PROFILE = f"""
SELECT town_id, group_label, period, ordinal, label, count(*) AS n, avg(revenue) AS mean_revenue
FROM (SELECT *, unnest([product_group::VARCHAR, 'all']) AS group_label FROM ({_BY_PERIOD})) GROUP BY ALL
"""

PEAK_PERIODS = f"""
SELECT * FROM (SELECT shop_id, period, ordinal, label, round(sum(revenue), 2) AS total FROM ({_BY_PERIOD}) GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY shop_id, period ORDER BY total DESC, ordinal) = 1
"""

WEEKDAY_MEAN_DISTRIBUTION = f"""
WITH deviations AS (
    SELECT shop_id, mean - avg(mean) OVER (PARTITION BY shop_id) AS d
    FROM (SELECT shop_id, avg(revenue) AS mean FROM ({_REVENUE_ROWS}) GROUP BY shop_id, product_group, isodow(sale_date))
), moments AS (
    SELECT shop_id, count(*) AS n, avg(d ^ 2) AS m2, avg(d ^ 3) AS m3, avg(d ^ 4) AS m4 FROM deviations GROUP BY ALL
)
SELECT shop_id, n,
       CASE WHEN n < 3 THEN NULL WHEN m2 < 1e-14 THEN 0
            ELSE m3 / m2 ^ 1.5 * sqrt(n * (n - 1)) / (n - 2) END AS skewness,
       CASE WHEN n < 4 THEN NULL WHEN m2 < 1e-14 THEN 0
            ELSE ((n + 1) * (m4 / m2 ^ 2 - 3) + 6) * (n - 1) / ((n - 2) * (n - 3)) END AS kurtosis
FROM moments
"""

GROUP_TREND = f"""
SELECT *, if(count(*) OVER recent >= 15, avg(mean_revenue) OVER recent, NULL) AS trend
FROM (SELECT product_group, sale_date, count(DISTINCT shop_id) AS n_shops, sum(revenue) / n_shops AS mean_revenue
      FROM turnover WHERE revenue IS NOT NULL GROUP BY product_group, sale_date)
WINDOW recent AS (PARTITION BY product_group ORDER BY sale_date RANGE INTERVAL 29 DAYS PRECEDING)
"""

TERTILE_EFFECTS = f"""
WITH weeks AS (
    SELECT product_group, revenue, lag(revenue, 7) OVER series AS lag_7,
           if(count(*) OVER {PREVIOUS_7_ROWS} = 7, avg(revenue) OVER {PREVIOUS_7_ROWS}, NULL) AS rolling_7
    FROM ({NON_NULL_PANEL}) WINDOW {SHOP_SERIES_WINDOW}
), filled AS (
    SELECT * REPLACE (coalesce(x, median(x) OVER (PARTITION BY feature), 0) AS x)
    FROM (SELECT *, unnest(['lag_7', 'rolling_7']) AS feature, unnest([lag_7, rolling_7]) AS x FROM weeks)
), edges AS (
    SELECT feature, round(quantile_cont(x, 1 / 3), 6) AS low, round(quantile_cont(x, 2 / 3), 6) AS high
    FROM filled GROUP BY ALL
)
SELECT feature,
       CASE WHEN round(x, 6) <= low THEN 'low' WHEN round(x, 6) <= high THEN 'medium' ELSE 'high' END AS tertile,
       group_label, count(*) AS n, avg(revenue) AS mean_revenue,
       1.96 * stddev_samp(revenue) / sqrt(count(*)) AS half_width
FROM (SELECT *, unnest([product_group::VARCHAR, 'all']) AS group_label FROM filled) JOIN edges USING (feature)
GROUP BY ALL
"""
