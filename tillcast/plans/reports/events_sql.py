"""DuckDB SQL for the effects of holidays and festivals."""

from tillcast.plans.ingest.master_sql import COMPLETED_HOLIDAYS
from tillcast.plans.inputs_sql import (
    BOOKINGS_WITH_EVENTS,
    DAYS_TO_FESTIVAL,
    LABELLED,
    WEATHER,
)

_REVENUE_ROWS = (
    f"FROM ({BOOKINGS_WITH_EVENTS}) WHERE revenue IS NOT NULL AND {LABELLED}"
)

FESTIVAL_EFFECT = f"""
SELECT town_id, if(is_festival = 1, 'Yes', 'No') AS festival, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY town_id) AS row_share, avg(revenue) AS mean_revenue
FROM ({BOOKINGS_WITH_EVENTS}) GROUP BY town_id, is_festival
"""

EVENT_UPLIFT = f"""
SELECT shop_id, event,
       count(*) FILTER (is_on) AS n_on, avg(revenue) FILTER (is_on) AS mean_on,
       stddev_samp(revenue) FILTER (is_on) AS std_on,
       count(*) FILTER (NOT is_on) AS n_off, avg(revenue) FILTER (NOT is_on) AS mean_off,
       stddev_samp(revenue) FILTER (NOT is_on) AS std_off,
       100 * (mean_on - mean_off) / nullif(mean_off, 0) AS change_pct
FROM (SELECT *, unnest(['holiday', 'festival']) AS event, unnest([is_holiday, is_festival]) = 1 AS is_on
      FROM ({_REVENUE_ROWS}))
GROUP BY shop_id, event
"""

GROUP_EVENT_MEANS = f"""
SELECT town_id, product_group,
       avg(revenue) FILTER (is_holiday = 1) AS mean_holiday, avg(revenue) FILTER (is_holiday = 0) AS mean_no_holiday,
       avg(revenue) FILTER (is_festival = 1) AS mean_festival, avg(revenue) FILTER (is_festival = 0) AS mean_no_festival
FROM ({_REVENUE_ROWS}) GROUP BY ALL
"""

BOX_STATS = f"""
WITH cells AS (
    SELECT revenue, unnest(['group', 'holiday', 'festival']) AS dimension,
           unnest([product_group, is_holiday, is_festival]) AS level
    FROM ({_REVENUE_ROWS})
), boxes AS (
    SELECT dimension, level, count(*) AS n, quantile_cont(revenue, 0.25) AS q1, median(revenue) AS median,
           quantile_cont(revenue, 0.75) AS q3,
           round(q1 - 1.5 * (q3 - q1), 6) AS low, round(q3 + 1.5 * (q3 - q1), 6) AS high
    FROM cells GROUP BY dimension, level
)
SELECT dimension, level, n, q1, median, q3,
       min(revenue) FILTER (revenue BETWEEN low AND high) AS whisker_low,
       max(revenue) FILTER (revenue BETWEEN low AND high) AS whisker_high,
       count(*) FILTER (revenue < low) AS n_below, count(*) FILTER (revenue > high) AS n_above
FROM cells JOIN boxes USING (dimension, level) GROUP BY ALL
"""

FESTIVAL_DISTANCE_PROFILE = f"""
SELECT product_group, days_to_festival, count(*) AS n, avg(revenue) AS mean_revenue
FROM (SELECT *, {DAYS_TO_FESTIVAL} AS days_to_festival FROM turnover t WHERE revenue IS NOT NULL) GROUP BY ALL
"""

_HOLIDAY_NAMES = f"""
SELECT DISTINCT holiday_date AS sale_date, name_en AS holiday_name FROM ({COMPLETED_HOLIDAYS}) WHERE name_en IS NOT NULL
"""

REVENUE_TIMELINE = f"""
SELECT town_id, sale_date, round(sum(revenue), 2) AS total, count(*) AS n_rows, avg(temperature) AS temperature,
       (sale_date IN (SELECT sale_date FROM ({_HOLIDAY_NAMES})))::INT AS is_holiday, max(is_festival) AS is_festival
FROM ({BOOKINGS_WITH_EVENTS}) LEFT JOIN ({WEATHER}) USING (town_id, sale_date)
WHERE {LABELLED} GROUP BY town_id, sale_date
"""

REVENUE_BY_HOLIDAY = f"""
WITH takings AS (FROM turnover LEFT JOIN ({_HOLIDAY_NAMES}) USING (sale_date) WHERE revenue IS NOT NULL AND {LABELLED})
SELECT product_group, holiday_name, count(*) AS n, avg(revenue) AS mean_revenue,
       100 * (avg(revenue) - ordinary) / nullif(ordinary, 0) AS change_pct
FROM takings
LEFT JOIN (SELECT product_group, avg(revenue) AS ordinary FROM takings WHERE holiday_name IS NULL GROUP BY ALL)
USING (product_group)
WHERE holiday_name IS NOT NULL GROUP BY product_group, holiday_name, ordinary
"""
