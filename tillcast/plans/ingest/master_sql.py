"""DuckDB SQL for the completed holiday list, the master table and the cleaned table."""

from tillcast.plans.inputs_sql import (
    TRAIN_AND_TEST_ROWS,
    IS_FESTIVAL,
    PARSED_HOLIDAYS,
    WEATHER,
    WEEKDAY,
    WORKING,
)

# The dates are the Good Fridays of 2013 to 2019.
COMPLETED_HOLIDAYS = f"""
SELECT holiday_date, day_name, name_en, name_local, false AS is_added
FROM ({PARSED_HOLIDAYS}) WHERE holiday_date IS NOT NULL
UNION ALL
SELECT unnest(['2013-03-29', '2014-04-18', '2015-04-03', '2016-03-25', '2017-04-14', '2018-03-30', '2019-04-19'])::DATE,
       'Friday', 'Good Friday', 'Karfreitag', true
WHERE NOT EXISTS (FROM holidays WHERE contains(name_en, 'Good Friday'))
"""

MASTER_TABLE = f"""
SELECT *, {IS_FESTIVAL} AS is_festival,
       (SELECT min(name_en) FROM ({COMPLETED_HOLIDAYS}) WHERE holiday_date = t.sale_date) AS holiday_name
FROM ({TRAIN_AND_TEST_ROWS}) t
LEFT JOIN ({WEATHER}) USING (town_id, sale_date)
LEFT JOIN (SELECT town_id, obs_date AS sale_date, avg(temperature) AS temperature_2, avg(wind_speed) AS wind_speed_2,
                  avg(cloud_cover) AS cloud_cover_2, avg(precipitation) AS precipitation_2
           FROM weather_second GROUP BY ALL) USING (town_id, sale_date)
"""

_MEASURES = "cloud_cover temperature wind_speed temperature_2 wind_speed_2 cloud_cover_2 precipitation_2".split()
_IMPUTED_COLUMNS = ", ".join(
    f"coalesce({name}, avg({name}) OVER peers) AS {name}" for name in _MEASURES
)

CLEAN_TABLE = f"""
SELECT * REPLACE ({_IMPUTED_COLUMNS}), month(sale_date)::INT AS month, {WEEKDAY} AS day_of_week,
       coalesce(sum(revenue) OVER (PARTITION BY shop_id, sale_date), 0) AS daily_total
FROM (SELECT * REPLACE ({_IMPUTED_COLUMNS}) FROM ({MASTER_TABLE}) WHERE {WORKING}
      WINDOW peers AS (PARTITION BY town_id, month(sale_date), day(sale_date)))
WINDOW peers AS (PARTITION BY town_id, month(sale_date))
"""
