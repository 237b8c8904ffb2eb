"""DuckDB SQL for bookings joined with the main weather station's readings."""

from tillcast.plans.inputs_sql import BOOKINGS_WITH_CONDITIONS, SEASONAL_STUDY, WEATHER

MERGED_SALES_WEATHER = (
    f"SELECT * FROM ({BOOKINGS_WITH_CONDITIONS}) WHERE revenue IS NOT NULL"
)

WEATHER_AND_SALES = f"""
SELECT town_id, sale_date AS work_date, row_id, shop_id, coalesce(t.product_group, 0) AS product_group,
       CASE t.product_group WHEN 1 THEN 'Bread' WHEN 2 THEN 'Rolls' WHEN 3 THEN 'Croissant'
            WHEN 4 THEN 'Confectionery' WHEN 5 THEN 'Cake' WHEN 6 THEN 'Seasonal Bread'
            ELSE coalesce(t.product_group, 0)::VARCHAR END AS group_name,
       revenue, cloud_cover, temperature, wind_speed, weather_code
FROM turnover t FULL JOIN ({WEATHER}) USING (town_id, sale_date)
WHERE {SEASONAL_STUDY}
"""
