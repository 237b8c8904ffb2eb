"""DuckDB SQL for the expected final state of the incrementally maintained tables."""

from tillcast.plans.ingest.staging_sql import STAGED_WEATHER

UPSERTED_WEATHER = f"""
WITH updates AS (
    SELECT staged.town_id, obs_date, cloud_cover, temperature, wind_speed, weather_code
    FROM ({STAGED_WEATHER}) staged JOIN weather_files USING (file_id)
    WHERE station = 'main'
    QUALIFY row_number() OVER (
        PARTITION BY staged.town_id, obs_date ORDER BY received_at DESC, file_id DESC, line_no DESC) = 1
)
SELECT *, 'updated' AS change_kind FROM updates SEMI JOIN weather_main USING (town_id, obs_date)
UNION ALL
SELECT *, 'inserted' FROM updates ANTI JOIN weather_main USING (town_id, obs_date)
UNION ALL
SELECT DISTINCT *, 'kept' FROM weather_main ANTI JOIN updates USING (town_id, obs_date)
"""

MERGED_PANEL = """
SELECT shop_id, product_group, sale_date, sum(revenue) AS revenue, count(*) AS n_rows FROM turnover GROUP BY ALL
"""
