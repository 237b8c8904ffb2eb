"""DuckDB SQL for the expected final output of the file and booking ingestion streams."""

from tillcast.plans.ingest.staging_sql import STAGED_TURNOVER
from tillcast.plans.inputs_sql import BOOKINGS_WITH_CONDITIONS, IS_HOLIDAY, WEEKDAY

RESTAGED_LINES = f"""
SELECT file_id, line_no, shop_id, file_name, sale_date, product_group, revenue
FROM ({STAGED_TURNOVER})
JOIN (SELECT file_id, file_name FROM turnover_files
      QUALIFY row_number() OVER (PARTITION BY shop_id, file_name ORDER BY received_at DESC, file_id DESC) = 1)
USING (file_id)
WHERE status = 'ok'
"""

ENRICHED_TURNOVER = f"""
SELECT * EXCLUDE (is_festival), {IS_HOLIDAY} AS is_holiday, is_festival, {WEEKDAY} AS day_of_week
FROM ({BOOKINGS_WITH_CONDITIONS}) t WHERE revenue IS NOT NULL
"""
