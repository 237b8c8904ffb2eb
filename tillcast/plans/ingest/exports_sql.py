"""DuckDB SQL for importing and validating the independent shops' exports."""

from tillcast.plans.ingest.staging_sql import PARSE_INT, DATE, LINES_CTE, PARSE_DOUBLE

_FILES = """
SELECT *, file_name[:-5] AS table_name FROM csv_exports
WHERE file_name IN ('turnover.csv', 'forecast_requests.csv', 'weather_main.csv', 'weather_second.csv',
                    'festival_days.csv', 'holidays.csv')
"""
_DOTTED_DATE_TO_ISO = r"regexp_replace(regexp_extract(cell['Date'], '^\d\d\.\d\d\.\d{4}$'), '(..).(..).(....)', '\3-\2-\1')"
_DATE_TEXT = f"CASE table_name WHEN 'holidays' THEN {_DOTTED_DATE_TO_ISO} WHEN 'weather_second' THEN cell['Date'] ELSE cell['Datum'] END"

_PARSED = rf"""
WITH files AS ({_FILES}), {LINES_CTE}
SELECT file_id, line_no, shop_id, town_id, table_name, has_shape, {DATE.format(_DATE_TEXT)} AS row_date,
       TRY_CAST(regexp_extract(books['id'], '^\d{{1,18}}$') AS BIGINT) AS row_id,
       {PARSE_INT.format("books['Warengruppe']")} AS product_group,
       if(table_name = 'turnover', {PARSE_DOUBLE.format("cell['Umsatz']")}, NULL) AS revenue,
       {PARSE_DOUBLE.format("coalesce(main['Bewoelkung'], other['Cloud Cover'])")} AS cloud_cover,
       {PARSE_DOUBLE.format("coalesce(main['Temperatur'], other['Temperature'])")} AS temperature,
       {PARSE_DOUBLE.format("coalesce(main['Windgeschwindigkeit'], other['Wind Speed'])")} AS wind_speed,
       {PARSE_DOUBLE.format("other['Precipitation']")} AS precipitation,
       {PARSE_INT.format("main['Wettercode']")}::BIGINT AS weather_code,
       nullif(holiday['Day of Week'], '') AS day_name,
       nullif(holiday['Holiday Name (English)'], '') AS name_en,
       nullif(holiday['Holiday Name (German)'], '') AS name_local
FROM (SELECT *, if(table_name IN ('turnover', 'forecast_requests'), cell, NULL) AS books,
             if(table_name = 'weather_main', cell, NULL) AS main,
             if(table_name = 'weather_second', cell, NULL) AS other,
             if(table_name = 'holidays', cell, NULL) AS holiday
      FROM lines)
"""

IMPORTED_LINES = (
    f"SELECT * EXCLUDE (has_shape) FROM ({_PARSED}) WHERE row_date IS NOT NULL"
)

EXPORT_VALIDATION_RESULTS = rf"""
WITH faults AS (
    SELECT file_id, line_no,
           CASE WHEN NOT has_shape THEN 1 WHEN row_date IS NULL THEN 2
                WHEN table_name = 'turnover' AND revenue IS NULL THEN 3
                WHEN table_name IN ('weather_main', 'festival_days')
                     AND line_no > min(line_no) OVER (PARTITION BY file_id, row_date) THEN 4 END AS fault
    FROM ({_PARSED})
), gravest AS (
    SELECT DISTINCT ON (file_id) file_id, fault, count(*) AS n, min(line_no) AS first_line
    FROM faults WHERE fault IS NOT NULL GROUP BY file_id, fault ORDER BY file_id, fault
), headed AS (
    SELECT *, [trim(name, ' "' || chr(65279)) FOR name IN split(regexp_extract(csv_text, '^[^\r\n]*'), ',')] AS names,
           CASE WHEN coalesce(csv_text, '') = '' THEN 'empty'
                WHEN if(table_name IN ('holidays', 'weather_second'), 'Date', 'Datum') NOT IN names
                     OR table_name = 'turnover' AND 'Umsatz' NOT IN names THEN 'no_column' END AS file_fault
    FROM ({_FILES})
), verdicts AS (
    SELECT headed.file_id, shop_id, table_name,
           coalesce(file_fault, ['bad_shape', 'bad_date', 'no_revenue', 'repeated_date'][fault], 'ok') AS verdict,
           coalesce(n, 0) AS n_faults, first_line
    FROM headed LEFT JOIN gravest ON gravest.file_id = headed.file_id AND file_fault IS NULL
)
SELECT *, count(*) OVER shop = 6 AND count(DISTINCT table_name) OVER shop = 6 AND bool_and(verdict = 'ok') OVER shop
          AS accepted
FROM verdicts WINDOW shop AS (PARTITION BY shop_id)
"""
