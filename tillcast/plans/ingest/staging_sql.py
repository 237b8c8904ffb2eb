"""DuckDB SQL for the staged CSV files."""

# Splits the `files` table into one row per non-empty data line, with a map from header name to raw value.
LINES_CTE = r"""
numbered AS (
    SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
    FROM (SELECT * EXCLUDE (csv_text),
                 string_split(replace(ltrim(csv_text, chr(65279)), chr(13) || chr(10), chr(10)), chr(10)) AS lines
          FROM files)
), split AS (
    SELECT *, [trim(trim(trim(field), '"')) FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^,])*),', 1)]
              AS fields
    FROM numbered
), lines AS (
    SELECT body.*, len(body.fields) = len(head.fields) AS has_shape, head.fields AS names,
           CASE WHEN has_shape THEN map(head.fields, body.fields) END AS cell
    FROM split body JOIN split head ON head.file_id = body.file_id AND head.line_no = 1
    WHERE body.line_no > 1 AND body.line <> ''
)
"""
DATE = r"TRY_CAST(regexp_extract({}, '^\d\d\d\d-\d\d-\d\d$') AS DATE)"
PARSE_INT = r"TRY_CAST(regexp_extract({}, '^\d{{1,9}}$') AS INT)"
PARSE_DOUBLE = r"TRY_CAST(regexp_extract({}, '^-?\d+(\.\d+)?$') AS DOUBLE)"

STAGED_TURNOVER = f"""
WITH files AS (FROM turnover_files), {LINES_CTE}
SELECT file_id, line_no, shop_id,
       {DATE.format("cell['Datum']")} AS sale_date,
       {PARSE_INT.format("cell['Warengruppe']")} AS product_group,
       {PARSE_DOUBLE.format("cell['Umsatz']")} AS revenue,
       CASE WHEN NOT has_shape THEN 'bad_shape' WHEN sale_date IS NULL THEN 'bad_date'
            WHEN product_group IS NULL THEN 'bad_group'
            WHEN revenue IS NULL AND cell['Umsatz'] <> '' THEN 'bad_revenue' ELSE 'ok' END AS status
FROM lines
"""

STAGED_WEATHER = f"""
WITH files AS (FROM weather_files), {LINES_CTE}
SELECT file_id, line_no, town_id, if(is_main, 'main', 'second') AS station,
       {DATE.format("if(is_main, cell['Datum'], cell['Date'])")} AS obs_date,
       {PARSE_DOUBLE.format("if(is_main, cell['Bewoelkung'], cell['Cloud Cover'])")} AS cloud_cover,
       {PARSE_DOUBLE.format("if(is_main, cell['Temperatur'], cell['Temperature'])")} AS temperature,
       {PARSE_DOUBLE.format("if(is_main, cell['Windgeschwindigkeit'], cell['Wind Speed'])")} AS wind_speed,
       {PARSE_DOUBLE.format("if(is_main, NULL, cell['Precipitation'])")} AS precipitation,
       {PARSE_INT.format("if(is_main, cell['Wettercode'], NULL)")}::BIGINT AS weather_code
FROM (SELECT *, list_contains(names, 'Datum') AS is_main FROM lines)
WHERE obs_date IS NOT NULL
"""
