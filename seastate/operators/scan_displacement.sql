-- FLT data lines with numeric fields 1 to 4, in metres.
WITH d AS (SELECT DISTINCT device_id, file_name, line_no, line FROM flt_lines WHERE line_no >= 2),
v AS (SELECT device_id, file_name, line_no, list_transform(f, lambda x: (CASE WHEN regexp_full_match(trim(x), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(x) AS DOUBLE)) THEN TRY_CAST(trim(x) AS DOUBLE) END)) AS v FROM (SELECT *, (CASE WHEN regexp_replace(line, '\r$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, '\r$', ''), ',') END) AS f FROM d))
SELECT device_id, file_name, line_no, v[2] AS epoch, make_timestamp(CAST(round(v[2] * 1e6) AS BIGINT)) AS ts,
       v[3] / 1000 AS x_m, v[4] / 1000 AS y_m, v[5] / 1000 AS z_m
FROM v WHERE v[2] IS NOT NULL AND v[3] IS NOT NULL AND v[4] IS NOT NULL AND v[5] IS NOT NULL
