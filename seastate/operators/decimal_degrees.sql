-- Decimal degrees of LOC and GPS data lines.
WITH lo AS (SELECT DISTINCT device_id, file_name, line_no, line FROM loc_lines WHERE line_no >= 2),
gp AS (SELECT DISTINCT device_id, file_name, line_no, line FROM gps_lines WHERE line_no >= 2),
vl AS (SELECT device_id, file_name, line_no, list_transform(f, lambda x: (CASE WHEN regexp_full_match(trim(x), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(x) AS DOUBLE)) THEN TRY_CAST(trim(x) AS DOUBLE) END)) AS v FROM (SELECT *, (CASE WHEN regexp_replace(line, '\r$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, '\r$', ''), ',') END) AS f FROM lo)),
vg AS (SELECT device_id, file_name, line_no, list_transform(f, lambda x: (CASE WHEN regexp_full_match(trim(x), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(x) AS DOUBLE)) THEN TRY_CAST(trim(x) AS DOUBLE) END)) AS v FROM (SELECT *, (CASE WHEN regexp_replace(line, '\r$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, '\r$', ''), ',') END) AS f FROM gp))
SELECT 'LOC' AS kind, device_id, file_name, line_no, v[2] + v[3] / 6e6 AS lat, v[4] + v[5] / 6e6 AS lon FROM vl
UNION ALL
SELECT 'GPS' AS kind, device_id, file_name, line_no, v[3] + v[4] / 6e6 AS lat, v[5] + v[6] / 6e6 AS lon FROM vg
