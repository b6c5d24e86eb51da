-- LOC data lines with a numeric epoch, positions in decimal degrees.
WITH d AS (SELECT DISTINCT device_id, file_name, line_no, line FROM loc_lines WHERE line_no >= 2),
v AS (SELECT device_id, file_name, line_no, list_transform(f, lambda x: (CASE WHEN regexp_full_match(trim(x), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(x) AS DOUBLE)) THEN TRY_CAST(trim(x) AS DOUBLE) END)) AS v FROM (SELECT *, (CASE WHEN regexp_replace(line, '\r$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, '\r$', ''), ',') END) AS f FROM d))
SELECT device_id, file_name, line_no, v[1] AS epoch, make_timestamp(CAST(round(v[1] * 1e6) AS BIGINT)) AS ts,
       v[2] + v[3] / 6e6 AS lat, v[4] + v[5] / 6e6 AS lon
FROM v WHERE v[1] IS NOT NULL
