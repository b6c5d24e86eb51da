-- GPS debug lines with a numeric epoch.
WITH d AS (SELECT DISTINCT device_id, file_name, line_no, line FROM gps_lines WHERE line_no >= 2),
v AS (SELECT device_id, file_name, line_no, list_transform(f, lambda x: (CASE WHEN regexp_full_match(trim(x), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(x) AS DOUBLE)) THEN TRY_CAST(trim(x) AS DOUBLE) END)) AS v FROM (SELECT *, (CASE WHEN regexp_replace(line, '\r$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, '\r$', ''), ',') END) AS f FROM d))
SELECT device_id, file_name, line_no, v[2] AS epoch, make_timestamp(CAST(round(v[2] * 1e6) AS BIGINT)) AS ts,
       v[3] + v[4] / 6e6 AS lat, v[5] + v[6] / 6e6 AS lon,
       v[7] AS elevation_m, v[8] AS sog_mm_s, v[9] AS cog_mdeg, v[10] AS vert_mm_s
FROM v WHERE v[2] IS NOT NULL
