-- UTC calendar fields of every displacement epoch (leap seconds ignored).
WITH d AS (SELECT DISTINCT device_id, file_name, line_no, line FROM flt_lines WHERE line_no >= 2),
v AS (SELECT device_id, file_name, line_no, list_transform(f, lambda x: (CASE WHEN regexp_full_match(trim(x), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(x) AS DOUBLE)) THEN TRY_CAST(trim(x) AS DOUBLE) END)) AS v FROM (SELECT *, (CASE WHEN regexp_replace(line, '\r$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, '\r$', ''), ',') END) AS f FROM d)),
e AS (SELECT device_id, file_name, line_no, v[2] AS epoch, CAST(floor(v[2]) AS BIGINT) AS s FROM v
      WHERE v[2] IS NOT NULL AND v[3] IS NOT NULL AND v[4] IS NOT NULL AND v[5] IS NOT NULL),
c AS (SELECT *, DATE '1970-01-01' + CAST(floor(s / 86400) AS INTEGER) AS d, s - CAST(floor(s / 86400) AS BIGINT) * 86400 AS sod FROM e)
SELECT device_id, file_name, line_no, epoch,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       CAST(sod // 3600 AS INTEGER) AS hour, CAST((sod % 3600) // 60 AS INTEGER) AS minute, CAST(sod % 60 AS INTEGER) AS second,
       CAST(floor((epoch - floor(epoch)) * 1000) AS INTEGER) AS millisecond
FROM c
