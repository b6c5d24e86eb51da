-- Temperature lines whose second field is exactly 1.
WITH d AS (SELECT DISTINCT device_id, file_name, line_no, line FROM sst_lines),
f AS (SELECT *, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM d)
SELECT device_id, file_name, line_no, 'temperature_fault' AS rule, f[2] AS observed, 'not 1' AS expected
FROM f WHERE len(f) >= 2 AND f[2] = '1'
