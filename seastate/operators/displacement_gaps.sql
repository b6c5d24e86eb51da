-- Coverage, gaps and backward steps of each FLT file.
WITH d AS (SELECT DISTINCT device_id, file_name, line_no, line FROM flt_lines WHERE line_no >= 2),
v AS (SELECT device_id, file_name, line_no, list_transform(f, lambda x: (CASE WHEN regexp_full_match(trim(x), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(x) AS DOUBLE)) THEN TRY_CAST(trim(x) AS DOUBLE) END)) AS v FROM (SELECT *, (CASE WHEN regexp_replace(line, '\r$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, '\r$', ''), ',') END) AS f FROM d)),
r AS (SELECT device_id, file_name, line_no, v[2] AS epoch FROM v
      WHERE v[2] IS NOT NULL AND v[3] IS NOT NULL AND v[4] IS NOT NULL AND v[5] IS NOT NULL),
s AS (SELECT *, epoch - lag(epoch) OVER (PARTITION BY device_id, file_name ORDER BY line_no) AS step FROM r)
SELECT device_id, file_name, count(*) AS n_rows, arg_min(epoch, line_no) AS first_epoch, arg_max(epoch, line_no) AS last_epoch,
       count(*) FILTER (WHERE step > 1.0) AS n_gaps, max(step) AS max_step_s,
       count(*) FILTER (WHERE step < 0) AS n_backsteps, coalesce(max(-step) FILTER (WHERE step < 0), 0.0) AS max_backstep_s
FROM s GROUP BY device_id, file_name
