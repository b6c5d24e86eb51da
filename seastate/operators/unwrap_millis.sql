-- Temperature millis with the counter's wraps undone, per file.
WITH d AS (SELECT DISTINCT device_id, file_name, line_no, line FROM sst_lines),
r AS (SELECT device_id, file_name, line_no, CAST(f[1] AS BIGINT) AS millis FROM (SELECT *, (CASE WHEN regexp_replace(line, '\r$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, '\r$', ''), ',') END) AS f FROM d)
      WHERE NOT contains(line, 'millis') AND len(f) = 2 AND regexp_full_match(f[1], '[+-]?\d+')),
w AS (SELECT *, CASE WHEN lag(millis) OVER (PARTITION BY device_id, file_name ORDER BY line_no) - millis > 4294000000 THEN 1 ELSE 0 END AS wrapped FROM r),
c AS (SELECT *, CAST(sum(wrapped) OVER (PARTITION BY device_id, file_name ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS INTEGER) AS wraps FROM w)
SELECT device_id, file_name, line_no, millis, millis + 4294967295 * wraps AS millis_unwrapped, wraps FROM c
