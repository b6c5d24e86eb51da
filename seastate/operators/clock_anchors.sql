-- Anchor pairs of each FLT file: first pair, first pair with the largest millis.
WITH d AS (SELECT DISTINCT device_id, file_name, line_no, line FROM flt_lines),
files AS (SELECT DISTINCT device_id, file_name FROM flt_lines),
v AS (SELECT device_id, file_name, line_no, list_transform(f, lambda x: (CASE WHEN regexp_full_match(trim(x), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(x) AS DOUBLE)) THEN TRY_CAST(trim(x) AS DOUBLE) END)) AS v FROM (SELECT *, (CASE WHEN regexp_replace(line, '\r$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, '\r$', ''), ',') END) AS f FROM d) WHERE line_no >= 2),
p AS (SELECT device_id, file_name, line_no, v[1] AS ms, v[2] AS e,
             row_number() OVER (PARTITION BY device_id, file_name ORDER BY line_no) - 1 AS idx
      FROM v WHERE v[1] IS NOT NULL AND v[2] IS NOT NULL),
a AS (SELECT device_id, file_name, arg_min(ms, idx) AS ms0, arg_min(e, idx) AS e0, max(ms) AS ms1, count(*) AS n_pairs FROM p GROUP BY ALL),
t AS (SELECT p.device_id, p.file_name, min(p.idx) AS idx1 FROM p JOIN a USING (device_id, file_name) WHERE p.ms = a.ms1 GROUP BY ALL),
te AS (SELECT p.device_id, p.file_name, p.e AS e1 FROM p JOIN t ON p.device_id = t.device_id AND p.file_name = t.file_name AND p.idx = t.idx1)
SELECT f.device_id, f.file_name, substr(f.file_name, 1, 4) AS file_no, a.ms0, a.e0, a.ms1, te.e1,
       CAST(t.idx1 AS INTEGER) AS idx1, CAST(coalesce(a.n_pairs, 0) AS INTEGER) AS n_pairs, coalesce(t.idx1 >= 10, false) AS valid
FROM files f LEFT JOIN a USING (device_id, file_name) LEFT JOIN t USING (device_id, file_name) LEFT JOIN te USING (device_id, file_name)
