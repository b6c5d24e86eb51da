-- Temperature millis of older firmware mapped to whole GPS seconds.
WITH l AS (
  SELECT DISTINCT device_id, file_name, line_no, regexp_replace(line, '\r$', '') AS t FROM sys_lines
), f AS (
  SELECT DISTINCT device_id, file_name FROM sys_lines
), h AS (
  SELECT device_id, file_name, line_no, contains(t, 'SHA') AS is_sha,
         regexp_replace(regexp_extract(t, '([^:]*)$', 1), '^\s+|\s+$', '', 'g') AS v
  FROM l WHERE line_no BETWEEN 1 AND 81 AND (contains(t, 'SHA') OR contains(t, 'iir weight type'))
), s AS (
  SELECT device_id, file_name,
         min(line_no) FILTER (WHERE is_sha) AS fs, min(line_no) FILTER (WHERE NOT is_sha) AS fi
  FROM h GROUP BY device_id, file_name
), r AS (
  SELECT h.* FROM h JOIN s USING (device_id, file_name)
  WHERE h.line_no <= CASE WHEN fs IS NOT NULL AND fi IS NOT NULL THEN greatest(fs, fi) ELSE 81 END
), a AS (
  SELECT device_id, file_name,
         arg_max(v, line_no) FILTER (WHERE is_sha) AS sha,
         arg_max(v, line_no) FILTER (WHERE NOT is_sha) AS iir,
         count(*) FILTER (WHERE NOT is_sha) AS n_iir
  FROM r GROUP BY device_id, file_name
), fw AS (
  SELECT f.device_id, f.file_name, substr(f.file_name, 1, 4) AS file_no, a.sha,
         coalesce(TRY_CAST(a.iir AS INTEGER), 0) AS iir_type, coalesce(a.n_iir, 0) > 0 AS has_iir
  FROM f LEFT JOIN a USING (device_id, file_name)
), latest AS (
  SELECT version, ordinal, compat FROM firmware_registry WHERE ordinal IS NOT NULL ORDER BY ordinal DESC, sha LIMIT 1
), res AS (
  SELECT fw.device_id, fw.file_name, fw.file_no, fw.sha, fw.iir_type,
         CASE WHEN fw.sha IS NULL THEN NULL WHEN r.ordinal IS NOT NULL THEN r.version ELSE latest.version END AS version,
         CASE WHEN fw.sha IS NULL THEN NULL WHEN r.ordinal IS NOT NULL THEN r.ordinal ELSE latest.ordinal END AS ordinal,
         CASE WHEN fw.sha IS NULL THEN NULL WHEN r.ordinal IS NOT NULL THEN r.compat ELSE latest.compat END AS compat,
         CASE WHEN fw.sha IS NULL THEN NULL ELSE r.ordinal IS NOT NULL END AS known
  FROM fw CROSS JOIN latest LEFT JOIN firmware_registry r ON r.sha = fw.sha
), sysf AS (
  SELECT device_id, file_name, substr(file_name, 1, 4) AS file_no FROM card_files
  WHERE path = '/data/cards/' || CAST(device_id AS VARCHAR) || '/' || file_name
    AND regexp_full_match(file_name, '.{4}_SYS\.(CSV|csv|log)')
), j AS (
  SELECT s.device_id, s.file_name, s.file_no, res.sha, res.version, res.ordinal, res.compat,
         coalesce(res.iir_type, 0) AS own_iir,
         row_number() OVER (PARTITION BY s.device_id ORDER BY s.file_name) AS rn
  FROM sysf s LEFT JOIN res USING (device_id, file_name)
), eff AS (
  SELECT j.*,
         max(CASE WHEN sha IS NOT NULL THEN rn END) OVER (PARTITION BY device_id ORDER BY file_name ROWS UNBOUNDED PRECEDING) AS src,
         first_value(own_iir) OVER (PARTITION BY device_id ORDER BY file_name ROWS UNBOUNDED PRECEDING) AS first_iir
  FROM j
), e2 AS (
  SELECT e.device_id, e.file_name, e.file_no, e.sha,
         CASE WHEN e.src IS NULL THEN latest.version ELSE p.version END AS version,
         CASE WHEN e.src IS NULL THEN latest.ordinal ELSE p.ordinal END AS ordinal,
         CASE WHEN e.src IS NULL THEN latest.compat ELSE p.compat END AS compat,
         CASE WHEN e.src IS NULL THEN e.first_iir ELSE p.own_iir END AS iir_type
  FROM eff e CROSS JOIN latest LEFT JOIN j p ON p.device_id = e.device_id AND p.rn = e.src
), seg AS (
  SELECT device_id, file_name, file_no, sha, version, ordinal, compat, iir_type,
         CAST(sum(CASE WHEN lag_c IS NULL THEN 0 WHEN lag_c = compat AND lag_i = iir_type THEN 0 ELSE 1 END)
              OVER (PARTITION BY device_id ORDER BY file_name ROWS UNBOUNDED PRECEDING) AS INTEGER) AS version_group
  FROM (SELECT *, lag(compat) OVER (PARTITION BY device_id ORDER BY file_name) AS lag_c,
               lag(iir_type) OVER (PARTITION BY device_id ORDER BY file_name) AS lag_i FROM e2)
), data AS (
  SELECT device_id, file_name, substr(file_name, 1, 4) AS file_no,
         regexp_extract(file_name, '^.{4}_(FLT|SPC|LOC|GPS|SST)\.', 1) AS kind FROM card_files
  WHERE path = '/data/cards/' || CAST(device_id AS VARCHAR) || '/' || file_name
    AND regexp_full_match(file_name, '.{4}_(FLT|SPC|LOC|GPS|SST)\.(CSV|csv|log)')
), byno AS (
  SELECT device_id, file_no, arg_min(version_group, file_name) AS vg, arg_min(compat, file_name) AS c,
         arg_min(iir_type, file_name) AS i FROM seg GROUP BY device_id, file_no
), dev AS (
  SELECT device_id, max(version_group) AS mg, arg_min(compat, file_name) AS c, arg_min(iir_type, file_name) AS i
  FROM seg GROUP BY device_id
), placed AS (
  SELECT d.device_id, d.file_name, d.file_no, d.kind,
         CASE WHEN b.vg IS NOT NULL THEN b.vg WHEN v.mg = 0 THEN 0 END AS version_group,
         CASE WHEN b.vg IS NOT NULL THEN b.c WHEN v.mg = 0 THEN v.c END AS compat,
         CASE WHEN b.vg IS NOT NULL THEN b.i WHEN v.mg = 0 THEN v.i END AS iir_type,
         v.mg
  FROM data d LEFT JOIN byno b USING (device_id, file_no) LEFT JOIN dev v USING (device_id)
),
an_d AS (SELECT DISTINCT device_id, file_name, line_no, line FROM flt_lines),
an_files AS (SELECT DISTINCT device_id, file_name FROM flt_lines),
an_v AS (SELECT device_id, file_name, line_no, list_transform(f, lambda x: (CASE WHEN regexp_full_match(trim(x), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(x) AS DOUBLE)) THEN TRY_CAST(trim(x) AS DOUBLE) END)) AS v FROM (SELECT *, (CASE WHEN regexp_replace(line, '\r$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, '\r$', ''), ',') END) AS f FROM an_d) WHERE line_no >= 2),
an_p AS (SELECT device_id, file_name, line_no, v[1] AS ms, v[2] AS e,
             row_number() OVER (PARTITION BY device_id, file_name ORDER BY line_no) - 1 AS idx
      FROM an_v WHERE v[1] IS NOT NULL AND v[2] IS NOT NULL),
an_a AS (SELECT device_id, file_name, arg_min(ms, idx) AS ms0, arg_min(e, idx) AS e0, max(ms) AS ms1, count(*) AS n_pairs FROM an_p GROUP BY ALL),
an_t AS (SELECT p.device_id, p.file_name, min(p.idx) AS idx1 FROM an_p p JOIN an_a a USING (device_id, file_name) WHERE p.ms = a.ms1 GROUP BY ALL),
an_te AS (SELECT p.device_id, p.file_name, p.e AS e1 FROM an_p p JOIN an_t t ON p.device_id = t.device_id AND p.file_name = t.file_name AND p.idx = t.idx1),
anchors AS (SELECT f.device_id, f.file_name, substr(f.file_name, 1, 4) AS file_no, a.ms0, a.e0, a.ms1, te.e1,
       CAST(t.idx1 AS INTEGER) AS idx1, CAST(coalesce(a.n_pairs, 0) AS INTEGER) AS n_pairs, coalesce(t.idx1 >= 10, false) AS valid
FROM an_files f LEFT JOIN an_a a USING (device_id, file_name) LEFT JOIN an_t t USING (device_id, file_name) LEFT JOIN an_te te USING (device_id, file_name)
),
partner AS (
  SELECT device_id, file_no, arg_min(ms0, file_name) AS ms0, arg_min(e0, file_name) AS e0, arg_min(ms1, file_name) AS ms1,
         arg_min(e1, file_name) AS e1, arg_min(valid, file_name) AS valid
  FROM anchors GROUP BY device_id, file_no
), sf AS (
  SELECT device_id, file_name, file_no, version_group FROM placed WHERE kind = 'SST' AND version_group IS NOT NULL AND compat < 3
), trow AS (
  SELECT device_id, file_name, line_no, f,
         CASE WHEN regexp_full_match(f[1], '[+-]?\d+') THEN TRY_CAST(f[1] AS BIGINT) END AS millis
  FROM (SELECT DISTINCT device_id, file_name, line_no, line, (CASE WHEN regexp_replace(line, '\r$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, '\r$', ''), ',') END) AS f FROM sst_lines)
  WHERE NOT contains(line, 'millis') AND len(f) = 2
), badf AS (SELECT DISTINCT device_id, file_name FROM trow WHERE millis IS NULL
), good AS (
  SELECT sf.device_id, sf.file_name, sf.version_group, p.ms0, p.e0, p.ms1, p.e1 FROM sf
  JOIN partner p ON p.device_id = sf.device_id AND p.file_no = sf.file_no
  WHERE p.valid AND NOT EXISTS (SELECT 1 FROM badf b WHERE b.device_id = sf.device_id AND b.file_name = sf.file_name)
), lagged AS (
  SELECT t.*, g.version_group, g.ms0, g.e0, g.ms1, g.e1,
         CASE WHEN lag(t.millis) OVER (PARTITION BY t.device_id, t.file_name ORDER BY t.line_no) - t.millis > 4294000000 THEN 1 ELSE 0 END AS wrapped
  FROM trow t JOIN good g USING (device_id, file_name)
), unw AS (
  SELECT *, sum(wrapped) OVER (PARTITION BY device_id, file_name ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS wraps FROM lagged
), aligned AS (
  SELECT device_id, file_name, line_no, version_group, millis + 4294967295 * wraps AS millis_unwrapped,
         CAST(trunc(e0 + ((millis + 4294967295 * wraps) - ms0) * (e1 - e0) / (ms1 - ms0)) AS BIGINT) AS epoch,
         (CASE WHEN regexp_full_match(trim(f[2]), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(f[2]) AS DOUBLE)) THEN TRY_CAST(trim(f[2]) AS DOUBLE) END) AS temp_c
  FROM unw
)
SELECT device_id, file_name, line_no, millis_unwrapped, epoch, temp_c FROM aligned
