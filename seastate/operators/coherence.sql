-- Per-bin coherences and their direction-weighted blend.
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
)
, spc AS (
  SELECT device_id, file_name, line_no, line, (CASE WHEN regexp_replace(line, '\r$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, '\r$', ''), ',') END) AS f FROM (SELECT DISTINCT device_id, file_name, line_no, line FROM spc_lines)
), ann AS (
  SELECT *, f[1] AS tag,
         CASE WHEN len(f) >= 6 AND regexp_full_match(trim(f[5]), '[+-]?\d+') THEN TRY_CAST(trim(f[5]) AS INTEGER) END AS ens_count,
         contains(line, chr(65533)) AS damaged,
         line_no >= 2 AND (starts_with(line, 'SPEC_AVG') OR starts_with(line, 'SPECA')) AND NOT contains(line, chr(65533)) AS is_record
  FROM spc
), per_file AS (
  SELECT device_id, file_name,
         bool_or(line_no BETWEEN 1 AND 11 AND (starts_with(line, 'FFT') OR starts_with(line, 'SPEC,'))) AS debug,
         min(line_no) FILTER (WHERE damaged OR (is_record AND ens_count IS NULL)) AS first_bad
  FROM ann GROUP BY device_id, file_name
), rec AS (
  SELECT a.*, p.debug FROM ann a JOIN per_file p USING (device_id, file_name)
  WHERE a.is_record AND (p.first_bad IS NULL OR a.line_no < p.first_bad)
), nxt AS (
  SELECT *, lead(tag) OVER w AS nt, lead(ens_count) OVER w AS nc, row_number() OVER w AS rn
  FROM rec WINDOW w AS (PARTITION BY device_id, file_name ORDER BY line_no)
), des AS (
  SELECT *, coalesce(tag <> 'SPECA_CC' AND nt IS NOT NULL AND nt <> 'SPECA_CC' AND nc < ens_count, false) AS descent FROM nxt
), runs AS (
  SELECT *, rn - coalesce(max(CASE WHEN NOT descent THEN rn END) OVER (PARTITION BY device_id, file_name ORDER BY line_no ROWS UNBOUNDED PRECEDING), 0) AS pos FROM des
), kept AS (
  SELECT r.*, pl.version_group, pl.compat FROM runs r
  JOIN placed pl ON pl.device_id = r.device_id AND pl.file_name = r.file_name AND pl.kind = 'SPC' AND pl.version_group IS NOT NULL
  WHERE NOT r.debug OR r.tag = 'SPECA_CC' OR (r.descent AND r.pos % 2 = 1)
), dec AS (
  SELECT device_id, file_name, line_no, version_group, compat, ens_count, list_transform(f, lambda x: (CASE WHEN regexp_full_match(trim(x), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(x) AS DOUBLE)) THEN TRY_CAST(trim(x) AS DOUBLE) END)) AS v FROM kept
), raw AS (
  SELECT device_id, file_name, line_no, version_group, ens_count, v[3] AS epoch,
         list_transform(range(128), lambda j: CASE WHEN compat = 1 THEN v[6 + 16 * j + 0] ELSE v[6 + 12 * j + 0] END) AS sxx,
         list_transform(range(128), lambda j: CASE WHEN compat = 1 THEN v[6 + 16 * j + 1] ELSE v[6 + 12 * j + 1] END) AS syy,
         list_transform(range(128), lambda j: CASE WHEN compat = 1 THEN v[6 + 16 * j + 2] ELSE v[6 + 12 * j + 2] END) AS szz,
         list_transform(range(128), lambda j: CASE WHEN compat = 1 THEN v[6 + 16 * j + 4] ELSE v[6 + 12 * j + 3] END) AS cxy,
         list_transform(range(128), lambda j: CASE WHEN compat = 1 THEN v[6 + 16 * j + 5] ELSE v[6 + 12 * j + 4] END) AS cxz,
         list_transform(range(128), lambda j: CASE WHEN compat = 1 THEN v[6 + 16 * j + 6] ELSE v[6 + 12 * j + 5] END) AS cyz,
         list_transform(range(128), lambda j: CASE WHEN compat = 1 THEN v[6 + 16 * j + 12] ELSE v[6 + 12 * j + 9] END) AS qxy,
         list_transform(range(128), lambda j: CASE WHEN compat = 1 THEN v[6 + 16 * j + 13] ELSE v[6 + 12 * j + 10] END) AS qxz,
         list_transform(range(128), lambda j: CASE WHEN compat = 1 THEN v[6 + 16 * j + 14] ELSE v[6 + 12 * j + 11] END) AS qyz,
         CASE WHEN compat = 1 THEN list_transform(range(128), lambda j: v[6 + 16 * j + 3]) END AS snn,
         CASE WHEN compat = 1 THEN list_transform(range(128), lambda j: v[6 + 16 * j + 7]) END AS czn,
         CASE WHEN compat = 1 THEN list_transform(range(128), lambda j: v[6 + 16 * j + 15]) END AS qzn
  FROM dec WHERE v[3] IS NOT NULL
), dens AS (
  SELECT device_id, file_name, line_no, version_group, epoch, CAST(2 * ens_count AS INTEGER) AS dof,
         list_transform(sxx, lambda x, i: CASE WHEN i > 3 THEN x / 9765.625 END) AS sxx,
         list_transform(syy, lambda x, i: CASE WHEN i > 3 THEN x / 9765.625 END) AS syy,
         list_transform(szz, lambda x, i: CASE WHEN i > 3 THEN x / 9765.625 END) AS szz,
         list_transform(cxy, lambda x, i: CASE WHEN i > 3 THEN x / 9765.625 END) AS cxy,
         list_transform(cxz, lambda x, i: CASE WHEN i > 3 THEN x / 9765.625 END) AS cxz,
         list_transform(cyz, lambda x, i: CASE WHEN i > 3 THEN x / 9765.625 END) AS cyz,
         list_transform(qxy, lambda x, i: CASE WHEN i > 3 THEN x / 9765.625 END) AS qxy,
         list_transform(qxz, lambda x, i: CASE WHEN i > 3 THEN x / 9765.625 END) AS qxz,
         list_transform(qyz, lambda x, i: CASE WHEN i > 3 THEN x / 9765.625 END) AS qyz,
         list_transform(snn, lambda x, i: CASE WHEN i > 3 THEN x / 9765.625 END) AS snn,
         list_transform(czn, lambda x, i: CASE WHEN i > 3 THEN x / 9765.625 END) AS czn,
         list_transform(qzn, lambda x, i: CASE WHEN i > 3 THEN x / 9765.625 END) AS qzn
  FROM raw
), mom AS (
  SELECT *, list_transform(range(128), lambda j: (CASE WHEN isfinite(qxz[j + 1] / sqrt(szz[j + 1] * (sxx[j + 1] + syy[j + 1]))) THEN qxz[j + 1] / sqrt(szz[j + 1] * (sxx[j + 1] + syy[j + 1])) END)) AS a1,
         list_transform(range(128), lambda j: (CASE WHEN isfinite(qyz[j + 1] / sqrt(szz[j + 1] * (sxx[j + 1] + syy[j + 1]))) THEN qyz[j + 1] / sqrt(szz[j + 1] * (sxx[j + 1] + syy[j + 1])) END)) AS b1,
         list_transform(range(128), lambda j: (CASE WHEN isfinite((sxx[j + 1] - syy[j + 1]) / (sxx[j + 1] + syy[j + 1])) THEN (sxx[j + 1] - syy[j + 1]) / (sxx[j + 1] + syy[j + 1]) END)) AS a2,
         list_transform(range(128), lambda j: (CASE WHEN isfinite(2 * cxy[j + 1] / (sxx[j + 1] + syy[j + 1])) THEN 2 * cxy[j + 1] / (sxx[j + 1] + syy[j + 1]) END)) AS b2 FROM dens
), coh AS (
  SELECT *, list_transform(range(128), lambda j: (CASE WHEN isfinite((cxz[j + 1] * cxz[j + 1] + qxz[j + 1] * qxz[j + 1]) / (sxx[j + 1] * szz[j + 1])) THEN (cxz[j + 1] * cxz[j + 1] + qxz[j + 1] * qxz[j + 1]) / (sxx[j + 1] * szz[j + 1]) END)) AS gxz, list_transform(range(128), lambda j: (CASE WHEN isfinite((cyz[j + 1] * cyz[j + 1] + qyz[j + 1] * qyz[j + 1]) / (syy[j + 1] * szz[j + 1])) THEN (cyz[j + 1] * cyz[j + 1] + qyz[j + 1] * qyz[j + 1]) / (syy[j + 1] * szz[j + 1]) END)) AS gyz FROM mom
), g AS (
  SELECT *, list_transform(range(128), lambda j: coalesce((CASE WHEN isfinite(pow(sin(1.5 * pi() - atan2(b1[j + 1], a1[j + 1])), 2) * gxz[j + 1] + pow(cos(1.5 * pi() - atan2(b1[j + 1], a1[j + 1])), 2) * gyz[j + 1]) THEN pow(sin(1.5 * pi() - atan2(b1[j + 1], a1[j + 1])), 2) * gxz[j + 1] + pow(cos(1.5 * pi() - atan2(b1[j + 1], a1[j + 1])), 2) * gyz[j + 1] END), 0.0)) AS g FROM coh
)
SELECT device_id, file_name, line_no, epoch, gxz, gyz, g FROM g
