-- Release of each system log's hash; unknown hashes get the latest release.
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
)
SELECT * FROM res
