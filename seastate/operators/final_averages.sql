-- Completed averages of debug SPC files and every record of production files.
WITH spc AS (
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
)
SELECT device_id, file_name, line_no, tag, ens_count, CASE WHEN debug THEN 'debug' ELSE 'production' END AS mode
FROM runs WHERE NOT debug OR tag = 'SPECA_CC' OR (descent AND pos % 2 = 1)
