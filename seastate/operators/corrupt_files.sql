-- Files with a damaged line, or SPC files with an unreadable ensemble count.
WITH spc AS (
  SELECT device_id, file_name, line_no, line, (CASE WHEN regexp_replace(line, '\r$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, '\r$', ''), ',') END) AS f FROM (SELECT DISTINCT device_id, file_name, line_no, line FROM spc_lines)
), ann AS (
  SELECT *, f[1] AS tag,
         CASE WHEN len(f) >= 6 AND regexp_full_match(trim(f[5]), '[+-]?\d+') THEN TRY_CAST(trim(f[5]) AS INTEGER) END AS ens_count,
         contains(line, chr(65533)) AS damaged,
         line_no >= 2 AND (starts_with(line, 'SPEC_AVG') OR starts_with(line, 'SPECA')) AND NOT contains(line, chr(65533)) AS is_record
  FROM spc
), bad AS (
  SELECT device_id, file_name, 'SYS' AS kind, line_no, 'damaged' AS reason FROM sys_lines WHERE contains(line, chr(65533))
  UNION ALL
  SELECT device_id, file_name, 'FLT' AS kind, line_no, 'damaged' AS reason FROM flt_lines WHERE contains(line, chr(65533))
  UNION ALL
  SELECT device_id, file_name, 'SPC' AS kind, line_no, 'damaged' AS reason FROM spc_lines WHERE contains(line, chr(65533))
  UNION ALL
  SELECT device_id, file_name, 'LOC' AS kind, line_no, 'damaged' AS reason FROM loc_lines WHERE contains(line, chr(65533))
  UNION ALL
  SELECT device_id, file_name, 'GPS' AS kind, line_no, 'damaged' AS reason FROM gps_lines WHERE contains(line, chr(65533))
  UNION ALL
  SELECT device_id, file_name, 'SST' AS kind, line_no, 'damaged' AS reason FROM sst_lines WHERE contains(line, chr(65533))
  UNION ALL
  SELECT device_id, file_name, 'SPC', line_no, 'bad_count' FROM ann WHERE is_record AND ens_count IS NULL
), first AS (
  SELECT device_id, file_name, kind, min(line_no) AS first_bad_line,
         arg_min(reason, line_no * 2 + CASE WHEN reason = 'damaged' THEN 0 ELSE 1 END) AS reason
  FROM bad GROUP BY device_id, file_name, kind
)
SELECT f.device_id, f.file_name, f.kind, CAST(f.first_bad_line AS INTEGER) AS first_bad_line, f.reason,
       CAST(CASE WHEN f.kind = 'SPC' THEN (SELECT count(*) FROM ann a WHERE a.is_record AND a.device_id = f.device_id
                                            AND a.file_name = f.file_name AND a.line_no < f.first_bad_line)
                 WHEN f.kind = 'SYS' THEN NULL ELSE 0 END AS INTEGER) AS kept_records
FROM first f
