-- Spectral record lines (SPEC_AVG or SPECA...) with tag and ensemble count.
WITH d AS (SELECT DISTINCT device_id, file_name, line_no, line FROM spc_lines)
SELECT device_id, file_name, line_no, f[1] AS tag,
       CASE WHEN len(f) >= 6 AND regexp_full_match(trim(f[5]), '[+-]?\d+') THEN TRY_CAST(trim(f[5]) AS INTEGER) END AS ens_count,
       CAST(len(f) AS INTEGER) AS n_fields
FROM (SELECT *, (CASE WHEN regexp_replace(line, '\r$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, '\r$', ''), ',') END) AS f FROM d)
WHERE line_no >= 2 AND (starts_with(line, 'SPEC_AVG') OR starts_with(line, 'SPECA')) AND NOT contains(line, chr(65533))
