-- Every field of every data line as a number or NULL.
SELECT device_id, file_name, line_no, 'FLT' AS kind, CAST(len(f) AS INTEGER) AS n_fields,
       list_transform(f, lambda x: (CASE WHEN regexp_full_match(trim(x), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(x) AS DOUBLE)) THEN TRY_CAST(trim(x) AS DOUBLE) END)) AS field_values
FROM (SELECT *, (CASE WHEN regexp_replace(line, '\r$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, '\r$', ''), ',') END) AS f FROM (SELECT DISTINCT device_id, file_name, line_no, line FROM flt_lines WHERE line_no >= 2))
UNION ALL
SELECT device_id, file_name, line_no, 'LOC' AS kind, CAST(len(f) AS INTEGER) AS n_fields,
       list_transform(f, lambda x: (CASE WHEN regexp_full_match(trim(x), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(x) AS DOUBLE)) THEN TRY_CAST(trim(x) AS DOUBLE) END)) AS field_values
FROM (SELECT *, (CASE WHEN regexp_replace(line, '\r$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, '\r$', ''), ',') END) AS f FROM (SELECT DISTINCT device_id, file_name, line_no, line FROM loc_lines WHERE line_no >= 2))
UNION ALL
SELECT device_id, file_name, line_no, 'GPS' AS kind, CAST(len(f) AS INTEGER) AS n_fields,
       list_transform(f, lambda x: (CASE WHEN regexp_full_match(trim(x), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(x) AS DOUBLE)) THEN TRY_CAST(trim(x) AS DOUBLE) END)) AS field_values
FROM (SELECT *, (CASE WHEN regexp_replace(line, '\r$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, '\r$', ''), ',') END) AS f FROM (SELECT DISTINCT device_id, file_name, line_no, line FROM gps_lines WHERE line_no >= 2))
UNION ALL
SELECT device_id, file_name, line_no, 'SST' AS kind, CAST(len(f) AS INTEGER) AS n_fields,
       list_transform(f, lambda x: (CASE WHEN regexp_full_match(trim(x), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(x) AS DOUBLE)) THEN TRY_CAST(trim(x) AS DOUBLE) END)) AS field_values
FROM (SELECT *, (CASE WHEN regexp_replace(line, '\r$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, '\r$', ''), ',') END) AS f FROM (SELECT DISTINCT device_id, file_name, line_no, line FROM sst_lines WHERE line_no >= 2))
