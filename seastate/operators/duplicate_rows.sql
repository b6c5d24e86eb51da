-- Files whose rows were delivered more than once.
SELECT 'sys_lines' AS table_name, device_id, file_name, count(*) AS n_rows, count(DISTINCT line_no) AS n_distinct,
       count(*) - count(DISTINCT line_no) AS n_extra
FROM sys_lines GROUP BY device_id, file_name HAVING count(*) > count(DISTINCT line_no)
UNION ALL
SELECT 'flt_lines' AS table_name, device_id, file_name, count(*) AS n_rows, count(DISTINCT line_no) AS n_distinct,
       count(*) - count(DISTINCT line_no) AS n_extra
FROM flt_lines GROUP BY device_id, file_name HAVING count(*) > count(DISTINCT line_no)
UNION ALL
SELECT 'spc_lines' AS table_name, device_id, file_name, count(*) AS n_rows, count(DISTINCT line_no) AS n_distinct,
       count(*) - count(DISTINCT line_no) AS n_extra
FROM spc_lines GROUP BY device_id, file_name HAVING count(*) > count(DISTINCT line_no)
UNION ALL
SELECT 'loc_lines' AS table_name, device_id, file_name, count(*) AS n_rows, count(DISTINCT line_no) AS n_distinct,
       count(*) - count(DISTINCT line_no) AS n_extra
FROM loc_lines GROUP BY device_id, file_name HAVING count(*) > count(DISTINCT line_no)
UNION ALL
SELECT 'gps_lines' AS table_name, device_id, file_name, count(*) AS n_rows, count(DISTINCT line_no) AS n_distinct,
       count(*) - count(DISTINCT line_no) AS n_extra
FROM gps_lines GROUP BY device_id, file_name HAVING count(*) > count(DISTINCT line_no)
UNION ALL
SELECT 'sst_lines' AS table_name, device_id, file_name, count(*) AS n_rows, count(DISTINCT line_no) AS n_distinct,
       count(*) - count(DISTINCT line_no) AS n_extra
FROM sst_lines GROUP BY device_id, file_name HAVING count(*) > count(DISTINCT line_no)
