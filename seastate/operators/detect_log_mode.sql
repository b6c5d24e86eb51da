-- debug when one of the first 11 lines starts FFT or SPEC, ; else production.
SELECT device_id, file_name,
       CASE WHEN bool_or(line_no BETWEEN 1 AND 11 AND (starts_with(line, 'FFT') OR starts_with(line, 'SPEC,'))) THEN 'debug' ELSE 'production' END AS mode
FROM spc_lines GROUP BY device_id, file_name
