WITH tagged AS (
    SELECT 'access_log' AS table_name, file_name, line_no FROM access_log
    UNION ALL SELECT 'search_log', file_name, line_no FROM search_log
    UNION ALL SELECT 'payment_lines', file_name, line_no FROM payment_lines
), per_line AS (
    SELECT table_name, file_name, line_no, count(*) AS copies FROM tagged GROUP BY ALL
)
SELECT table_name, file_name, max(copies) AS copies, count(*) AS lines
FROM per_line GROUP BY table_name, file_name HAVING max(copies) > 1 ORDER BY table_name, file_name;
