SELECT DISTINCT file_name, line_no, timezone('UTC', arrived_at) AS arrived_at, line FROM access_log;
