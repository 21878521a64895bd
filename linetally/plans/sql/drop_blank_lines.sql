SELECT file_name, line_no, timezone('UTC', arrived_at) AS arrived_at, line FROM prose_lines
WHERE line IS NOT NULL AND NOT regexp_full_match(line, '[\x00-\x20]*');
