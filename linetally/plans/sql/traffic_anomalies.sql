WITH lines AS (
    SELECT DISTINCT file_name, line_no, line FROM access_log
), days AS (
    SELECT min(TRY_CAST(split_part(file_name, '/', 2) AS DATE)) AS first, max(TRY_CAST(split_part(file_name, '/', 2) AS DATE)) AS last FROM lines
), timed AS (
    SELECT date_trunc('hour', try_strptime(regexp_extract(line, '\[([0-9]{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}) \+0000\]', 1), '%d/%b/%Y:%H:%M:%S')) AS hour_start
    FROM lines WHERE line IS NOT NULL
), hours AS (
    SELECT unnest(range(CAST(first AS TIMESTAMP), CAST(last AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 HOUR)) AS hour_start FROM days
), series AS (
    SELECT h.hour_start, count(t.hour_start) AS hits FROM hours h LEFT JOIN timed t ON t.hour_start = h.hour_start GROUP BY 1
)
SELECT hour_start, hits, median(hits) OVER (PARTITION BY hour(hour_start)) AS expected FROM series
QUALIFY hits > 2 * expected OR hits < expected / 2;
