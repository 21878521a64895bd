WITH lines AS (
    SELECT DISTINCT * FROM access_log
    WHERE regexp_full_match(line, '[^ "]+ [^ "]+ [^ "]+ \[[^ "]+ \+0000\] "[^ "]+ [^ "]+ [^ "]+" [0-9]{3} ([0-9]+|-) "[^"]*" "[^"]*"')
), parsed AS (
    SELECT split_part(line, ' ', 1) AS ip, split_part(split_part(split_part(line, '"', 2), ' ', 2), '?', 1) AS page, arrived_at, file_name, line_no,
           try_strptime(regexp_extract(split_part(line, '"', 1), ' \[([0-9]{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}) \+0000\] $', 1), '%d/%b/%Y:%H:%M:%S') AS t,
           split_part(split_part(line, '"', 3), ' ', 3) AS bytes
    FROM lines
), ordered AS (
    SELECT *, row_number() OVER w AS n, coalesce(t > lag(t) OVER w + INTERVAL 30 MINUTE, TRUE) AS starts
    FROM parsed WHERE t IS NOT NULL AND (bytes = '-' OR TRY_CAST(bytes AS BIGINT) IS NOT NULL)
    WINDOW w AS (PARTITION BY ip ORDER BY t, arrived_at, file_name, line_no)
), visits AS (
    SELECT ip, n, page, count_if(starts) OVER (PARTITION BY ip ORDER BY n) AS visit FROM ordered
), sequences AS (
    SELECT ip, visit, list(page) OVER (PARTITION BY ip, visit ORDER BY n ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS pages FROM visits
), paths AS (
    SELECT DISTINCT ip, visit, array_to_string(pages[1:k], ' ') AS path FROM sequences, (SELECT unnest([2, 3, 4, 5]) AS k) WHERE len(pages) >= k
)
SELECT path, count(*) AS visits FROM paths GROUP BY path
HAVING count(*) * 1000 >= (SELECT count(*) FROM (SELECT DISTINCT ip, visit FROM visits));
