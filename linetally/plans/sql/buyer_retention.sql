WITH fields AS (
    SELECT string_split(rtrim(line, ','), ',') AS parts, TRY_CAST(split_part(file_name, '/', 2) AS DATE) AS day FROM payment_lines WHERE line IS NOT NULL
), days AS (
    SELECT DISTINCT parts[2] AS buyer, day FROM fields
    WHERE len(parts) >= 3 AND regexp_full_match(parts[3], '[+-]?[0-9]+') AND TRY_CAST(parts[3] AS INTEGER) IS NOT NULL AND parts[2] <> '' AND day IS NOT NULL
), firsts AS (
    SELECT *, min(day) OVER (PARTITION BY buyer) AS first_day FROM days
)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, count(*) AS buyers FROM firsts GROUP BY ALL;
