WITH fields AS (
    SELECT *, string_split(rtrim(line, ','), ',') AS parts
    FROM payment_lines WHERE line IS NOT NULL
), good AS (
    SELECT *, parts[2] AS user_id, TRY_CAST(parts[3] AS INTEGER) AS payment FROM fields
    WHERE len(parts) >= 3 AND regexp_full_match(parts[3], '[+-]?[0-9]+') AND TRY_CAST(parts[3] AS INTEGER) IS NOT NULL
), counts AS (
    SELECT payment, count(*) AS n FROM good GROUP BY payment
), running AS (
    SELECT payment, sum(n) OVER (ORDER BY payment) AS through, sum(n) OVER () AS total FROM counts
), qs AS (SELECT * FROM (VALUES (0.5, 1, 2), (0.9, 9, 10), (0.99, 99, 100)) AS t(q, num, den))
SELECT CAST(q AS DOUBLE) AS q, CAST(min(payment) AS INTEGER) AS payment
FROM qs, running WHERE through * den >= total * num GROUP BY q ORDER BY q;
