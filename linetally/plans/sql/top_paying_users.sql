WITH fields AS (
    SELECT *, string_split(rtrim(line, ','), ',') AS parts
    FROM payment_lines WHERE line IS NOT NULL
), good AS (
    SELECT *, parts[2] AS user_id, TRY_CAST(parts[3] AS INTEGER) AS payment FROM fields
    WHERE len(parts) >= 3 AND regexp_full_match(parts[3], '[+-]?[0-9]+') AND TRY_CAST(parts[3] AS INTEGER) IS NOT NULL
), totals AS (SELECT user_id, CAST(sum(payment) AS BIGINT) AS total FROM good GROUP BY user_id),
cut AS (SELECT DISTINCT total FROM totals ORDER BY total DESC LIMIT 5)
SELECT user_id, total FROM totals WHERE total IN (SELECT total FROM cut) ORDER BY total DESC, user_id;
