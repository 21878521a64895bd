WITH fields AS (
    SELECT *, string_split(rtrim(line, ','), ',') AS parts
    FROM payment_lines WHERE line IS NOT NULL
), good AS (
    SELECT *, parts[2] AS user_id, TRY_CAST(parts[3] AS INTEGER) AS payment FROM fields
    WHERE len(parts) >= 3 AND regexp_full_match(parts[3], '[+-]?[0-9]+') AND TRY_CAST(parts[3] AS INTEGER) IS NOT NULL
), cut AS (SELECT DISTINCT payment FROM good ORDER BY payment LIMIT 5)
SELECT string_agg(user_id, ',' ORDER BY arrived_at, file_name, line_no) AS users, payment
FROM good WHERE payment IN (SELECT payment FROM cut) GROUP BY payment ORDER BY payment;
