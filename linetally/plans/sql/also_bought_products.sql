WITH fields AS (
    SELECT string_split(rtrim(line, ','), ',') AS parts FROM payment_lines WHERE line IS NOT NULL
), baskets AS (
    SELECT DISTINCT parts[2] AS buyer, parts[4] AS product FROM fields
    WHERE len(parts) >= 4 AND regexp_full_match(parts[3], '[+-]?[0-9]+') AND TRY_CAST(parts[3] AS INTEGER) IS NOT NULL
      AND parts[2] <> '' AND parts[4] <> ''
), pairs AS (
    SELECT a.product AS product_id, b.product AS also_bought, count(*) AS buyers
    FROM baskets a JOIN baskets b ON a.buyer = b.buyer AND a.product <> b.product GROUP BY 1, 2
)
SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY buyers DESC, also_bought) AS INTEGER) AS position
FROM pairs QUALIFY position <= 10;
