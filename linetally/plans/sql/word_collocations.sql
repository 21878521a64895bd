WITH words AS (
    SELECT list_filter(list_transform(string_split(line, ' '),
               lambda p: upper(replace(regexp_replace(p, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'ß', 'SS'))),
               lambda w: w <> '') AS words
    FROM prose_lines WHERE line IS NOT NULL
), pairs AS (
    SELECT unnest(words[:-2]) AS word, unnest(words[2:]) AS next_word FROM words WHERE len(words) > 1
), counts AS (
    SELECT word, next_word, count(*) AS cnt FROM pairs GROUP BY ALL
), cells AS (
    SELECT *, CAST(sum(cnt) OVER (PARTITION BY word) AS DOUBLE) AS r, CAST(sum(cnt) OVER (PARTITION BY next_word) AS DOUBLE) AS c, CAST(sum(cnt) OVER () AS DOUBLE) AS n
    FROM counts
), scored AS (
    SELECT word, next_word, cnt, 2 * (
        cnt * ln(cnt * n / (r * c))
        + CASE WHEN r > cnt THEN (r - cnt) * ln((r - cnt) * n / (r * (n - c))) ELSE 0 END
        + CASE WHEN c > cnt THEN (c - cnt) * ln((c - cnt) * n / ((n - r) * c)) ELSE 0 END
        + CASE WHEN n - r - c + cnt > 0 THEN (n - r - c + cnt) * ln((n - r - c + cnt) * n / ((n - r) * (n - c))) ELSE 0 END) AS score
    FROM cells WHERE cnt * n > r * c
)
SELECT * FROM scored WHERE score >= 10.83;
