WITH words AS (
    SELECT file_name, line_no, unnest(regexp_split_to_array(line, '[ \t\n\r\f]+')) AS word
    FROM prose_lines WHERE line IS NOT NULL
), kept AS (SELECT * FROM words WHERE word <> ''), counts AS (SELECT word, count(*) AS cnt FROM kept GROUP BY word),
ranked AS (SELECT word, cnt, row_number() OVER (PARTITION BY cnt ORDER BY word) AS rn FROM counts)
SELECT cnt, count(*) AS n_words, string_agg(CASE WHEN rn <= 100 THEN word END, ',' ORDER BY word) AS words
FROM ranked GROUP BY cnt ORDER BY cnt DESC;
