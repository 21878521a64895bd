WITH words AS (
    SELECT file_name, line_no, unnest(regexp_split_to_array(line, '[ \t\n\r\f]+')) AS word
    FROM prose_lines WHERE line IS NOT NULL
), kept AS (SELECT * FROM words WHERE word <> ''), counts AS (SELECT word, count(*) AS cnt FROM kept GROUP BY word)
SELECT string_agg(word, ',' ORDER BY word) AS words, cnt FROM counts GROUP BY cnt ORDER BY cnt DESC;
