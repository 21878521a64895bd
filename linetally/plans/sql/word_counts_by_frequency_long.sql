WITH words AS (
    SELECT file_name, line_no, unnest(regexp_split_to_array(line, '[ \t\n\r\f]+')) AS word
    FROM prose_lines WHERE line IS NOT NULL
), kept AS (SELECT * FROM words WHERE word <> '')
SELECT word, count(*) AS cnt FROM kept GROUP BY word ORDER BY cnt DESC, word;
