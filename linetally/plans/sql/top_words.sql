WITH pieces AS (
    SELECT file_name, line_no, unnest(string_split(line, ' ')) AS piece
    FROM prose_lines WHERE line IS NOT NULL
), words AS (
    SELECT file_name, line_no,
           upper(replace(regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'ß', 'SS')) AS word
    FROM pieces
), kept AS (SELECT * FROM words WHERE word <> ''), counts AS (SELECT word, count(*) AS cnt FROM kept GROUP BY word),
cut AS (SELECT DISTINCT cnt FROM counts ORDER BY cnt DESC LIMIT 10)
SELECT word, cnt FROM counts WHERE cnt IN (SELECT cnt FROM cut) ORDER BY cnt DESC, word;
