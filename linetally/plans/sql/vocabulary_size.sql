WITH pieces AS (
    SELECT file_name, line_no, unnest(string_split(line, ' ')) AS piece
    FROM prose_lines WHERE line IS NOT NULL
), words AS (
    SELECT file_name, line_no,
           upper(replace(regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'ß', 'SS')) AS word
    FROM pieces
), kept AS (SELECT * FROM words WHERE word <> '')
SELECT count(DISTINCT word) AS n_words, count(*) AS n_tokens FROM kept;
