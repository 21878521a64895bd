WITH pieces AS (
    SELECT file_name, line_no, unnest(string_split(line, ' ')) AS piece
    FROM prose_lines WHERE line IS NOT NULL
), words AS (
    SELECT file_name, line_no,
           upper(replace(regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'ß', 'SS')) AS word
    FROM pieces
), kept AS (SELECT * FROM words WHERE word <> ''), counts AS (SELECT word, count(*) AS cnt FROM kept GROUP BY word),
ranked AS (SELECT cnt, row_number() OVER (ORDER BY cnt DESC, word) AS r FROM counts)
SELECT -regr_slope(ln(cnt), ln(r)) AS s, regr_intercept(ln(cnt), ln(r)) AS a,
       regr_r2(ln(cnt), ln(r)) AS r2, count(*) AS n_words FROM ranked;
