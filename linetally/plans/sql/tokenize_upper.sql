WITH kept AS (
    SELECT file_name, line_no,
           list_filter(list_transform(string_split(line, ' '),
               lambda p: upper(replace(regexp_replace(p, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'ß', 'SS'))),
               lambda w: w <> '') AS words
    FROM prose_lines WHERE line IS NOT NULL
)
SELECT file_name, line_no, CAST(unnest(range(1, len(words) + 1)) AS INTEGER) AS pos, unnest(words) AS word FROM kept;
