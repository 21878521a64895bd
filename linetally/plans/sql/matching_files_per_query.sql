WITH fields AS (
    SELECT DISTINCT file_name, line_no, string_split(rtrim(line, chr(9)), chr(9)) AS parts FROM search_log WHERE line IS NOT NULL
), counts AS (
    SELECT replace(replace(parts[3], '[', ''), ']', '') AS query, count(*) AS cnt FROM fields WHERE len(parts) >= 3 GROUP BY 1
), queries AS (
    SELECT query, cnt, list_filter(list_transform(string_split(query, ' '),
               lambda p: upper(replace(regexp_replace(p, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'ß', 'SS'))), lambda w: w <> '') AS words FROM counts
), files AS (
    SELECT file_name, list_distinct(flatten(list(list_filter(list_transform(string_split(line, ' '),
               lambda p: upper(replace(regexp_replace(p, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'ß', 'SS'))), lambda w: w <> '')))) AS words FROM prose_lines WHERE line IS NOT NULL GROUP BY file_name
)
SELECT query, cnt, (SELECT count(*) FROM files f WHERE list_has_all(f.words, q.words)) AS files FROM queries q WHERE len(words) > 0;
