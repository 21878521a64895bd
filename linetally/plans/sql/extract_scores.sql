WITH visible AS (
    SELECT * FROM score_lines
    WHERE line IS NOT NULL AND NOT regexp_full_match(line, '[\x00-\x20]*')
), texts AS (
    SELECT *, split_part(line, ' ', 1) AS name,
           CASE WHEN strpos(line, ' ') > 0 THEN substr(line, strpos(line, ' ') + 1) END AS rest
    FROM visible
), good AS (
    SELECT *, TRY_CAST(rest AS INTEGER) AS score FROM texts
    WHERE regexp_full_match(rest, '[+-]?[0-9]+') AND TRY_CAST(rest AS INTEGER) IS NOT NULL
)
SELECT file_name, line_no, timezone('UTC', arrived_at) AS arrived_at, name, score FROM good;
