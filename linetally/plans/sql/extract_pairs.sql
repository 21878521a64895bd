WITH fields AS (
    SELECT *, string_split(rtrim(line, ' '), ' ') AS parts
    FROM pair_lines WHERE line IS NOT NULL
), texts AS (
    SELECT *, regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS a, parts[2] AS b
    FROM fields WHERE len(parts) >= 2
), good AS (
    SELECT *, TRY_CAST(a AS BIGINT) AS k1, TRY_CAST(b AS BIGINT) AS k2 FROM texts
    WHERE regexp_full_match(a, '[+-]?[0-9]+') AND regexp_full_match(b, '[+-]?[0-9]+')
      AND TRY_CAST(a AS BIGINT) IS NOT NULL AND TRY_CAST(b AS BIGINT) IS NOT NULL
)
SELECT file_name, line_no, k1, k2 FROM good;
