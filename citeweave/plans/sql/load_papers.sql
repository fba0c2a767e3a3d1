-- One record per line that is not blank; unreadable numbers and empty fields are null.
WITH fields AS (
    SELECT [
        nullif(if(starts_with(field, '"'), replace(field[2:-2], '\"', '"'), field), '')
        FOR field IN regexp_extract_all(line || ',', '("(?:\\"|[^"])*"|[^,]*),', 1)
    ] AS f
    FROM paper_lines
    WHERE trim(line, ' ') <> ''
)
SELECT CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS id,
       CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN try_cast(f[2] AS INT) END AS pub_year,
       f[3] AS title, f[4] AS authors, f[5] AS journal, f[6] AS abstract
FROM fields
