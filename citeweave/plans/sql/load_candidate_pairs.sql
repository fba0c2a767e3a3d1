-- Lines whose first two space-separated fields are integers.
SELECT *
FROM (
    SELECT CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN try_cast(f[1] AS BIGINT) END src,
           CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN try_cast(f[2] AS BIGINT) END dst
    FROM (SELECT string_split(line, ' ') AS f FROM candidate_lines)
)
WHERE src IS NOT NULL AND dst IS NOT NULL
