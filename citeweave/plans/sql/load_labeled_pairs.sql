-- Lines whose first three space-separated fields are integers.
SELECT *
FROM (
    SELECT CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN try_cast(f[1] AS BIGINT) END src,
           CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN try_cast(f[2] AS BIGINT) END dst,
           CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN try_cast(f[3] AS INT) END AS label
    FROM (SELECT string_split(line, ' ') AS f FROM labeled_lines)
)
WHERE src IS NOT NULL AND dst IS NOT NULL AND label IS NOT NULL
