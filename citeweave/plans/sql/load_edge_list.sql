-- Lines whose first two fields, separated by any white space, are integers.
SELECT *
FROM (
    SELECT CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN try_cast(f[1] AS BIGINT) END src,
           CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN try_cast(f[2] AS BIGINT) END dst
    FROM (SELECT regexp_split_to_array(line, '[ \t\n\x0B\f\r]+') AS f FROM labeled_lines)
)
WHERE src IS NOT NULL AND dst IS NOT NULL
