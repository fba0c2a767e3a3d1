WITH paper_versions AS (
    SELECT id, count(*) AS versions FROM (SELECT DISTINCT * FROM papers) GROUP BY id
), pair_keys AS (
    SELECT input_name, src, dst, src_known AND dst_known AS known, count(*) AS n,
           count(DISTINCT label) AS labels, count(*) FILTER (label NOT IN (0, 1)) AS odd
    FROM ${all_pairs}
    GROUP BY ALL
)
SELECT 'papers' AS input_name,
       count(*) AS row_count,
       count(DISTINCT id) AS distinct_keys,
       (SELECT count(id) FROM (SELECT id FROM papers GROUP BY id HAVING count(*) > 1))
           AS repeated_keys,
       (SELECT count(id) FROM paper_versions WHERE versions > 1) AS conflicting_keys,
       count(*) FILTER (
           id IS NULL OR pub_year IS NULL OR coalesce(title, '') = '' OR coalesce(authors, '') = ''
           OR coalesce(journal, '') = '' OR coalesce(abstract, '') = ''
       ) AS incomplete_rows,
       0::BIGINT AS self_pairs, 0::BIGINT AS unmatched_rows, 0::BIGINT AS odd_labels
FROM papers
UNION ALL
SELECT input_name, coalesce(sum(n), 0)::BIGINT, count(n), count(*) FILTER (n > 1),
       count(*) FILTER (labels > 1), 0, coalesce(sum(n) FILTER (src = dst), 0)::BIGINT,
       coalesce(sum(n) FILTER (NOT known), 0)::BIGINT, coalesce(sum(odd), 0)::BIGINT
FROM (VALUES ('labeled_pairs'), ('candidate_pairs')) AS inputs (input_name)
LEFT JOIN pair_keys USING (input_name)
GROUP BY input_name
