-- Both pair tables, with whether each end has a paper.
SELECT *,
       src IN (SELECT id FROM papers WHERE id IS NOT NULL) AS src_known,
       dst IN (SELECT id FROM papers WHERE id IS NOT NULL) AS dst_known
FROM (
    SELECT 'labeled_pairs' AS input_name, src, dst, label FROM labeled_pairs
    UNION ALL
    SELECT 'candidate_pairs', src, dst, NULL FROM candidate_pairs
)
