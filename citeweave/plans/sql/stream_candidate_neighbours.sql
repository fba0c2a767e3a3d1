WITH labeled_pairs AS (
    SELECT * FROM main.labeled_pairs
    UNION ALL
    SELECT src, dst, label FROM pair_reports
), at_start AS (
    WITH labeled_pairs AS (SELECT * FROM main.labeled_pairs)
    SELECT src, dst, shared_neighbours AS shared_before FROM ${neighbourhood_scores}
)
SELECT src, dst, shared_before, shared_neighbours AS shared_after, id IS NOT NULL AS linked
FROM at_start
JOIN ${neighbourhood_scores} USING (src, dst)
LEFT JOIN ${link_arcs} ON id = src AND neighbour = dst
