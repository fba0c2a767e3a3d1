-- The rows of the enclosing query's `wanted` with the ten features, in the graph of labeled_pairs.
WITH lists AS MATERIALIZED ${collect_neighbours}, common AS (
    SELECT src, dst, sum(least(a.edge_count, coalesce(b.edge_count, 0))) AS n
    FROM (SELECT DISTINCT src, dst FROM wanted)
    JOIN lists a ON a.id = src
    LEFT JOIN lists b ON b.id = dst AND b.neighbour = a.neighbour
    GROUP BY ALL
)
SELECT wanted.*,
       coalesce(shared[1], 0)::INT AS titles_intersection,
       coalesce(shared[2], 0)::INT AS authors_intersection,
       coalesce(shared[3], 0)::INT AS journal_intersection,
       coalesce(shared[4], 0)::INT AS abstract_intersection,
       time_dist,
       coalesce(shared[5], 0) / (lengths[1] - coalesce(shared[5], 0)) AS titles_jaccard,
       coalesce(shared[6], 0) / (lengths[2] - coalesce(shared[6], 0)) AS authors_jaccard,
       coalesce(shared[7], 0) / (lengths[3] - coalesce(shared[7], 0)) AS journal_jaccard,
       coalesce(shared[8], 0) / (lengths[4] - coalesce(shared[8], 0)) AS abstract_jaccard,
       coalesce(common.n, 0)::BIGINT AS common_neighbours
FROM wanted
JOIN ${paper_comparisons} USING (src, dst)
LEFT JOIN common USING (src, dst)
