-- A path of at most four edges has a vertex within two edges of both ends.
WITH arcs AS ${link_arcs}, nearby AS MATERIALIZED (
    SELECT id, neighbour, min(steps) AS steps
    FROM (
        SELECT unnest([src, dst]) AS id, unnest([src, dst]) AS neighbour, 0 AS steps
        FROM candidate_pairs
        UNION ALL
        SELECT id, neighbour, 1 FROM arcs
        UNION ALL
        SELECT id, neighbour, 2 FROM ${two_edge_walks}
    )
    GROUP BY ALL
)
SELECT src, dst, min(a.steps + b.steps) AS distance
FROM (SELECT DISTINCT src, dst FROM candidate_pairs)
JOIN nearby a ON a.id = src
LEFT JOIN nearby b ON b.id = dst AND b.neighbour = a.neighbour
GROUP BY src, dst
