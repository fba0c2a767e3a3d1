WITH arcs AS ${link_arcs}, two AS MATERIALIZED ${two_edge_walks}, asked AS (
    SELECT DISTINCT src, dst FROM candidate_pairs
), three AS (
    SELECT src, dst, coalesce(sum(walks), 0)::BIGINT AS walks_3
    FROM asked
    LEFT JOIN arcs ON arcs.id = src
    LEFT JOIN two ON two.id = dst AND two.neighbour = arcs.neighbour
    GROUP BY src, dst
)
SELECT src, dst, (arcs.id IS NOT NULL)::BIGINT AS walks_1, coalesce(two.walks, 0) AS walks_2,
       walks_3, 5e-3 * walks_1 + pow(5e-3, 2) * walks_2 + pow(5e-3, 3) * walks_3 AS katz
FROM three
LEFT JOIN arcs ON arcs.id = src AND arcs.neighbour = dst
LEFT JOIN two ON two.id = src AND two.neighbour = dst
