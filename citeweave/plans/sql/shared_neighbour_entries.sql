-- The entries that both ends' neighbour lists have, per distinct labelled pair.
WITH lists AS ${collect_neighbours}
SELECT src, dst, a.neighbour, a.edge_count AS count_from, b.edge_count AS count_to
FROM (SELECT DISTINCT src, dst FROM labeled_pairs)
JOIN lists a ON a.id = src
JOIN lists b ON b.id = dst AND b.neighbour = a.neighbour
