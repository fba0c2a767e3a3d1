WITH entries AS (SELECT id, neighbour AS member FROM ${link_arcs})
SELECT id_a, id_b, similarity
FROM ${set_similarities}
ANTI JOIN entries ON id = id_a AND member = id_b
WHERE smaller_size >= 3 AND similarity >= 0.4
