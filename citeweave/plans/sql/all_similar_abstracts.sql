-- Every pair that the approximate search for similar abstracts may return.
WITH entries AS (SELECT id, unnest(abstract_terms) AS member FROM ${paper_sets})
SELECT id_a, id_b, similarity, id IS NOT NULL AS linked
FROM ${set_similarities}
LEFT JOIN ${link_arcs} ON id = id_a AND neighbour = id_b
WHERE smaller_size >= 10 AND similarity >= 0.5
