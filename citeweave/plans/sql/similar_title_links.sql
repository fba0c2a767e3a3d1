WITH entries AS (SELECT id, unnest(title_terms) AS member FROM ${paper_sets})
SELECT id_a, id_b, similarity, id IS NOT NULL AS linked
FROM ${set_similarities}
LEFT JOIN ${link_arcs} ON id = id_a AND neighbour = id_b
WHERE smaller_size >= 3 AND similarity >= 0.5
