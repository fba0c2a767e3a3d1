WITH entries AS MATERIALIZED (
    SELECT id, id IN (SELECT id FROM ${link_arcs}) AS linked, unnest(title_terms) AS term
    FROM ${paper_sets}
)
SELECT a.id, b.id AS suggested_id, count(*)::INT AS shared_terms,
       (row_number() OVER (PARTITION BY a.id ORDER BY count(*) DESC, b.id))::INT AS suggestion_rank
FROM entries a
JOIN entries b USING (term)
WHERE NOT a.linked AND b.linked
GROUP BY a.id, b.id
HAVING count(*) >= 2
QUALIFY suggestion_rank <= 5
