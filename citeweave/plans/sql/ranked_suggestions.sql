-- All non-adjacent vertices that share two neighbours in the enclosing query's `arcs`, ranked.
SELECT *,
       (row_number() OVER (PARTITION BY id ORDER BY shared_neighbours DESC, suggested_id))::INT
           AS suggestion_rank
FROM (
    SELECT a.id, b.id AS suggested_id, count(*) AS shared_neighbours
    FROM arcs a
    JOIN arcs b ON a.neighbour = b.neighbour AND a.id <> b.id
    GROUP BY ALL
    HAVING count(*) >= 2
) candidates
ANTI JOIN arcs ON arcs.id = candidates.id AND arcs.neighbour = suggested_id
