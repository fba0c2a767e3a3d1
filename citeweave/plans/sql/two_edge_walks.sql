-- The number of walks of two edges from each end of a candidate pair, in the enclosing `arcs`.
SELECT a.id, b.neighbour, count(*) AS walks
FROM arcs a
JOIN arcs b ON b.id = a.neighbour
WHERE a.id IN (SELECT unnest([src, dst]) FROM candidate_pairs)
GROUP BY ALL
