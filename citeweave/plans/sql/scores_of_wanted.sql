-- Scores of each distinct pair of the enclosing query's `wanted`, in its graph `arcs`.
WITH degrees AS (
    SELECT id, count(*) AS degree FROM arcs GROUP BY id
), asked AS (
    SELECT DISTINCT src, dst FROM wanted
), shared AS (
    SELECT src, dst, count(*) AS n, sum(1 / nullif(ln(degree), 0)) AS by_log,
           sum(1 / degree) AS by_degree
    FROM asked
    JOIN arcs a ON a.id = src
    SEMI JOIN arcs b ON b.id = dst AND b.neighbour = a.neighbour
    JOIN degrees ON degrees.id = a.neighbour
    GROUP BY ALL
)
SELECT src, dst, coalesce(a.degree, 0) AS src_degree, coalesce(b.degree, 0) AS dst_degree,
       coalesce(n, 0) AS shared_neighbours,
       coalesce(n / (a.degree + b.degree - n), 0) AS jaccard,
       coalesce(by_log, 0) AS adamic_adar,
       coalesce(by_degree, 0) AS resource_allocation,
       src_degree * dst_degree AS preferential_attachment
FROM asked
LEFT JOIN shared USING (src, dst)
LEFT JOIN degrees a ON a.id = src
LEFT JOIN degrees b ON b.id = dst
