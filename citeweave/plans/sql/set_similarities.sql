-- The Jaccard similarity of every two overlapping sets in the enclosing query's `entries`.
WITH sized AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM entries)
SELECT a.id AS id_a, b.id AS id_b, count(*) / (a.size + b.size - count(*)) AS similarity,
       least(a.size, b.size) AS smaller_size
FROM sized a
JOIN sized b ON a.member = b.member AND a.id < b.id
GROUP BY a.id, b.id, a.size, b.size
