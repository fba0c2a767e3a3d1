WITH triangles AS MATERIALIZED ${triangle_counts}
SELECT pairs.*,
       a.triangles_count AS triangles_count_from, b.triangles_count AS triangles_count_to
FROM labeled_pairs pairs
JOIN triangles a ON a.id = src
JOIN triangles b ON b.id = dst
