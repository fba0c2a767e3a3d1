WITH edges AS (
    SELECT DISTINCT least(src, dst) AS low, greatest(src, dst) AS high
    FROM labeled_pairs
    WHERE src <> dst
), corners AS (
    SELECT unnest([a.low, a.high, b.high]) AS corner
    FROM edges a
    JOIN edges b ON b.low = a.high
    SEMI JOIN edges c ON c.low = a.low AND c.high = b.high
)
SELECT id, count(corner) AS triangles_count
FROM (SELECT DISTINCT unnest([src, dst]) AS id FROM labeled_pairs)
LEFT JOIN corners ON corner = id
GROUP BY id
