-- The distinct directed links.
SELECT DISTINCT src, dst FROM labeled_pairs WHERE label = 1 AND src <> dst
