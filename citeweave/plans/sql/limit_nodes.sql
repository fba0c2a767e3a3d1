SELECT *
FROM papers
WHERE id IN (SELECT DISTINCT id FROM papers WHERE id IS NOT NULL ORDER BY id LIMIT 500)
