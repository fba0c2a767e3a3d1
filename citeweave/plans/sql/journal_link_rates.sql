SELECT trim(lower(coalesce(a.journal, '')), ' ') AS journal_from,
       trim(lower(coalesce(b.journal, '')), ' ') AS journal_to,
       count(*) AS pair_count, count(*) FILTER (label = 1) AS link_count, avg(label) AS link_rate
FROM labeled_pairs
JOIN papers a ON a.id = src
JOIN papers b ON b.id = dst
WHERE label IN (0, 1)
GROUP BY ALL
