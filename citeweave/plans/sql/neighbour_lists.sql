SELECT id, count(*) AS degree, list_sort(list(neighbour)) AS neighbours
FROM ${neighbour_entries}
GROUP BY id
