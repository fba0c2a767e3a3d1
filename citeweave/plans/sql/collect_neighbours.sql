SELECT id, neighbour, count(*) AS edge_count FROM ${neighbour_entries} GROUP BY ALL
