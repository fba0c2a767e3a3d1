SELECT src, dst, label, coalesce(shared, 0)::BIGINT AS common_neighbours
FROM labeled_pairs
LEFT JOIN (
    SELECT src, dst, sum(least(count_from, count_to)) AS shared
    FROM ${shared_neighbour_entries}
    GROUP BY ALL
) USING (src, dst)
