SELECT * FROM labeled_pairs LEFT JOIN ${shared_neighbour_entries} USING (src, dst)
