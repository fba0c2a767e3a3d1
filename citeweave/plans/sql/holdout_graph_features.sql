WITH arcs AS ${training_arcs}, wanted AS ${split_pairs}
SELECT src, dst, label, if(training, 'train', 'test') AS split_name,
       src_degree - (arcs.id IS NOT NULL)::INT AS degree_from,
       dst_degree - (arcs.id IS NOT NULL)::INT AS degree_to,
       shared_neighbours
FROM wanted
JOIN ${scores_of_wanted} USING (src, dst)
LEFT JOIN arcs ON arcs.id = src AND arcs.neighbour = dst
