WITH arcs AS ${link_arcs}, wanted AS (SELECT * FROM candidate_pairs)
SELECT * EXCLUDE (src_degree, dst_degree) FROM ${scores_of_wanted}
