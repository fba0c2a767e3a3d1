SELECT *, abs(year_from - year_to) AS time_dist FROM ${pair_projection}
