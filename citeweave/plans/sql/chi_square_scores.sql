WITH observations AS (SELECT * FROM ${feature_values} WHERE complete)
SELECT * FROM ${chi_square_ranking}
