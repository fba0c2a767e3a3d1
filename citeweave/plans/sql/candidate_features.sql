WITH wanted AS (SELECT * FROM candidate_pairs)
SELECT * FROM ${features_of_wanted}
