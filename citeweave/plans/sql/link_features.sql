WITH wanted AS (SELECT * FROM labeled_pairs)
SELECT * FROM ${features_of_wanted}
