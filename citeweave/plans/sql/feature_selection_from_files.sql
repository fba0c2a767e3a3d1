-- The graph is the edge list, which takes the place of labeled_pairs.
WITH papers AS MATERIALIZED ${load_papers},
labeled_pairs AS MATERIALIZED ${load_edge_list},
wanted AS MATERIALIZED ${load_labeled_pairs},
feature_rows AS ${features_of_wanted},
vectors AS MATERIALIZED (
    SELECT * FROM ${vectors_of_features} WHERE complete
), observations AS (
    SELECT label, unnest(range(10))::INT AS slot, unnest(features) AS value FROM vectors
)
SELECT src, dst, label, features, slot AS selected_slot, features[slot + 1] AS selected_value
FROM vectors, ${chi_square_ranking} ranking
WHERE selected
