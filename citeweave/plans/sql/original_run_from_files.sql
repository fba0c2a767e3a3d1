-- The graph is the edge list, which takes the place of labeled_pairs.
WITH papers AS MATERIALIZED (
    SELECT * REPLACE (if(journal <> '', coalesce(nullif(abstract, ''), title), title) AS journal)
    FROM ${load_papers}
), labeled_pairs AS MATERIALIZED ${load_edge_list},
wanted AS MATERIALIZED ${load_labeled_pairs},
triangles AS MATERIALIZED ${triangle_counts},
feature_rows AS (SELECT once.* FROM ${features_of_wanted} once JOIN wanted USING (src, dst)),
vectors AS MATERIALIZED (
    SELECT label, features || [a.triangles_count, b.triangles_count]::DOUBLE[] AS features
    FROM ${vectors_of_features}
    JOIN triangles a ON a.id = src
    JOIN triangles b ON b.id = dst
    WHERE complete
), observations AS (
    SELECT label, unnest(range(12))::INT AS slot, unnest(features) AS value FROM vectors
)
SELECT slot, feature, (SELECT count(*) FROM vectors) AS row_count, * EXCLUDE (slot, feature)
FROM ${chi_square_ranking}
