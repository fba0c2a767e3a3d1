-- The link features as vectors.
WITH feature_rows AS ${link_features}
SELECT * FROM ${vectors_of_features}
