-- Feature rows in long form.
SELECT label, complete, unnest(range(10))::INT AS slot, unnest(features) AS value
FROM ${feature_vectors}
