WITH feature_rows AS (
    SELECT * REPLACE (0 AS label) FROM ${link_features}
    UNION ALL BY NAME
    SELECT *, 1 AS label FROM ${candidate_features}
), counts AS (
    SELECT slot, value, count(*) FILTER (label = 0) AS a, count(*) FILTER (label = 1) AS b
    FROM (
        SELECT label, unnest(range(10))::INT AS slot, unnest(features) AS value
        FROM ${vectors_of_features}
    )
    GROUP BY ALL
), gaps AS (
    SELECT *, abs(
        sum(a) OVER up_to / nullif(sum(a) OVER whole, 0)
        - sum(b) OVER up_to / nullif(sum(b) OVER whole, 0)
    ) AS gap
    FROM counts
    WINDOW whole AS (PARTITION BY slot, value IS NULL),
           up_to AS (PARTITION BY slot, value IS NULL ORDER BY value)
)
SELECT slot, feature,
       coalesce(sum(a) FILTER (value IS NOT NULL), 0)::BIGINT AS labeled_values,
       coalesce(sum(a) FILTER (value IS NULL), 0)::BIGINT AS labeled_nulls,
       coalesce(sum(b) FILTER (value IS NOT NULL), 0)::BIGINT AS candidate_values,
       coalesce(sum(b) FILTER (value IS NULL), 0)::BIGINT AS candidate_nulls,
       max(gap) FILTER (value IS NOT NULL) AS ks_distance
FROM ${feature_slots}
LEFT JOIN gaps USING (slot)
GROUP BY slot, feature
