WITH observations AS (
    SELECT slot, label,
           10 * (rank() OVER (PARTITION BY slot ORDER BY value) - 1)
               // count(*) OVER (PARTITION BY slot) AS value
    FROM ${feature_values}
    WHERE complete AND label IN (0, 1)
)
SELECT slot, feature, categories::INT AS bins, statistic, sqrt(statistic / n) AS cramers_v,
       (row_number() OVER (ORDER BY round(sqrt(statistic / n), 8) DESC, slot))::INT AS feature_rank
FROM ${pearson_statistic}
JOIN ${feature_slots} USING (slot)
