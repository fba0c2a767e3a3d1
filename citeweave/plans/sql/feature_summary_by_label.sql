SELECT slot, feature, label, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (value = 0) AS zero_count, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value, stddev_samp(value) AS stddev_value
FROM ${feature_values}
JOIN ${feature_slots} USING (slot)
GROUP BY ALL
