WITH scored AS (SELECT slot AS name, label, value AS score FROM ${feature_values})
SELECT slot, feature, coalesce(links, 0) AS links, coalesce(non_links, 0) AS non_links, auc
FROM ${feature_slots}
LEFT JOIN ${rank_sum_auc} ON name = slot
