SELECT a.slot AS slot_a, b.slot AS slot_b, a.feature AS feature_a, b.feature AS feature_b,
       nullif(corr(features[a.slot + 1], features[b.slot + 1]), 'NaN'::DOUBLE) AS correlation
FROM ${feature_slots} a
JOIN ${feature_slots} b ON a.slot < b.slot
LEFT JOIN ${assemble_features} vectors ON true
GROUP BY ALL
