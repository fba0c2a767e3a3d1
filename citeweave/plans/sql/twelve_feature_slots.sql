-- The slots of the feature vector, with the two optional triangle counts.
SELECT * FROM ${feature_slots}
UNION ALL VALUES (10, 'triangles_count_from'), (11, 'triangles_count_to')
