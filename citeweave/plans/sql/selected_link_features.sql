SELECT src, dst, label, slot AS selected_slot, feature AS selected_feature,
       features[slot + 1] AS selected_value
FROM ${assemble_features} vectors, ${select_top_features} best
