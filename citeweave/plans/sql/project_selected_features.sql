SELECT vectors.*, [features[slot + 1]] AS selected_features
FROM ${assemble_features} vectors, ${select_top_features} best
