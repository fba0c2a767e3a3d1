SELECT slot, feature, p_value, feature_rank FROM ${chi_square_scores} WHERE selected
