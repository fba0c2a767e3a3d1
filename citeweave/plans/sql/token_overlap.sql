SELECT src, dst, label, COLUMNS('_intersection') FROM ${link_features}
