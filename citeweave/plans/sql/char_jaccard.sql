SELECT src, dst, label, COLUMNS('_jaccard') FROM ${link_features}
