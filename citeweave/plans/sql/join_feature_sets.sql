SELECT * FROM ${link_features}
