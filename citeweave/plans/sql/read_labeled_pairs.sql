SELECT * FROM ${load_labeled_pairs}
