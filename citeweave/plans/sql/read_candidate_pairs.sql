SELECT * FROM ${load_candidate_pairs}
