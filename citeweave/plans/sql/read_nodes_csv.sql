SELECT * FROM ${load_papers}
