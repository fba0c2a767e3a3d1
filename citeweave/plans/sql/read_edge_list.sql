SELECT * FROM ${load_edge_list}
