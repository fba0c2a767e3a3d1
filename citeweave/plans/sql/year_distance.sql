SELECT src, dst, label, time_dist FROM ${pair_attributes}
