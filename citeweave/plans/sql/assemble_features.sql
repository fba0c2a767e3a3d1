SELECT src, dst, label, features FROM ${feature_vectors} WHERE complete
