"""DataFrame transformations for papers, pairs and feature tables."""
