"""Graph algorithms implemented with joins and aggregations."""
