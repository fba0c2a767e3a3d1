"""Link prediction models: classification, clustering and topic modelling."""
