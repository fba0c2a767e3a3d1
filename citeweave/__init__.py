"""Link prediction for citation networks on Apache Spark."""

__version__ = "0.1.0"
