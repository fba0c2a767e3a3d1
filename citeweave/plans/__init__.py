"""Predefined queries over a data directory.

Every query takes a SparkSession and a directory with the layout described by
``citeweave.sources.tables.Tables``. Options are keyword arguments. Queries that write tables,
models or reports accept an ``output`` directory, which defaults to a new directory in the cluster's
shared storage.
"""
