import os

# Multithreaded OpenBLAS can deadlock on its first solve after the process forks to start Spark.
os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")
