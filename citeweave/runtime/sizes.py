"""Size estimation and partitioning of small inputs, based on query plan statistics."""

from pyspark.sql import DataFrame

from citeweave.runtime import settings

# Spark gives a file scan no more than one task per this many bytes.
MIN_SPLIT_BYTES = 4 * 2**20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate, capped at the total input size. Triggers no job."""
    plan = df._jdf.queryExecution().analyzed()
    leaves = plan.collectLeaves()
    input_bytes = sum(_size(leaves.apply(i)) for i in range(leaves.size()))
    return min(_size(plan), input_bytes)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame across all cores before expensive per-row work.

    Spark sizes stages by bytes and would leave most cores idle. Large inputs are returned as is.
    """
    if not _is_small(df):
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    # Reverse the columns so Spark does not reuse an upstream aggregation's shuffle and few tasks.
    return df.repartition(cores, *reversed(df.columns))


def estimate_task_count(df: DataFrame) -> int:
    """Return the task count for a compute-heavy stage that must not be coalesced by input size."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        cores
        if _is_small(df)
        else max(cores, settings.get_shuffle_partitions(df.sparkSession))
    )


def get_id_columns(df: DataFrame) -> list[str]:
    """Return the names of the bigint columns, which distinguish rows and are cheap to hash."""
    return [name for name, dtype in df.dtypes if dtype == "bigint"]


def _is_small(df: DataFrame) -> bool:
    cores = df.sparkSession.sparkContext.defaultParallelism
    return estimate_size_bytes(df) < cores * MIN_SPLIT_BYTES


def _size(plan) -> int:
    return int(plan.stats().sizeInBytes())
