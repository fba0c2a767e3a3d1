"""Deduplicate rows with counts so that expensive transformations run once per distinct row."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.operators.pairs import ENDPOINT_COLUMNS
from citeweave.runtime.sizes import get_id_columns, estimate_task_count
from citeweave.runtime.skew import HotKeys

MAX_COPIES_PER_CHUNK = 10_000


def apply_to_distinct_rows(
    rows: DataFrame,
    transform: Callable[[DataFrame, HotKeys], DataFrame],
    id_columns: Sequence[str] = ENDPOINT_COLUMNS,
) -> DataFrame:
    """Apply ``transform`` to the distinct rows, then restore the duplicates in its output.

    ``transform`` also receives the hot keys in ``id_columns``, which are detected in the same scan
    as heavily duplicated rows. It must preserve its input columns.
    """
    hot_keys, has_hot_row = HotKeys.find_with_copies(rows, *id_columns)
    return unfold_copies(
        transform(deduplicate_with_counts(rows), hot_keys), rebalance=has_hot_row
    )


def deduplicate_with_counts(rows: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence counts in ``copies``."""
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))


def merge_duplicate_counts(rows: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Sum ``copies`` over duplicate rows, using a shuffle that a join on ``join_keys`` can reuse."""
    group_columns = [name for name in rows.columns if name != "copies"]
    return (
        rows.repartition(*join_keys)
        .groupBy(*group_columns)
        .agg(F.sum("copies").alias("copies"))
    )


def unfold_copies(rows: DataFrame, rebalance: bool = True) -> DataFrame:
    """Repeat each row ``copies`` times.

    With ``rebalance``, duplicates are spread across partitions in chunks so that no single task
    writes every copy of a hot row.
    """
    chunks = rows.withColumn(
        "first_copy",
        F.expr(f"explode(sequence(0L, copies - 1, {MAX_COPIES_PER_CHUNK}L))"),
    )
    if rebalance:
        chunks = chunks.repartition(estimate_task_count(rows), *get_id_columns(chunks))
    repeat_expr = (
        f"array_repeat(0, int(least(copies - first_copy, {MAX_COPIES_PER_CHUNK})))"
    )
    return chunks.withColumn("copies", F.expr(f"explode({repeat_expr})")).drop(
        "first_copy", "copies"
    )
