"""Window computations over groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from citeweave.runtime.workspace import materialize

# Spark only applies its window group limit optimisation before the shuffle up to this many rows.
MAX_WINDOW_GROUP_LIMIT = 1000


def top_n_per_group(
    df: DataFrame, window: WindowSpec, n: int, rank_col: str
) -> DataFrame:
    """Return each group's top ``n`` rows, numbered. Spark also limits them before the shuffle."""
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        f"{rank_col} <= {n}"
    )


def with_running_totals(
    df: DataFrame, group_col: str, order_col: str, count_cols: Sequence[str]
) -> DataFrame:
    """For each count column c, add ``c_below`` (exclusive prefix sum) and ``c_total`` per group.

    Rows are range-partitioned. Each partition computes a local prefix sum and adds the totals of
    the preceding partitions as an offset. The offsets are broadcast and number at most the shuffle
    partitions plus the groups, so ``group_col`` must have low cardinality, such as one value per
    feature. ``order_col`` must be unique within a group.
    """
    partitioned_df = materialize(
        df.repartitionByRange(group_col, order_col).withColumn(
            "range_id", F.spark_partition_id()
        )
    )
    offsets_df = (
        partitioned_df.groupBy(group_col, "range_id")
        .agg(*(F.sum(c).alias(c) for c in count_cols))
        .selectExpr(
            group_col,
            "range_id",
            *(
                f"{_exclusive_prefix_sum_expr(c, group_col, 'range_id')} AS {c}_below"
                for c in count_cols
            ),
            *(
                f"sum({c}) OVER (PARTITION BY {group_col}) AS {c}_total"
                for c in count_cols
            ),
        )
    )
    partition_by = f"{group_col}, range_id"
    return partitioned_df.join(
        F.broadcast(offsets_df), [group_col, "range_id"]
    ).selectExpr(
        *df.columns,
        *(
            f"{c}_below + {_exclusive_prefix_sum_expr(c, partition_by, order_col)} AS {c}_below"
            for c in count_cols
        ),
        *(f"{c}_total" for c in count_cols),
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_expr: str,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value_expr`` over each group's preceding rows, for any group count or size.

    Rows are range-partitioned. Only a partition's first group can continue from an earlier
    partition, so at most one offset per partition is broadcast.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "range_id", F.spark_partition_id()
        )
    )
    group_keys = ", ".join(group_cols)
    offsets_df = (
        partitioned_df.groupBy(*group_cols, "range_id")
        .agg(F.expr(f"sum({value_expr}) AS range_sum"))
        .selectExpr(
            *group_cols,
            "range_id",
            f"{_exclusive_prefix_sum_expr('range_sum', group_keys, 'range_id')} AS carried",
        )
        .filter("carried <> 0")
    )
    local_sum_expr = _exclusive_prefix_sum_expr(
        value_expr, f"{group_keys}, range_id", ", ".join(order_cols)
    )
    return partitioned_df.join(
        F.broadcast(offsets_df), [*group_cols, "range_id"], "left"
    ).selectExpr(
        *df.columns, f"coalesce(carried, 0) + {local_sum_expr} AS {output_col}"
    )


def select_smallest_ids_per_group(df: DataFrame, group_col: str, n: int) -> DataFrame:
    """Return the rows with each group's ``n`` smallest ids, ranked in ``place``, for any ``n``."""
    if n <= MAX_WINDOW_GROUP_LIMIT:
        return top_n_per_group(
            df, Window.partitionBy(group_col).orderBy("id"), n, "place"
        )
    ranked_df = with_exclusive_prefix_sum(df, [group_col], ["id"], "1", "place")
    return ranked_df.withColumn("place", F.col("place") + 1).filter(f"place <= {n}")


def _exclusive_prefix_sum_expr(
    value_expr: str, partition_by: str, order_by: str
) -> str:
    window = f"PARTITION BY {partition_by} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
    return f"sum({value_expr}) OVER ({window}) - {value_expr}"
