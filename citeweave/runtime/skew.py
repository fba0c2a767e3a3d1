"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.runtime import settings
from citeweave.runtime.sizes import (
    estimate_size_bytes,
    get_id_columns,
    estimate_task_count,
)
from citeweave.runtime.workspace import materialize

MAX_HOT_KEYS = 1024

# Salt buckets hold about half the threshold each. The shuffle partition count caps their number.
SALTS_PER_THRESHOLD = 2
SALTS_PER_PARTITION = 4

# Key counts are estimated from a sample with about this many rows for a key at the threshold.
SAMPLE_ROWS_PER_THRESHOLD = 30

# Skew is ignored in tables smaller than this many bytes times the hot key threshold.
NEGLIGIBLE_ROW_BYTES = 64


@dataclass(frozen=True)
class HotKeys:
    """The most frequent ids in a table, each with too many rows to join in a single task.

    ``salts`` maps each id to its number of salt buckets, which scales with its row count. At most
    ``MAX_HOT_KEYS`` ids are tracked. Any other id has under ``1 / MAX_HOT_KEYS`` of the rows and is
    left to AQE skew handling. The selection affects load balance only, never the join result.
    """

    salts: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def find(cls, df: DataFrame, *columns: str, growth: int = 1) -> HotKeys:
        """Estimate the hot ids in the given columns with a single scan of those columns.

        ``growth`` is the fan-out factor: how many rows each input row expands to before the join.
        """
        keys_df = df.select(*columns)
        if _is_negligible(keys_df, growth):
            return cls()
        counts_df = estimate_hot_key_counts(
            keys_df, settings.get_hot_key_threshold(df.sparkSession) / growth
        )
        return cls.from_counts(counts_df.selectExpr("id", f"row_count * {growth}"))

    @classmethod
    def find_with_copies(cls, df: DataFrame, *columns: str) -> tuple[HotKeys, bool]:
        """Like ``find``, but also return whether any row is heavily duplicated, in the same scan."""
        if _is_negligible(df.select(*columns)):
            return cls(), False
        key_exprs = [
            f"struct(false AS is_row, bigint({column}) AS key)" for column in columns
        ]
        keys_df = df.selectExpr(
            *key_exprs, "struct(true AS is_row, xxhash64(*) AS key)"
        )
        salt_counts = _compute_salt_counts(
            estimate_hot_key_counts(
                keys_df, settings.get_hot_key_threshold(df.sparkSession)
            )
        )
        id_salt_counts = {
            key: num_salts
            for (is_row, key), num_salts in salt_counts.items()
            if not is_row
        }
        return cls(id_salt_counts), len(id_salt_counts) < len(salt_counts)

    @classmethod
    def from_counts(cls, counts_df: DataFrame, of: DataFrame | None = None) -> HotKeys:
        """Select hot ids from per-id row counts, or none if the source table ``of`` is tiny."""
        return (
            cls()
            if of is not None and _is_negligible(of)
            else cls(_compute_salt_counts(counts_df))
        )

    @property
    def ids(self) -> tuple[int, ...]:
        """The hot ids."""
        return tuple(self.salts)

    def __or__(self, other: HotKeys) -> HotKeys:
        merged = {**self.salts, **other.salts}
        return HotKeys(
            {key: max(n, self.salts.get(key, 1)) for key, n in merged.items()}
        )

    def __sub__(self, other: HotKeys) -> HotKeys:
        return HotKeys(
            {key: n for key, n in self.salts.items() if key not in other.salts}
        )

    def parts(self, *keys: str) -> Column | None:
        """Return each row's salt count (the minimum across ``keys``), or None if no id is hot."""
        if not self.salts:
            return None
        ids_sql = ", ".join(f"{key}L" for key in self.salts)
        salts_sql = ", ".join(f"{key}L, {count}" for key, count in self.salts.items())
        salt_counts = [
            F.expr(f"if({key} IN ({ids_sql}), map({salts_sql})[{key}], 1)")
            for key in keys
        ]
        return F.least(*salt_counts) if len(salt_counts) > 1 else salt_counts[0]

    def split(self, df: DataFrame, key: str, salt_col: str) -> DataFrame:
        """Add ``salt_col`` with a salt bucket for each row's key, if any key is hot."""
        return _add_salt(df, salt_col, self.parts(key)) if self.salts else df

    def repeat(self, df: DataFrame, key: str, salt_col: str) -> DataFrame:
        """Replicate each row once per salt value that ``split`` can assign to its key."""
        return _replicate_per_salt(df, salt_col, self.parts(key)) if self.salts else df

    def lookup(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        on: str | Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join ``df``, whose keys may be skewed, to a ``lookup_df`` with few rows per key."""
        join_keys = [on] if isinstance(on, str) else list(on)
        return salted_join(
            df, lookup_df, join_keys, how, left_parts=self.parts(*join_keys)
        )


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` with few rows per key, salting hot keys of any type.

    The join keys must have the same types on both sides.
    """
    key_hash_expr = f"xxhash64({', '.join(on)})"
    hot_keys = HotKeys.find(df.selectExpr(f"{key_hash_expr} AS key"), "key")
    return salted_join(df, lookup_df, on, how, hot_keys.parts(key_hash_expr))


def estimate_hot_key_counts(
    df: DataFrame,
    threshold: float,
    extract_keys: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return ``id, row_count`` for values in any column whose estimated count exceeds ``threshold``.

    Use ``extract_keys`` for keys that are expensive to derive, as it runs only on the sample.
    """
    fraction = min(1.0, SAMPLE_ROWS_PER_THRESHOLD / threshold)
    return (
        extract_keys(df.sample(fraction, seed=0))
        .selectExpr("explode(array(*)) AS id")
        .groupBy("id")
        .agg(F.expr(f"count(*) / {fraction}D AS row_count"))
        .filter(f"row_count > {threshold}D")
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    left_parts: Column | None = None,
    right_parts: Column | None = None,
) -> DataFrame:
    """Equi-join two DataFrames, salting one side and replicating the other once per salt value.

    The salt counts ``left_parts`` and ``right_parts`` must each evaluate to the same value on both
    sides for a given key.
    """
    if right_parts is not None and how != "inner":
        raise ValueError("only an inner join can split its right side")
    salt_cols = []
    if left_parts is not None:
        left, right = _salt_and_replicate(left, right, "_left_salt", left_parts)
        salt_cols.append("_left_salt")
    if right_parts is not None:
        right, left = _salt_and_replicate(right, left, "_right_salt", right_parts)
        salt_cols.append("_right_salt")
    joined_df = left.join(right, [*on, *salt_cols], how)
    return joined_df.drop(*salt_cols) if salt_cols else joined_df


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join, splitting each skewed key into tiles of bounded size.

    AQE splits partitions by input bytes, which is a poor cost estimate for a key whose output is
    the product of its two sides. Sizing the tiles takes one extra scan of both inputs.
    The first join key must be an integer column.
    """
    join_keys = list(on)
    tile_rows = settings.get_tile_rows(left.sparkSession)
    fraction = min(1.0, SAMPLE_ROWS_PER_THRESHOLD / tile_rows)
    tile_counts_df = materialize(
        left.selectExpr(*join_keys, "true AS is_left")
        .union(right.selectExpr(*join_keys, "false"))
        .sample(fraction, seed=0)
        .groupBy(*join_keys)
        .agg(
            F.expr(f"ceil(count_if(is_left) / {tile_rows * fraction}D) AS _rows"),
            F.expr(
                f"ceil(count_if(NOT is_left) / {tile_rows * fraction}D) AS _columns"
            ),
        )
        .filter("_rows > 1 OR _columns > 1")
    )
    if not tile_counts_df.isEmpty():
        hot_keys = HotKeys.from_counts(
            tile_counts_df.selectExpr(join_keys[0], f"(_rows + _columns) * {tile_rows}")
        )
        left = salted_join(
            left, tile_counts_df, join_keys, "left", hot_keys.parts(join_keys[0])
        )
        right = salted_join(
            right, tile_counts_df, join_keys, "left", hot_keys.parts(join_keys[0])
        )
        left, right = _salt_and_replicate(
            left, right, "_row", F.expr("greatest(_rows, 1)")
        )
        right, left = _salt_and_replicate(
            right, left, "_column", F.expr("greatest(_columns, 1)")
        )
        left = left.drop("_rows", "_columns")
        right = right.drop("_rows", "_columns")
        join_keys += ["_row", "_column"]
    num_partitions = max(estimate_task_count(left), estimate_task_count(right))
    left = left.repartition(num_partitions, *join_keys)
    right = right.repartition(num_partitions, *join_keys)
    return left.join(right.hint("merge"), join_keys).drop("_row", "_column")


def _compute_salt_counts(counts_df: DataFrame) -> dict:
    """Return the salt count for each of the most frequent keys above the threshold."""
    threshold = settings.get_hot_key_threshold(counts_df.sparkSession)
    max_salts = SALTS_PER_PARTITION * settings.get_shuffle_partitions(
        counts_df.sparkSession
    )
    top_key_counts = (
        counts_df.toDF("id", "row_count")
        .filter(f"id IS NOT NULL AND row_count > {threshold}")
        .orderBy(F.desc("row_count"), "id")
        .take(MAX_HOT_KEYS)
    )
    return {
        key: min(max_salts, math.ceil(SALTS_PER_THRESHOLD * n / threshold))
        for key, n in top_key_counts
    }


def _is_negligible(df: DataFrame, growth: int = 1) -> bool:
    threshold_bytes = (
        settings.get_hot_key_threshold(df.sparkSession) * NEGLIGIBLE_ROW_BYTES
    )
    return estimate_size_bytes(df) * growth < threshold_bytes


def _salt_and_replicate(
    df_to_salt: DataFrame, df_to_replicate: DataFrame, salt_col: str, num_salts: Column
) -> tuple[DataFrame, DataFrame]:
    return _add_salt(df_to_salt, salt_col, num_salts), _replicate_per_salt(
        df_to_replicate, salt_col, num_salts
    )


def _add_salt(df: DataFrame, salt_col: str, num_salts: Column) -> DataFrame:
    # The salt is independent of row order, so a retried task assigns the same salts. Hashing the
    # partition id keeps exact duplicates from different partitions spread across salt buckets.
    row_hash = F.hash(F.spark_partition_id(), *get_id_columns(df))
    return df.withColumn(salt_col, F.pmod(row_hash, num_salts))


def _replicate_per_salt(df: DataFrame, salt_col: str, num_salts: Column) -> DataFrame:
    return df.withColumn(salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1)))
