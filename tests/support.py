"""Helpers for comparing Spark results with reference SQL and Python implementations."""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager, suppress
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from citeweave.plans import registry
from citeweave.runtime import settings

# Thresholds low enough that a few dozen rows exercise the code paths for large, skewed tables.
LOW_THRESHOLD_SETTINGS = {
    settings.HOT_KEY_ROWS_CONF: "10",
    settings.CHUNK_SIZE_CONF: "6",
    settings.TILE_ROWS_CONF: "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shuffle_file_sizes(spark: SparkSession) -> dict[Path, int]:
    """Return the size in bytes of each shuffle file currently on disk for a local session."""
    block_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    sizes = {}
    for local_dir in block_manager.localDirsString():
        for file in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
    return sizes


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total shuffle bytes written by a local session while ``action`` runs."""
    initial_sizes, observed_sizes = get_shuffle_file_sizes(spark), {}
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(action)
        while wait([future], timeout=0.2).not_done:
            observed_sizes |= get_shuffle_file_sizes(spark)
    future.result()
    observed_sizes |= get_shuffle_file_sizes(spark)
    return sum(
        size for file, size in observed_sizes.items() if file not in initial_sizes
    )


def run_reference_sql(data_dir: str, query_name: str) -> pd.DataFrame:
    """Run the named reference SQL query and return the result as a pandas DataFrame."""
    return run_sql(data_dir, registry.sql(query_name)).to_pandas()


def assert_matches_sql(result_df: DataFrame, data_dir: str, query_name: str) -> None:
    """Assert that a Spark result matches the output of the named reference SQL query."""
    assert_tables_equal(
        result_df.toArrow(), run_sql(data_dir, registry.sql(query_name))
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = f"{table}/*.parquet" if table.is_dir() else table
            connection.sql(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal schemas and rows, ignoring row order and comparing floats to about 8 digits."""
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for found, wanted in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        assert _approx_equal(found, wanted), f"found {found}, expected {wanted}"


def rows_of(table: DataFrame) -> Counter:
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in table.collect()
    )


def compute_roc_auc(scores, labels) -> float:
    """Compute ROC AUC using the rank-sum formula, counting ties as half."""
    is_positive = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    num_positives = is_positive.sum()
    num_negatives = (~is_positive).sum()
    return (ranks[is_positive].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _type_name(field.type)) for field in table.schema]


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_type_name(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sorted_rows(table: pa.Table) -> list[list]:
    rows = [list(row) for row in zip(*(column.to_pylist() for column in table.columns))]
    return sorted(rows, key=_sort_key)


def _sort_key(value):
    if isinstance(value, list):
        return (1, [_sort_key(item) for item in value])
    if value is None:
        return (0, 0)
    return (1, round(value, 7) if isinstance(value, float) else value)


def _approx_equal(found, wanted) -> bool:
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_approx_equal, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=2e-8)
    return found == wanted
