"""Small synthetic corpora and shared test helpers."""

import itertools
import random
from collections.abc import Iterable

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.sources.tables import create_local_df

SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu".split()
VOCABULARY = ["".join(word) for word in itertools.product(SYLLABLES, repeat=3)]
FUNCTION_WORDS = "the of and to in is that with".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    bucket cells component_id content copies count draw features fingerprint found host id ids keep
    kept key kind length n_rows offset page part path place prefix row rule scope score seed size
    slot spans start tile tokens toxic turns verdict votes words
""".split()


def generate_text(seed: int, words: int) -> str:
    """Generate synthetic sentences with the given total word count."""
    rng, sentences = random.Random(seed), []
    while words > 0:
        length = min(words, rng.randint(5, 14))
        word_pools = (
            FUNCTION_WORDS if rng.random() < 0.3 else VOCABULARY for _ in range(length)
        )
        sentences.append(" ".join(map(rng.choice, word_pools)).capitalize() + ".")
        words -= length
    return " ".join(sentences)


LONG_TEXT = generate_text(-1, 150_000)

# Covers nulls in either column, blank texts, a duplicate row, a duplicate ID and a 1 MB text.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (None, generate_text(-2, 40)),
    (None, None),
    (9004, generate_text(-3, 60)),
    (9004, generate_text(-3, 60)),
    (9005, generate_text(-4, 50)),
    (9005, generate_text(-5, 50)),
    (9006, "Éa\u00a0ß 𝔘nicode\u2003e\u0301 İ 日本語 \x00 <|endoftext|> it's"),
    (-(2**63), "one"),
    (2**63 - 1, LONG_TEXT),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, which operators must not read, overwrite or fail on."""
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame with the conflicting columns added."""
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, text string")
    )


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as a list of tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[name].to_pylist() for name in columns)))


def components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node ID to the smallest ID in its connected component."""
    component_by_node = {node: {node} for node in node_ids}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def decode_token_ids(data: bytes) -> list[int]:
    """Decode a binary column value into token IDs (little-endian uint32)."""
    return np.frombuffer(data, "<u4").tolist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan requires Python workers."""
    return any(
        keyword in get_physical_plan(df) for keyword in ("Python", "Pandas", "Arrow")
    )
