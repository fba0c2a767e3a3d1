"""Utilities for running NumPy on size-bounded Arrow batches inside Spark tasks."""

from __future__ import annotations

import functools
import itertools
import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.llm.tables import sanitize_text

# Texts are processed in chunks of about this size. They are never split, so a chunk can be
# oversized by up to one text.
TARGET_CHUNK_BYTES = 3 * 2**20
MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Arrow shares the C allocator with NumPy so that each can reuse memory the other has freed. Within
# a task, the allocator retains a chunk's memory to avoid repeated page faults.
WORKER_ALLOCATOR_ENV = {
    "ARROW_DEFAULT_MEMORY_POOL": "system",
    "MALLOC_MMAP_THRESHOLD_": 16 * 2**20,
    "MALLOC_TRIM_THRESHOLD_": 64 * 2**20,
}

Batches = Iterable[pa.RecordBatch]
T = TypeVar("T")

_worker_cache: dict[tuple, object] = {}
_used_cache_keys: set[tuple] = set()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply a function from this package to the Arrow batches of each partition."""
    _configure_workers(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    return df.mapInArrow(process_partition, schema)


def apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to chunks of the ``text`` column as an Arrow UDF."""
    _configure_workers(SparkSession.active())

    @F.arrow_udf(return_type)
    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays([func(texts[chunk]) for chunk in chunk_texts(texts)])
        release_memory()

    return apply_in_chunks(sanitize_text())


def kept_while_used(load: Callable[[str], T]) -> Callable[[str], T]:
    """Cache a loader's results per worker and path, evicting them after a task without a use."""

    @functools.wraps(load)
    def cached_load(path: str) -> T:
        _used_cache_keys.add(key := (load, path))
        if key not in _worker_cache:
            _worker_cache[key] = load(path)
        return _worker_cache[key]

    return cached_load


def release_memory() -> None:
    """Evict unused cache entries and release unused Arrow memory at the end of a task.

    The worker may now sit idle while other workers still need the memory.
    """
    for key in _worker_cache.keys() - _used_cache_keys:
        del _worker_cache[key]
    _used_cache_keys.clear()
    pa.default_memory_pool().release_unused()


def chunk_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split items into contiguous chunks of roughly equal size, close to ``target_size``."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    targets = np.linspace(0, total, round(total / target_size) + 1)[1:-1]
    boundaries = sorted(
        {0, len(sizes), *np.searchsorted(ends, targets, "right").tolist()}
    )
    return [slice(*bounds) for bounds in itertools.pairwise(boundaries)]


def chunk_texts(texts: pa.Array) -> list[slice]:
    """Return slices that group whole texts into chunks of about ``TARGET_CHUNK_BYTES``."""
    return chunk_by_size(pc.binary_length(texts).to_numpy(), TARGET_CHUNK_BYTES)


def rebatch_by_text_size(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``TARGET_CHUNK_BYTES`` in its ``text`` column."""
    for batch in batches:
        for chunk in chunk_texts(batch["text"]):
            yield batch[chunk]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def count_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted distinct pairs and counts for two arrays of non-negative 31-bit integers."""
    keys, counts = np.unique(left.astype(np.int64) << 32 | right, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, counts


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat ``values`` and the length of each list."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def to_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and byte ``offsets`` without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts, split on ASCII whitespace and dictionary-encoded.

    Attributes:
        distinct: The vocabulary, so that string operations run once per distinct word.
        index: The index into ``distinct`` of every word of every text, in order.
        offsets: The start offset of each text in ``index``, followed by the final end offset.
    """

    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize ``texts``, which must not contain nulls."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        index = encoded.indices.to_numpy()
        offsets = tokens.offsets.to_numpy()
        empty_positions = np.flatnonzero(index == encoded.dictionary.index("").as_py())
        offsets = offsets - np.searchsorted(empty_positions, offsets)
        return cls(
            encoded.dictionary,
            np.delete(index, empty_positions).astype(np.intp),
            offsets,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word ``values`` for each text."""
        padded = np.append(values, 0)
        return np.where(self.counts > 0, np.add.reduceat(padded, self.offsets[:-1]), 0)


def _configure_workers(spark: SparkSession) -> None:
    """Configure the Arrow batch size and the Python worker environment.

    The batch size defaults to one chunk unless the session already sets it. The package is added
    to ``PYTHONPATH`` for local workers, in case it is not installed. Remote workers receive it
    through ``--py-files``.
    """
    if spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(MAX_BATCH_BYTES_KEY, TARGET_CHUNK_BYTES)
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    paths = environment.get("PYTHONPATH", root).split(os.pathsep)
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys([*paths, root]))
    for name, value in WORKER_ALLOCATOR_ENV.items():
        environment.setdefault(name, str(value))
