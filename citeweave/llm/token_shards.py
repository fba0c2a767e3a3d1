"""Storage for a tokenized corpus in Re-Pair compressed shards with random access.

A store is a directory with two Parquet tables, so it gets Spark's atomic commits on any file
system. Each row of ``shards`` contains a run of consecutive, complete documents:

* ``first_doc_id``, ``last_doc_id``, ``doc_ids``, ``doc_tokens``: document ids and token counts;
* ``part``, ``part_start``, ``n_tokens``: the partition that wrote the shard, the shard's token
  offset within that partition, and its token count;
* ``alphabet``, ``rules``, ``lengths``, ``sequence``: the serialized arrays of its ``Grammar``.

``parts`` stores the global token offset of each partition. It is written last.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.llm.batches import (
    Batches,
    to_binary_array,
    map_batches,
    lengths_to_offsets,
    chunk_by_size,
    rebatch_by_text_size,
)
from citeweave.llm.grammar import Grammar
from citeweave.llm.tables import sanitize_text
from citeweave.llm.tokens import ID_TYPE, TextEncoder
from citeweave.runtime.sizes import estimate_task_count
from citeweave.sources.tables import create_local_df

SHARDS_SCHEMA = """
    first_doc_id bigint, last_doc_id bigint, doc_ids array<bigint>, doc_tokens array<bigint>,
    part bigint, part_start bigint, n_tokens bigint,
    alphabet binary, rules binary, lengths binary, sequence binary
"""
PARTS_SCHEMA = "part bigint, ids_before bigint"
DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

# By default Parquet buffers 100 rows before checking their size, and readers load whole row groups.
WRITE_OPTIONS = {
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 4,
    "parquet.enable.dictionary": False,
}


@dataclass(frozen=True)
class TokenStore:
    """Reads and writes the token shards in the directory ``path``."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        path: str,
        encoder: TextEncoder,
        shard_tokens: int = 2**19,
    ) -> TokenStore:
        """Tokenize ``doc_id, text`` rows and write them to a new store in ``doc_id`` order.

        Every row is stored, and null or empty text encodes to just the end token. Null ids sort
        first, and ties are broken by text hash. Each shard contains about ``shard_tokens`` tokens,
        or more for a long document. Empty input produces an empty store. Fails if a store already
        exists at ``path``.
        """
        spark = documents.sparkSession
        sort_keys = ["doc_id", F.xxhash64("text")]
        sorted_documents = (
            documents.select(F.col("doc_id").cast("bigint"), sanitize_text())
            .repartitionByRange(estimate_task_count(documents), *sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        encode_partition = functools.partial(
            _encode_shards, encoder=encoder, shard_tokens=shard_tokens
        )
        shards = map_batches(sorted_documents, encode_partition, SHARDS_SCHEMA)
        shards.write.options(**WRITE_OPTIONS).parquet(f"{path}/shards")

        store = cls(spark, path)
        # Collects only one row per partition.
        tokens_by_partition = dict(
            sorted(store.shards.groupBy("part").sum("n_tokens").collect())
        )
        partition_offsets = zip(
            tokens_by_partition,
            lengths_to_offsets(list(tokens_by_partition.values())).tolist(),
        )
        create_local_df(spark, partition_offsets, PARTS_SCHEMA).coalesce(
            1
        ).write.parquet(f"{path}/parts")
        return store

    @property
    def shards(self) -> DataFrame:
        """The ``shards`` table."""
        return self.spark.read.schema(SHARDS_SCHEMA).parquet(f"{self.path}/shards")

    def documents(self, between: tuple[int, int] | None = None) -> DataFrame:
        """Read ``doc_id, start, n_tokens, ids`` for all documents or for a ``doc_id`` range.

        ``start`` is the document's global token offset, and ``ids`` contains its token ids as
        little-endian uint32 values. ``between`` is inclusive. A range query reads only the
        overlapping shards and decompresses only the symbols it needs.
        """
        shards = self.shards
        if between is not None:
            shards = shards.filter(
                f"last_doc_id >= {between[0]} AND first_doc_id <= {between[1]}"
            )
        partition_offsets = self.spark.read.schema(PARTS_SCHEMA).parquet(
            f"{self.path}/parts"
        )
        shards_with_offsets = shards.join(F.broadcast(partition_offsets), "part")
        return map_batches(
            shards_with_offsets,
            functools.partial(_decode_shards, between=between),
            DOCUMENTS_SCHEMA,
        )


def _encode_shards(
    batches: Batches, encoder: TextEncoder, shard_tokens: int
) -> Batches:
    partition_id = TaskContext.get().partitionId()
    tokens_written = 0
    for batch in rebatch_by_text_size(batches):
        token_ids, lengths = encoder.encode(batch["text"])
        offsets = lengths_to_offsets(lengths)
        for chunk in chunk_by_size(lengths, shard_tokens):
            doc_ids = batch["doc_id"][chunk]
            shard_token_ids = token_ids[offsets[chunk.start] : offsets[chunk.stop]]
            row = {
                "first_doc_id": pc.min(doc_ids),
                "last_doc_id": pc.max(doc_ids),
                "doc_ids": pa.scalar(doc_ids.to_pylist(), pa.list_(pa.int64())),
                "doc_tokens": lengths[chunk],
                "part": partition_id,
                "part_start": tokens_written,
                "n_tokens": len(shard_token_ids),
                **Grammar.compress(shard_token_ids).to_bytes(),
            }
            tokens_written += len(shard_token_ids)
            yield pa.record_batch({name: [value] for name, value in row.items()})


def _decode_shards(batches: Batches, between: tuple[int, int] | None) -> Batches:
    shards = (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    for shard in shards:
        doc_ids = pa.array(shard["doc_ids"], pa.int64())
        offsets = lengths_to_offsets(shard["doc_tokens"])
        if between is not None:
            non_null_ids = doc_ids.drop_null().to_numpy()
            start = doc_ids.null_count + int(np.searchsorted(non_null_ids, between[0]))
            stop = doc_ids.null_count + int(
                np.searchsorted(non_null_ids, between[1], "right")
            )
            doc_ids = doc_ids[start:stop]
            offsets = offsets[start : max(start, stop) + 1]
        token_ids = Grammar.from_bytes(shard).decode(offsets[0], offsets[-1])
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": shard["ids_before"] + shard["part_start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(
                    token_ids, ID_TYPE.itemsize * (offsets - offsets[0])
                ),
            }
        )
