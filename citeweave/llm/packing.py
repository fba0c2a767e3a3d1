"""Pack documents into training sequences of equal length and similar attention cost."""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.llm.batches import (
    Batches,
    to_binary_array,
    map_batches,
    lengths_to_offsets,
    rebatch_by_text_size,
)
from citeweave.llm.tables import sanitize_text
from citeweave.llm.tokens import ID_TYPE, TextEncoder

PIECES_SCHEMA = """
    doc_id bigint, start bigint, length bigint, doc_tokens bigint,
    sequence_id bigint, offset bigint, cost double, ids binary
"""


@dataclass(frozen=True)
class SequencePacker:
    """Bin-packs documents into sequences of ``capacity`` tokens with balanced training cost.

    With intra-document attention, a piece of n tokens costs ``n + n² / attention_scale``.
    The scale is the length at which attention costs as much as all other layers: about six times
    the model's width. Pieces are assigned, longest first, to the lowest-cost sequence they fit in.

    Each task packs its own partition in pools of about ``pool_tokens``, so there is no shuffle;
    repartition the documents first to mix them further. A document is split if it exceeds
    ``capacity`` or fits in no sequence, and gaps below ``min_gap`` tokens are left as padding.
    """

    capacity: int = 2048
    attention_scale: float = 12_288.0
    min_gap: int = 8
    pool_tokens: int = 2**22

    def __post_init__(self) -> None:
        if not 1 <= self.min_gap <= self.capacity or self.attention_scale <= 0:
            raise ValueError(
                "expected 1 <= min_gap <= capacity and a positive attention_scale"
            )

    def cost(self, length: int | np.ndarray) -> float | np.ndarray:
        """Estimate the cost of a piece, in units of one token's pass through the linear layers."""
        return length + length * length / self.attention_scale

    def pack(self, documents: DataFrame, encoder: TextEncoder) -> DataFrame:
        """Pack ``doc_id, text`` rows into one row per piece; each token is in exactly one piece.

        A piece holds ``length`` of its document's ``doc_tokens`` tokens beginning at ``start``,
        stored as unsigned little-endian 32-bit ``ids``, and is located at ``offset`` in its
        sequence. Sequence ids are unique but not consecutive. Rows with a null or duplicate id are
        packed too, and a null or empty text is encoded as just the end-of-text token. Ties in
        length are broken by document id, so task retries are deterministic.
        """
        input_df = documents.select(F.col("doc_id").cast("bigint"), sanitize_text())
        sorted_df = input_df.sortWithinPartitions("doc_id", "text")
        return map_batches(
            sorted_df, lambda batches: self._pack_task(batches, encoder), PIECES_SCHEMA
        )

    def sequences(self, pieces: DataFrame, pad_id: int = 0) -> DataFrame:
        """Assemble padded sequences as ``sequence_id, ids, lengths, cost``, one length per piece."""
        sorted_pieces = F.sort_array(
            F.collect_list(F.struct("offset", "length", "ids"))
        )
        concatenated_ids = F.expr(
            "aggregate(pieces.ids, X'', (done, ids) -> concat(done, ids))"
        )
        padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
        padded_ids = F.rpad(concatenated_ids, self.capacity * ID_TYPE.itemsize, padding)
        return (
            pieces.groupBy("sequence_id")
            .agg(sorted_pieces.alias("pieces"), F.sum("cost").alias("cost"))
            .select("sequence_id", padded_ids, "pieces.length", "cost")
            .toDF("sequence_id", "ids", "lengths", "cost")
        )

    def place(self, lengths: Sequence[int]) -> np.ndarray:
        """Pack one pool into ``document, start, length, sequence, offset`` rows, sorted by document."""
        pool = _SequencePool(self, -(-sum(lengths) // self.capacity))
        pieces = [
            (min(self.capacity, length - start), doc_idx, start)
            for doc_idx, length in enumerate(lengths)
            for start in range(0, length, self.capacity)
        ]
        unassigned_pieces = []
        for length, doc_idx, start in sorted(pieces, key=lambda piece: -piece[0]):
            if (seq_idx := pool.take_cheapest(length)) is None:
                unassigned_pieces.append((length, doc_idx, start))
            else:
                pool.put(seq_idx, doc_idx, start, length)
        for length, doc_idx, start in unassigned_pieces:
            while length:
                if (seq_idx := pool.take_cheapest(self.min_gap)) is None:
                    seq_idx = pool.open_sequence()
                split_length = min(length, pool.room[seq_idx])
                pool.put(seq_idx, doc_idx, start, split_length)
                start, length = start + split_length, length - split_length
        return np.array(sorted(pool.placed), np.int64).reshape(-1, 5)

    def _pack_task(self, batches: Batches, encoder: TextEncoder) -> Batches:
        next_sequence_id = TaskContext.get().partitionId() << 32
        for doc_ids, token_ids, doc_tokens in self._pools(batches, encoder):
            doc_idx, start, length, seq_idx, offset = self.place(doc_tokens.tolist()).T
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_idx),
                    "start": start,
                    "length": length,
                    "doc_tokens": doc_tokens[doc_idx],
                    "sequence_id": next_sequence_id + seq_idx,
                    "offset": offset,
                    "cost": self.cost(length),
                    "ids": to_binary_array(
                        token_ids, ID_TYPE.itemsize * lengths_to_offsets(length)
                    ),
                }
            )
            next_sequence_id += int(seq_idx.max()) + 1

    def _pools(
        self, batches: Batches, encoder: TextEncoder
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        def concat_batches(
            encoded_batches: list[tuple],
        ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
            doc_ids, token_ids, lengths = zip(*encoded_batches)
            return (
                pa.concat_arrays(doc_ids),
                np.concatenate(token_ids),
                np.concatenate(lengths),
            )

        encoded_batches = []
        for batch in rebatch_by_text_size(batches):
            encoded_batches.append((batch["doc_id"], *encoder.encode(batch["text"])))
            if (
                sum(len(token_ids) for _, token_ids, _ in encoded_batches)
                >= self.pool_tokens
            ):
                yield concat_batches(encoded_batches)
                encoded_batches = []
        if encoded_batches:
            yield concat_batches(encoded_batches)


class _SequencePool:
    """Tracks partially filled sequences while pieces are assigned in decreasing order of length.

    Sequences that fit the current length are in a min-heap keyed by cost. The rest stay in a
    max-heap keyed by remaining capacity until the pieces are short enough to fit.
    """

    def __init__(self, packer: SequencePacker, count: int) -> None:
        self.packer = packer
        self.room = [packer.capacity] * count
        self.costs = [0.0] * count
        self.fitting = [(0.0, seq_idx) for seq_idx in range(count)]
        self.waiting: list[tuple[int, int]] = []
        self.placed: list[tuple[int, ...]] = []

    def take_cheapest(self, length: int) -> int | None:
        while self.waiting and -self.waiting[0][0] >= length:
            _, seq_idx = heapq.heappop(self.waiting)
            heapq.heappush(self.fitting, (self.costs[seq_idx], seq_idx))
        return heapq.heappop(self.fitting)[1] if self.fitting else None

    def open_sequence(self) -> int:
        self.room.append(self.packer.capacity)
        self.costs.append(0.0)
        return len(self.room) - 1

    def put(self, seq_idx: int, doc_idx: int, start: int, length: int) -> None:
        offset = self.packer.capacity - self.room[seq_idx]
        self.placed.append((doc_idx, start, length, seq_idx, offset))
        self.room[seq_idx] -= length
        self.costs[seq_idx] += self.packer.cost(length)
        heapq.heappush(self.waiting, (-self.room[seq_idx], seq_idx))
