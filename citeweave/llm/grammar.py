"""Re-Pair compression of one shard of token ids (Larsson and Moffat, 2000)."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields
from functools import cached_property

import numpy as np

from citeweave.llm.batches import lengths_to_offsets

# Storing a rule costs three symbols, so it only saves space from the fourth occurrence on.
MIN_PAIR_FREQUENCY = 4

# Tombstone that overwrites the right symbol of a replaced pair.
GAP = -1

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Grammar:
    """A grammar-compressed sequence of token ids, where each nonterminal expands to a symbol pair.

    Attributes:
        alphabet: The token id of each terminal. Terminals are numbered before nonterminals.
        rules: The left and right symbol of each nonterminal, as a flat array of pairs.
        lengths: The number of token ids that each symbol expands to.
        sequence: The compressed sequence. Expanding its symbols in order yields the token ids.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray) -> Grammar:
        """Replace frequent pairs with new symbols until none occurs ``MIN_PAIR_FREQUENCY`` times.

        Each pass replaces many distinct pairs. When two overlap, the more frequent one takes
        priority, as it would if they were replaced one at a time.
        """
        is_used = np.bincount(ids) > 0
        alphabet = np.flatnonzero(is_used)
        sequence = (np.cumsum(is_used, dtype=np.int32) - 1).take(ids)
        rules = np.empty(0, np.int64)
        lengths = np.ones(len(alphabet), np.int64)
        left = np.arange(len(ids) - 1)
        right = np.arange(1, len(ids))
        while len(left) >= MIN_PAIR_FREQUENCY:
            left, right, pairs = _replace_pairs(sequence, left, right, len(lengths))
            rules = np.append(rules, pairs)
            lengths = np.append(lengths, lengths[pairs].sum(axis=1))
        return cls(alphabet, rules, lengths, sequence.compress(sequence != GAP))

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, expanding only the symbols that cover them."""
        stop = self._offsets[-1] if stop is None else min(stop, self._offsets[-1])
        first = np.searchsorted(self._offsets, start, "right") - 1
        last = max(first, np.searchsorted(self._offsets, stop))
        base = self._offsets[first]
        symbols = self.sequence[first:last]
        positions = self._offsets[first:last] - base

        # Write each symbol at the start of its expansion. Terminals eventually overwrite the rest.
        expanded = np.empty(self._offsets[last] - base, np.uint32)
        while len(symbols):
            expanded[positions] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= len(self.alphabet))
            rule_idx = 2 * (
                symbols[nonterminal_idx].astype(np.intp) - len(self.alphabet)
            )
            positions = positions[nonterminal_idx]
            left = self.rules[rule_idx]
            right = self.rules[rule_idx + 1]
            symbols = np.append(left, right)
            positions = np.append(positions, positions + self.lengths[left])
        return self.alphabet.astype("<u4")[
            expanded[start - base : max(stop, start) - base]
        ]

    def to_bytes(self) -> dict[str, bytes]:
        """Serialise each array as a one-byte item width, then unsigned little-endian integers."""
        encoded = {}
        for field in fields(self):
            values = getattr(self, field.name)
            width = np.min_scalar_type(int(values.max(initial=0))).itemsize
            encoded[field.name] = bytes([width]) + values.astype(f"<u{width}").tobytes()
        return encoded

    @classmethod
    def from_bytes(cls, encoded: Mapping[str, bytes]) -> Grammar:
        """Deserialise a grammar from the output of ``to_bytes``."""
        buffers = (encoded[field.name] for field in fields(cls))
        return cls(*(np.frombuffer(buffer[1:], f"<u{buffer[0]}") for buffer in buffers))

    @cached_property
    def _offsets(self) -> np.ndarray:
        return lengths_to_offsets(self.lengths[self.sequence])


def _replace_pairs(
    sequence: np.ndarray, left: np.ndarray, right: np.ndarray, num_symbols: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run one in-place replacement pass over the pairs at positions ``left`` and ``right``.

    Returns the left and right positions of the remaining candidate pairs, and the pair that each
    new symbol expands to. An infrequent pair stays infrequent however its symbols are merged, so
    it is pruned from later passes.
    """
    keys, overlaps = sequence.take(left) * np.int64(num_symbols), right[:-1] == left[1:]
    keys += sequence.take(right)
    self_overlap_idx = _find_overlapping_pairs(keys, overlaps)
    self_overlap_keys = keys[self_overlap_idx]
    keys, indices = _sort_with_indices(keys, num_symbols**2)
    starts, counts = _find_frequent_runs(keys)
    keys = keys[starts]
    self_overlap_keys.sort()
    disjoint_counts = counts - (
        self_overlap_keys.searchsorted(keys, "right")
        - self_overlap_keys.searchsorted(keys)
    )
    frequent_idx = np.flatnonzero(disjoint_counts >= MIN_PAIR_FREQUENCY)
    keys, starts, counts, disjoint_counts = (
        arr[frequent_idx] for arr in (keys, starts, counts, disjoint_counts)
    )

    # Rank by count, breaking ties by hash so that repeated passages are segmented consistently.
    # Ranks are unique, so the top-ranked pair is always replaced and every pass makes progress.
    tie_break = (keys.astype(np.uint64) * HASH_MULTIPLIER >> 49).astype(np.int64)
    _, rank_order = _sort_with_indices(
        disjoint_counts << 15 | tie_break, len(left) + 1 << 15
    )
    pair_rank = np.empty(len(keys), np.int32)
    pair_rank[rank_order] = np.arange(1, len(keys) + 1)
    rank_deltas = np.zeros(len(left) + 1, np.int32)
    rank_deltas[starts] = pair_rank
    rank_deltas[starts + counts] -= pair_rank
    rank = np.empty(len(left), np.int32)
    rank[indices] = np.cumsum(rank_deltas[:-1], dtype=np.int32)
    is_candidate = rank > 0
    rank[self_overlap_idx] = 0
    is_local_max, is_disjoint = rank > 0, ~overlaps
    is_local_max[1:] &= is_disjoint | (rank[1:] > rank[:-1])
    is_local_max[:-1] &= is_disjoint | (rank[:-1] > rank[1:])

    # Indices are ascending from here on, which keeps memory access sequential.
    selected_idx = np.flatnonzero(is_local_max)
    selected_ranks = rank.take(selected_idx).astype(np.intp)
    meets_min_frequency = (
        np.bincount(selected_ranks, minlength=len(keys) + 1)[pair_rank]
        >= MIN_PAIR_FREQUENCY
    )
    symbol_by_rank = np.full(len(keys) + 1, GAP, np.int32)
    symbol_by_rank[pair_rank[meets_min_frequency]] = num_symbols + np.arange(
        meets_min_frequency.sum()
    )
    new_symbols = symbol_by_rank.take(selected_ranks)
    replaced_idx = np.flatnonzero(new_symbols != GAP)
    indices = selected_idx.take(replaced_idx)
    sequence[left.take(indices)] = new_symbols.take(replaced_idx)
    sequence[right.take(indices)] = GAP
    overlaps_next_idx = indices.compress(np.append(overlaps, False).take(indices))
    left[overlaps_next_idx + 1] = left.take(overlaps_next_idx)
    is_candidate[indices] = False
    remaining_idx = np.flatnonzero(is_candidate)
    pairs = np.column_stack(np.divmod(keys[meets_min_frequency], num_symbols))
    return left.take(remaining_idx), right.take(remaining_idx), pairs


def _find_frequent_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of ``MIN_PAIR_FREQUENCY`` or more equal sorted keys."""
    lag = MIN_PAIR_FREQUENCY - 1
    in_frequent_run = np.zeros(len(keys) - lag + 2, bool)
    np.equal(keys[lag:], keys[:-lag], out=in_frequent_run[1:-1])
    starts, ends = (
        np.flatnonzero(in_frequent_run[1:] != in_frequent_run[:-1]).reshape(-1, 2).T
    )
    return starts, ends - starts + lag


def _find_overlapping_pairs(keys: np.ndarray, overlaps: np.ndarray) -> np.ndarray:
    """Return the index of every second pair in each run of one symbol; the rest are disjoint."""
    repeat_idx = np.flatnonzero(overlaps & (keys[1:] == keys[:-1])) + 1
    run_starts = np.maximum.accumulate(
        np.where(np.diff(repeat_idx, prepend=-1) > 1, repeat_idx, 0)
    )
    return repeat_idx[(repeat_idx - run_starts) % 2 == 0]


def _sort_with_indices(
    keys: np.ndarray, key_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices. Bit-packing both is several times faster."""
    index_bits = len(keys).bit_length()
    if key_count.bit_length() + index_bits > 63:
        indices = np.argsort(keys, kind="stable")
        return keys[indices], indices
    keys <<= index_bits
    indices = np.arange(len(keys))
    keys |= indices
    keys.sort()
    np.bitwise_and(keys, (1 << index_bits) - 1, out=indices)
    keys >>= index_bits
    return keys, indices
