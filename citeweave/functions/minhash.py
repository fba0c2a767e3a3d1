"""Banded MinHash signatures for locality-sensitive hashing (Broder, 1997)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from citeweave.functions.expressions import ColumnOrName


@dataclass(frozen=True)
class LshBanding:
    """LSH parameters: two sets are a candidate pair if all ``width`` hashes match in any band."""

    bands: int
    width: int

    @classmethod
    def choose(cls, width: int, threshold: float, recall: float) -> LshBanding:
        """Choose enough bands to find a pair at ``threshold`` with probability ``recall``.

        Unrelated texts have a similarity of about 0.05, so a width of w suits up to 20**w sets.
        """
        if width < 1 or not 0 < recall < 1:
            raise ValueError(
                "expected a band width of at least 1 and a recall between 0 and 1"
            )
        if threshold >= 1:
            return cls(1, width)
        return cls(
            math.ceil(math.log(1 - recall) / math.log(1 - threshold**width)), width
        )

    def signature(self, hashes: ColumnOrName, seed: int = 42) -> Column:
        """Compute ``bands`` arrays of ``width`` MinHashes for a non-empty 64-bit hash array."""
        bands, width = self.bands, self.width

        @F.arrow_udf("array<array<bigint>>")
        def compute_minhashes(sets: pa.Array) -> pa.Array:
            values = sets.flatten().to_numpy()
            offsets = sets.offsets.to_numpy()[:-1] - sets.offsets[0].as_py()
            # Multiplying by an odd number permutes the 64-bit integers.
            multipliers = (
                np.random.default_rng(seed).integers(2**63, size=bands * width) | 1
            )
            minhashes = np.stack(
                [np.minimum.reduceat(values * m, offsets) for m in multipliers], axis=1
            )
            banded = pa.ListArray.from_arrays(
                np.arange(0, minhashes.size + 1, width), minhashes.ravel()
            )
            return pa.ListArray.from_arrays(
                np.arange(0, len(banded) + 1, bands), banded
            )

        return compute_minhashes(hashes)
