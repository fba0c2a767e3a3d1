"""Deterministic train/test split of pairs.

A pair's assignment depends only on its ids and the seed. ``randomSplit`` depends on the
partitioning and could put duplicates of a pair in both sets.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Split:
    """Train/test split of ordered ``(src, dst)`` pairs by the MD5 hash of ``seed:src:dst``."""

    training_fraction: float = 0.7
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.training_fraction < 1:
            raise ValueError(
                f"the training fraction must lie between 0 and 1, got {self.training_fraction}"
            )

    @property
    def is_training(self) -> Column:
        """Whether the pair is in the training set."""
        digest = F.md5(F.concat_ws(":", F.lit(self.seed), "src", "dst"))
        return digest < f"{int(self.training_fraction * 16**8):08x}"

    @property
    def name(self) -> Column:
        """The name of the pair's split: ``train`` or ``test``."""
        return F.when(self.is_training, "train").otherwise("test")

    def fold(self, num_folds: int) -> Column:
        """Return the pair's zero-based cross-validation fold, independent of its split."""
        return F.pmod(F.hash(F.lit(self.seed), "src", "dst"), F.lit(num_folds))
