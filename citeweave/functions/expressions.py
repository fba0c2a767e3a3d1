"""Building blocks for nested column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def bind_once(value: ColumnOrName, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    An expression that is simply named inside a lambda is evaluated again for every array element.
    """
    return F.transform(F.array(value), body)[0]


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """The quotient, or 0 where the denominator is 0 or either side is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def total(values: ColumnOrName) -> Column:
    """Aggregate sum that is 0, not null, over no values."""
    return F.coalesce(F.sum(values), F.lit(0))


def uniform(*seeds: ColumnOrName) -> Column:
    """A number in [0, 1) that looks random but depends only on the seeds, so retries agree."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / float(2**53)
