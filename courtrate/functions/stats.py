"""Column expressions for standardising and combining scores."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


# Differences below this are rounding errors: recorded numbers have three decimals at most.
ROUNDING = 1e-12


def deviation(x: Column, mean: Column) -> Column:
    """``x - mean``, exactly 0 where they differ by rounding only, as in a constant column."""
    return F.when(F.abs(x - mean) <= ROUNDING, 0.0).otherwise(x - mean)


def nonzero_spread(sd: Column) -> Column:
    """``sd``, or NULL where it is 0 but for rounding."""
    return F.when(sd > ROUNDING, sd)


def standardize(x: Column, mean: Column, sd: Column) -> Column:
    """``(x - mean) / sd``; NULL when ``sd`` is 0, but for rounding, or NULL."""
    return (x - mean) / nonzero_spread(sd)


def signed(x: Column, sign: int) -> Column:
    return -x if sign < 0 else x


def maxabs_bound(hi: Column, lo: Column) -> Column:
    """Largest absolute value of a range given by its two ends (NULL ends ignored)."""
    return F.greatest(F.abs(hi), F.abs(lo))


def strict_sum(cols) -> Column:
    """Left-to-right sum that is NULL when any term is NULL."""
    return reduce(lambda a, b: a + b, cols)


def defined_sum(cols) -> Column:
    """Left-to-right sum of the non-NULL terms; NULL when every term is NULL."""
    cols = list(cols)
    any_defined = reduce(lambda a, b: a | b, [c.isNotNull() for c in cols])
    total = reduce(lambda a, b: a + b, [F.coalesce(c, F.lit(0.0)) for c in cols])
    return F.when(any_defined, total)


def defined_count(cols) -> Column:
    return reduce(lambda a, b: a + b, [F.when(c.isNotNull(), 1).otherwise(0) for c in cols])
