"""Keyed pseudo-random draws that do not depend on partitioning.

``F.rand(seed)`` changes with the number and order of partitions, so a
generated or dirtied table would differ between clusters. A draw here is a
pure function of ``(seed, salt, key)``: the first eight hex digits of the MD5
digest of the text ``seed:salt:key``, read as an unsigned 32-bit integer and
divided by 2**32. Any engine with MD5 computes the same numbers.
"""

from __future__ import annotations

from itertools import accumulate
from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = float(2**32)


def keyed_uniform(seed: int, salt: str, key: Column | str) -> Column:
    """A uniform draw in [0, 1) for ``key`` (a whole number) under ``seed`` and ``salt``."""
    key = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:{salt}:"), key.cast("bigint").cast("string"))
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint").cast("double") / F.lit(_TWO_POW_32)


def weighted_pick(u: Column, values: Sequence, weights: Sequence[float] | None = None) -> Column:
    """The first value whose cumulative weight exceeds ``u`` times the total weight.

    Equal weights are used when ``weights`` is None. Cumulative weights are
    summed left to right in double precision.
    """
    if weights is None:
        weights = [1.0] * len(values)
    if len(values) != len(weights) or not values:
        raise ValueError("values and weights must be non-empty and of equal length")
    cumulative = list(accumulate(float(w) for w in weights))
    total = cumulative[-1]
    scaled = u * F.lit(total)
    expr = None
    for value, edge in zip(values, cumulative):
        cond = scaled < F.lit(edge)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(values[-1]))
