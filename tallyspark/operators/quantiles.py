"""Exact and approximate quantiles that stay distributed at any size.

Spark's ``percentile`` keeps a map of every distinct value and merges it in a
single task, which breaks down once a column has billions of distinct values.
``exact_quantiles`` instead selects the values at the needed ranks:

1. The one column is persisted (memory and disk, rebuilt from lineage when an
   executor is lost) so the passes below do not recompute the input. One pass
   counts the rows and estimates the distinct values.
2. If the distinct count is below ``max_distinct``, a histogram of
   ``(value, rows)`` is ranked with a running sum and the target ranks are read
   from it. The histogram is an aggregate, so a hot value costs one row.
3. Otherwise each target rank is bracketed by two sketch values, the bracket is
   verified with exact counts, and the search repeats inside the bracket until
   few enough distinct values remain for step 2. Each round shrinks the
   candidate set by about the sketch accuracy, and refines the brackets of all
   target ranks in the same two passes.

The interpolation follows the usual linear rule on 0-based ranks: with values
sorted as ``v0 .. v(n-1)``, the p-quantile is at rank ``r = p * (n - 1)`` and
equals ``v(floor r) + (r - floor r) * (v(floor r + 1) - v(floor r))``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_MAX_DISTINCT = 1_000_000
DEFAULT_ACCURACY = 10_000


@dataclass(frozen=True)
class QuantileResult:
    """Quantile values in the order of the requested probabilities, and the row count."""

    values: list[float | None]
    n: int


def _bracket_filter(lo: float | None, hi: float | None):
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("v") >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col("v") <= F.lit(hi))
    return cond


def _select_from_histogram(
    values: DataFrame, ranks: Sequence[int], lo: float | None, hi: float | None, below: int
) -> dict[int, float]:
    """Values at 0-based ``ranks``, all of which lie inside ``[lo, hi]``.

    ``below`` is the number of rows under ``lo``. The caller has checked that
    the bracket holds few distinct values, so the ranked histogram is small.
    """
    hist = values.where(_bracket_filter(lo, hi)).groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    running = Window.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = hist.withColumn("end", F.sum("c").over(running) + F.lit(below)).withColumn(
        "start", F.col("end") - F.col("c")
    )
    wanted = F.array(*[F.lit(int(k)) for k in ranks])
    hits = ranked.where(F.exists(wanted, lambda k: (k >= F.col("start")) & (k < F.col("end"))))
    rows = hits.select("v", "start", "end").collect()
    found: dict[int, float] = {}
    for k in ranks:
        for row in rows:
            if row["start"] <= k < row["end"]:
                found[k] = row["v"]
    missing = [k for k in ranks if k not in found]
    if missing:
        raise RuntimeError(f"ranks {missing} not found in the quantile bracket")
    return found


@dataclass
class _Bracket:
    """Search state for one group of adjacent target ranks."""

    ranks: list[int]
    lo: float | None
    hi: float | None
    below: int
    inside: int
    distinct: int
    margin: float
    searching: bool = True


def _halve_bracket(values: DataFrame, b: _Bracket) -> dict[int, float]:
    """Values at the adjacent ranks of a bracket that sketches cannot narrow further.

    Each pass counts the rows up to the middle of the bracket and moves one end
    to the nearest value on the side that holds the ranks, so nothing is ever
    ranked in one task.
    """
    lo, hi = values.where(_bracket_filter(b.lo, b.hi)).agg(F.min("v"), F.max("v")).first()
    while lo < hi:
        middle = lo + (hi - lo) / 2
        middle = middle if middle < hi else lo
        low = F.col("v") <= F.lit(middle)
        count, left, right = values.agg(F.count_if(low), F.max(F.when(low, F.col("v"))), F.min(F.when(~low, F.col("v")))).first()
        if count <= b.ranks[0]:
            lo = right
        elif count > b.ranks[-1]:
            hi = left
        else:
            return {k: left if k < count else right for k in b.ranks}
    return {k: lo for k in b.ranks}


def _locate_ranks(
    values: DataFrame,
    groups: Sequence[Sequence[int]],
    n: int,
    distinct: int,
    max_distinct: int,
    accuracy: int,
) -> dict[int, float]:
    """Exact values at each group of adjacent 0-based ranks by bracket refinement.

    Every round makes two passes over ``values`` whatever the number of
    groups: one computes a sketch per group over that group's bracket, the
    next counts the rows below and inside each new bracket.
    """
    brackets = [_Bracket(sorted(g), None, None, 0, n, distinct, 2.0 / accuracy) for g in groups]
    found: dict[int, float] = {}
    while True:
        active = [b for b in brackets if b.searching and b.distinct > max_distinct]
        if not active:
            break
        sketches = []
        for i, b in enumerate(active):
            first, last = b.ranks[0], b.ranks[-1]
            p_lo = max((first - b.below) / b.inside - b.margin, 0.0)
            p_hi = min((last - b.below + 1) / b.inside + b.margin, 1.0)
            in_bracket = F.when(_bracket_filter(b.lo, b.hi), F.col("v"))
            sketches.append(F.percentile_approx(in_bracket, [p_lo, p_hi], accuracy).alias(f"q{i}"))
        sketch_row = values.agg(*sketches).first()
        candidates = [(float(sketch_row[f"q{i}"][0]), float(sketch_row[f"q{i}"][1])) for i in range(len(active))]
        counts = []
        for i, (new_lo, new_hi) in enumerate(candidates):
            inside = F.col("v").between(F.lit(new_lo), F.lit(new_hi))
            counts += [
                F.count_if(F.col("v") < F.lit(new_lo)).alias(f"below{i}"),
                F.count_if(inside).alias(f"inside{i}"),
                F.approx_count_distinct(F.when(inside, F.col("v"))).alias(f"d{i}"),
            ]
        stats = values.agg(*counts).first()
        for i, b in enumerate(active):
            new_lo, new_hi = candidates[i]
            new_below, new_inside = int(stats[f"below{i}"]), int(stats[f"inside{i}"])
            first, last = b.ranks[0], b.ranks[-1]
            if not (new_below <= first and last < new_below + new_inside):
                # The sketch missed the ranks; widen the margin and try again.
                b.margin *= 4
                b.searching = b.margin <= 1.0
                continue
            if new_lo == new_hi:
                found.update({k: new_lo for k in b.ranks})
                b.searching = False
                continue
            if new_inside >= b.inside and (b.lo, b.hi) == (new_lo, new_hi):
                b.searching = False
                continue
            b.lo, b.hi, b.below, b.inside, b.distinct = new_lo, new_hi, new_below, new_inside, int(stats[f"d{i}"])
    for b in brackets:
        if not all(k in found for k in b.ranks):
            if b.distinct > max_distinct:
                found.update(_halve_bracket(values, b))
                continue
            found.update(_select_from_histogram(values, b.ranks, b.lo, b.hi, b.below))
    return found


def _persisted(df: DataFrame, col: str) -> DataFrame:
    values = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    return values.persist(StorageLevel.MEMORY_AND_DISK)


def _count_values(values: DataFrame) -> tuple[int, int]:
    """Exact number of rows and estimated number of distinct values."""
    head = values.agg(F.count(F.lit(1)).alias("n"), F.approx_count_distinct("v", 0.02).alias("d")).first()
    return int(head["n"]), int(head["d"])


def _find_ranks(
    values: DataFrame, groups: Sequence[Sequence[int]], n: int, distinct: int, max_distinct: int, accuracy: int
) -> dict[int, float]:
    """Exact values at each group of adjacent 0-based ranks."""
    # Slack on the distinct estimate keeps the histogram within the bound.
    if distinct * 1.1 <= max_distinct:
        return _select_from_histogram(values, sorted({k for group in groups for k in group}), None, None, 0)
    return _locate_ranks(values, sorted({tuple(sorted(set(group))) for group in groups}), n, distinct, max_distinct, accuracy)


def values_at_ranks(
    df: DataFrame,
    col: str,
    ranks: Sequence[int],
    max_distinct: int = DEFAULT_MAX_DISTINCT,
    accuracy: int = DEFAULT_ACCURACY,
) -> list[float]:
    """Exact non-null values of ``col`` at 0-based ``ranks`` in ascending order."""
    values = _persisted(df, col)
    try:
        found = _find_ranks(values, [(k,) for k in ranks], *_count_values(values), max_distinct, accuracy) if ranks else {}
    finally:
        values.unpersist()
    return [found[k] for k in ranks]


def exact_quantiles(
    df: DataFrame,
    col: str,
    probs: Sequence[float],
    max_distinct: int = DEFAULT_MAX_DISTINCT,
    accuracy: int = DEFAULT_ACCURACY,
) -> QuantileResult:
    """Exact linear-interpolation quantiles of the non-null values of ``col``.

    Returns None for every probability when there are no values.
    """
    values = _persisted(df, col)
    try:
        n, distinct = _count_values(values)
        if n == 0:
            return QuantileResult([None] * len(probs), 0)

        plan = []
        for p in probs:
            r = float(p) * (n - 1)
            k = int(math.floor(r))
            frac = r - k
            plan.append((k, min(k + 1, n - 1), frac))
        found = _find_ranks(values, [(k, k1) for k, k1, _ in plan], n, distinct, max_distinct, accuracy)
    finally:
        values.unpersist()

    out: list[float | None] = []
    for k, k1, frac in plan:
        low = found[k]
        out.append(low + frac * (found[k1] - low) if frac else low)
    return QuantileResult(out, n)


def approx_quantiles(
    df: DataFrame, col: str, probs: Sequence[float], accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """One row: ``percentile_approx`` values for ``probs`` (as ``q``) and the exact count ``n``.

    Each value is present in the column, and its rank is within about
    ``n / accuracy`` of the target rank. The sketch has a bounded size, so the
    merge stays cheap at any scale.
    """
    return df.agg(
        F.percentile_approx(F.col(col).cast("double"), list(probs), accuracy).alias("q"),
        F.count(F.col(col)).alias("n"),
    )
