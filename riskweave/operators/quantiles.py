"""Exact quantiles without merging every distinct value into one task.

Spark's ``percentile`` is exact but keeps every distinct value of a group in one
buffer.  Two ways avoid that:

* :func:`exact_quantiles`, for whole columns, picks pivots near each wanted rank with
  ``percentile_approx`` and counts the values below, at and between them.  Either a pivot
  holds the rank, or the search goes on between two pivots, without them.  Every pass
  leaves fewer values, so it ends.  Counts, pivots and at most a few thousand values
  between two pivots reach the driver.
* :func:`grouped_quantiles`, for any number of groups, sorts the value counts over all
  partitions and adds up counts within each partition.

Quantiles use linear interpolation between closest ranks: position ``q * (n - 1)``
(0-based) in the sorted present values.  Null and NaN are not present values.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.columns import measure
from riskweave.session import ensure_checkpoint_dir

#: Relative rank error asked of ``percentile_approx``.
ACCURACY = 10_000
#: Values between two pivots that are fetched rather than searched further.
FETCHED = 10_000
#: Pivots counted in one scan, with two counts each: Spark compiles steps of up to 100 columns (``spark.sql.codegen.maxFields``).
PIVOTS_PER_SCAN = 50
#: Ranks at which the values between two pivots are sampled for the next ones.
_STEPS = 1000
_GRID = [i / _STEPS for i in range(_STEPS + 1)]


@dataclass
class _Rank:
    """A wanted rank; once counted, its value lies strictly between ``low`` and ``high``, where given."""

    column: int
    rank: int
    pivots: list[float]
    low: float | None = None
    high: float | None = None
    value: float | None = None
    before: int = 0  #: values up to ``low``
    inside: int = 0  #: values between ``low`` and ``high``

    @property
    def interval(self) -> tuple[int, float | None, float | None]:
        return self.column, self.low, self.high


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                    accuracy: int = ACCURACY, extra: dict | None = None,
                    ) -> dict[str, tuple[int, list[float | None]]]:
    """Exact interpolated quantiles of whole ``columns``.

    Returns ``{column: (count, [quantile per prob])}`` where ``count`` is the number of
    present values; quantiles are None when it is 0.  ``extra`` maps names to aggregate
    expressions over the cleaned columns (``_v0``, ``_v1``, ... in column order) that the
    first pass computes too; their values replace them in ``extra``.
    """
    values = df.select(*[measure(c).alias(f"_v{i}") for i, c in enumerate(columns)])
    margin = 4.0 / accuracy
    near = [min(1.0, max(0.0, q + s * margin)) for q in probs for s in (-1, 1)]
    extra = {} if extra is None else extra
    aggs = [a for i in range(len(columns)) for a in (
        F.count(f"_v{i}").alias(f"n{i}"), F.percentile_approx(f"_v{i}", near, accuracy).alias(f"p{i}"))]
    first = values.agg(F.count(F.lit(1)), *aggs, *[e.alias(f"extra_{k}") for k, e in extra.items()]).first()
    extra.update({k: first[f"extra_{k}"] for k in extra})

    # A quantile lies between the values of two ranks, which mostly share their pivots.
    ranks: dict[tuple[int, int], _Rank] = {}
    for i in range(len(columns)):
        for k, q in enumerate(probs if first[f"n{i}"] else ()):
            lower = math.floor(q * (first[f"n{i}"] - 1))
            for rank in (lower, min(lower + 1, first[f"n{i}"] - 1)):
                ranks.setdefault((i, rank), _Rank(i, rank, [])).pivots += first[f"p{i}"][2 * k:2 * k + 2]
    pending = [*ranks.values()]
    while pending:
        counts = _count(values, pending)
        for r in pending:
            _advance(r, counts[r.column], first[f"n{r.column}"])
        pending = [r for r in pending if r.value is None]
        _fetch(values, [r for r in pending if r.inside <= FETCHED])
        pending = [r for r in pending if r.value is None]
        _sample(values, pending, accuracy)

    def quantile(i: int, n: int, q: float) -> float:
        lower = math.floor(q * (n - 1))
        value, following = ranks[i, lower].value, ranks[i, min(lower + 1, n - 1)].value
        return value if following == value else value + (following - value) * (q * (n - 1) - lower)

    return {c: (n, [quantile(i, n, q) if n else None for q in probs])
            for i, c in enumerate(columns) for n in (first[f"n{i}"],)}


def _count(values: DataFrame, pending: list[_Rank]) -> dict[int, list[tuple[float, int, int]]]:
    """Per column its pivots in order, each with the number of values below it and up to it."""
    pivots = sorted({(r.column, p) for r in pending for p in (*r.pivots, r.low, r.high) if p is not None})
    scans = []
    for start in range(0, len(pivots), PIVOTS_PER_SCAN):
        parts = [F.count_if(x) for c, p in pivots[start:start + PIVOTS_PER_SCAN]
                 for x in (F.col(f"_v{c}") < p, F.col(f"_v{c}") <= p)]
        scans.append(values.agg(F.array(*parts).alias("counts")).select(F.lit(start).alias("start"), "counts"))
    found = [n for row in sorted(reduce(DataFrame.unionAll, scans).collect()) for n in row["counts"]]
    counts = defaultdict(list)
    for (column, pivot), below, upto in zip(pivots, found[::2], found[1::2]):
        counts[column].append((pivot, below, upto))
    return counts


def _advance(r: _Rank, counts: list[tuple[float, int, int]], n: int) -> None:
    """Read the rank's value off the counts, or go on within the interval that holds it."""
    for pivot, below, upto in (*counts, (None, n, n)):
        if r.rank < below:
            r.high, r.inside = pivot, below - r.before
            return
        if r.rank < upto:
            r.value = pivot
            return
        r.low, r.before = pivot, upto


def _between(values: DataFrame, ranks: list[_Rank]) -> DataFrame:
    """The values in the intervals of the ranks, each interval named by its ``column``, ``low`` and ``high``; in one scan."""
    inside, found = [], []
    for column, low, high in {r.interval for r in ranks}:
        v = F.col(f"_v{column}")
        inside.append(v.isNotNull() & (F.lit(True) if low is None else v > low) & (F.lit(True) if high is None else v < high))
        names = [F.lit(x).cast(kind).alias(name) for x, kind, name in
                 ((column, "int", "column"), (low, "double", "low"), (high, "double", "high"))]
        found.append(F.when(inside[-1], F.struct(*names, v.alias("v"))))
    return values.where(reduce(or_, inside)).select(F.inline(F.array_compact(F.array(*found))))


def _fetch(values: DataFrame, ranks: list[_Rank]) -> None:
    """Settle ranks whose intervals hold few values by looking at these."""
    found = defaultdict(list)
    for *interval, v in _between(values, ranks).collect() if ranks else ():
        found[tuple(interval)].append(v)
    for inside in found.values():
        inside.sort()
    for r in ranks:
        r.value = found[r.interval][r.rank - r.before]


def _sample(values: DataFrame, ranks: list[_Rank], accuracy: int) -> None:
    """Choose new pivots close to each rank within its interval."""
    if not ranks:
        return
    grid = F.percentile_approx("v", _GRID, accuracy)
    samples = {tuple(interval): sample
               for *interval, sample in _between(values, ranks).groupBy("column", "low", "high").agg(grid).collect()}
    for r in ranks:
        step = (r.rank - r.before + 1) * _STEPS // r.inside
        r.pivots = sorted({samples[r.interval][min(_STEPS, max(0, step + d))] for d in (-1, 0, 1, 2)})


def grouped_quantiles(df: DataFrame, column: str, probs: Sequence[float], groups: Sequence[str]) -> DataFrame:
    """Exact interpolated quantiles of ``column`` per group, as the array ``quantiles``.

    Groups without a present value are left out; a null key is a group of its own.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = [f"_g{i}" for i in range(len(groups))]
    # Written once, so that a lost executor cannot deal the values to other partitions.
    counts = (df.select(*[F.col(g).alias(k) for g, k in zip(groups, keys)], measure(column).alias("v"))
              .where("v IS NOT NULL").groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("rows"))
              .repartitionByRange(*keys, "v").withColumn("part", F.spark_partition_id()).checkpoint())
    parts = counts.groupBy(*keys, "part").agg(F.sum("rows").alias("part_rows"))
    group = Window.partitionBy(*keys)
    parts = parts.select(*[F.col(k).alias(f"{k}p") for k in keys], F.col("part").alias("p"),
                         F.sum("part_rows").over(group).alias("n"),
                         (F.sum("part_rows").over(group.orderBy("part")) - F.col("part_rows")).alias("before"))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"{k}p")) for k in keys], F.col("part") == F.col("p"))
    upto = F.col("before") + F.sum("rows").over(Window.partitionBy(*keys, "part").orderBy("v"))
    ranked = counts.join(parts, same).withColumn("upto", upto)
    ends = []
    for i, q in enumerate(probs):
        place = F.lit(float(q)) * (F.col("n") - 1)
        ends += [F.min(F.when(F.col("upto") > F.floor(place), F.col("v"))).alias(f"lo{i}"),
                 F.min(F.when(F.col("upto") > F.ceil(place), F.col("v"))).alias(f"hi{i}")]
    found = ranked.groupBy(*keys, "n").agg(*ends)
    quantiles = []
    for i, q in enumerate(probs):
        place, lo, hi = F.lit(float(q)) * (F.col("n") - 1), F.col(f"lo{i}"), F.col(f"hi{i}")
        quantiles.append(F.when(lo == hi, lo).otherwise(lo + (hi - lo) * (place - F.floor(place))))
    return found.select(*[F.col(k).alias(g) for g, k in zip(groups, keys)], F.array(*quantiles).alias("quantiles"))
