"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def measure(c: str | Column) -> Column:
    """A numeric measure as DOUBLE with NaN turned into null.

    Spark treats NaN as a value (it sorts above every number and ``NaN > 0.5``
    is true); payment data uses it for "missing", so every measure goes
    through this before it is aggregated, compared or scored.
    """
    return F.nanvl(_col(c).cast("double"), F.lit(None).cast("double"))


def present(c: str | Column) -> Column:
    """True when a measure is neither null nor NaN."""
    return measure(c).isNotNull()


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def date_from_parts(year: str | Column, month: str | Column, day: str | Column) -> Column:
    """A date from year, month and day columns; an impossible date raises under ANSI mode."""
    return F.make_date(_col(year), _col(month), _col(day))


def utc_hour(ts: str | Column) -> Column:
    """Hour of day, 0 to 23, of a timestamp in UTC."""
    micros_of_day = F.pmod(F.unix_micros(_col(ts)), F.lit(MICROS_PER_DAY))
    return F.floor(micros_of_day / F.lit(MICROS_PER_HOUR)).cast("int")


def hash_unit(key: str | Column, seed: int) -> Column:
    """A seeded pseudo-random number in [0, 1) that depends only on ``key``.

    The first 32 bits of ``md5('<seed>:<key>')``.  Unlike ``randomSplit`` it
    does not depend on partitioning or row order, so the same key lands on
    the same side of a split in every run and at every scale, and repeated
    deliveries of one record never straddle a split.
    """
    text = F.concat(F.lit(f"{seed}:"), _col(key).cast("string"))
    head = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
    return head / F.lit(float(1 << 32))


def linear_score(columns: Sequence[Column], weights: Sequence[float], intercept: float) -> Column:
    """``intercept + sum(weight_i * x_i)``; null when any input is null."""
    z = F.lit(float(intercept))
    for c, w in zip(columns, weights, strict=True):
        z = z + F.lit(float(w)) * c.cast("double")
    return z


def logistic_probability(columns: Sequence[Column], weights: Sequence[float],
                         intercept: float) -> Column:
    """``1 / (1 + exp(-(intercept + sum(weight_i * x_i))))``."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-linear_score(columns, weights, intercept)))
