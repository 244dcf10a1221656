"""Scalar column expressions.

Everything here compiles to Spark built-ins, so it stays inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.schemas import EARTH_RADIUS_KM

MICROS_PER_DAY = 86400e6


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def days_between(start, end) -> Column:
    """Signed fractional days from ``start`` to ``end`` (exact to the microsecond).

    Works on naive timestamps, which reject a cast to double.
    """
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)) / F.lit(MICROS_PER_DAY)


def whole_days(start, end) -> Column:
    """Elapsed whole days, floored: minus one hour is -1 and 23 hours is 0."""
    return F.floor(days_between(start, end)).cast("bigint")


def safe_div(num, den) -> Column:
    """Division that gives NULL instead of failing on a zero divisor."""
    return F.try_divide(_c(num), _c(den))


def three_valued_equal(a, b) -> Column:
    """1.0 if both are known and equal, 0.0 if known and different, NULL otherwise."""
    a, b = _c(a), _c(b)
    return F.when(a.isNotNull() & b.isNotNull(), (a == b).cast("double"))


def haversine_km(lat1, lng1, lat2, lng2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance on a sphere; NULL when any coordinate is NULL."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dlat = p2 - p1
    dlng = F.radians(_c(lng2)) - F.radians(_c(lng1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    # Clamp rounding overshoot; ``least`` would turn a NULL into 1.
    a = F.when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(a))


def bias_corrected_skew(x) -> Column:
    """Adjusted Fisher-Pearson sample skewness; NULL below three values.

    Spark's ``skewness`` is the population moment ratio g1; the sample
    statistic is g1 * sqrt(n (n - 1)) / (n - 2).
    """
    x = _c(x)
    n = F.count(x).cast("double")
    g1 = F.skewness(x)
    return F.when(n >= 3, g1 * F.sqrt(n * (n - 1)) / (n - 2))


def right_closed_bucket(x, edges: Sequence[float]) -> Column:
    """1-based index of the right-closed interval holding ``x``.

    With edges e1 < ... < ek the buckets are (-inf, e1], (e1, e2], ...,
    (ek, inf): k + 1 buckets. NULL stays NULL.
    """
    x = _c(x)
    expr = F.lit(len(edges) + 1)
    for i in range(len(edges), 0, -1):
        expr = F.when(x <= F.lit(float(edges[i - 1])), F.lit(i)).otherwise(expr)
    return F.when(x.isNotNull(), expr)


def equal_width_bin(x, lo, hi, bins: int) -> Column:
    """1-based bin of ``x`` among ``bins`` equal-width bins from ``lo`` to ``hi``.

    Bin b holds edge(b - 1) <= x < edge(b) with edge(i) = lo + i (hi - lo) / bins,
    and the last bin also holds ``hi``. The first guess from the division is
    corrected against the reported edges, so a value on an edge always lands
    in the bin whose lower edge it equals.
    """
    x, lo, hi = _c(x), _c(lo), _c(hi)
    width = (hi - lo) / F.lit(float(bins))

    def edge(i):
        return lo + i.cast("double") * width

    guess = F.least(F.greatest(F.floor((x - lo) / width).cast("int") + 1, F.lit(1)), F.lit(bins))
    down = F.when((guess > 1) & (x < edge(guess - 1)), guess - 1).otherwise(guess)
    up = F.when((down < bins) & (x >= edge(down)), down + 1).otherwise(down)
    return up


def exact_sum(x, scale: int = 4) -> Column:
    """Sum of money amounts, exact and independent of row order, returned as double.

    A double sum depends on the order rows meet in, which varies with
    partitioning and shuffle timing. Amounts are rounded to ``scale``
    decimals (money has two) and summed as 64-bit integers inside generated
    code; totals up to about 9 x 10^14 are exact, and a larger total fails
    loudly under ANSI arithmetic instead of wrapping.
    """
    factor = float(10 ** scale)
    return (F.sum(F.round(_c(x) * F.lit(factor)).cast("long")) / F.lit(factor)).cast("double")


def exact_avg(x, scale: int = 12) -> Column:
    """Mean computed from an exact decimal sum, returned as double (see :func:`exact_sum`)."""
    return F.avg(_c(x).cast(f"decimal({4 + scale},{scale})")).cast("double")
