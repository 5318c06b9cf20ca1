"""Numeric feature expressions.

The order of the feature steps matters: growth and margin are computed on
raw values with their NULLs; only then are values filled, logged and
scrubbed.  Filling first would give different growth figures.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; other values are unchanged."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def non_finite_to_null(c: Column | str) -> Column:
    """NaN, +infinity and -infinity become NULL."""
    x = _col(c)
    return F.when(F.abs(x) < _INF, x)


def finite_or_zero(c: Column | str) -> Column:
    """NULL, NaN and +/-infinity become 0.0 (NaN compares above every number in Spark)."""
    x = _col(c)
    return F.when(F.abs(x) < _INF, x.cast("double")).otherwise(F.lit(0.0))


def growth_pct(current: Column, previous: Column) -> Column:
    """(x / p - 1) * 100; 0 when either is NULL or p is 0.  A negative p flips the sign."""
    ratio = F.try_divide(current, F.when(previous != 0, previous))
    return F.coalesce((ratio - 1.0) * 100.0, F.lit(0.0))


def margin_pct(result: Column | str, revenue: Column | str) -> Column:
    """result / revenue * 100; 0 when either is NULL or revenue is 0."""
    rev = _col(revenue)
    return F.coalesce(F.try_divide(_col(result), F.when(rev != 0, rev)) * 100.0, F.lit(0.0))


def signed_log(c: Column | str) -> Column:
    """sign(x) * ln(1 + |x|) with NULL taken as 0."""
    x = F.coalesce(_col(c), F.lit(0.0))
    return F.signum(x) * F.log1p(F.abs(x))


def round_half_away(c: Column | str, digits: int = 0) -> Column:
    """Round half away from zero (Spark's ``round`` is HALF_UP)."""
    return F.round(_col(c), digits)


def ranking_score(c: Column | str) -> Column:
    """A fixed test score: the value rounded to a whole number, non-finite as 0, so ties occur."""
    return round_half_away(finite_or_zero(c), 0)
