"""Null-safe numeric helpers.

Spark 4 runs with ANSI mode on, where a plain division by zero fails the whole
job. Every ratio here is guarded so that an undefined value is NULL instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F



def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c: Column | str) -> Column:
    """The value as a double, with NaN turned into NULL."""
    return F.nanvl(_col(c).cast("double"), F.lit(None).cast("double"))


def is_usable(c: Column | str) -> Column:
    """True when the value is neither NULL nor NaN."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x.cast("double"))


def is_finite(c: Column | str) -> Column:
    """True when the value is a number other than NaN and the infinities."""
    return F.coalesce(F.abs(_col(c).cast("double")) < F.lit(float("inf")), F.lit(False))


def all_usable(cols) -> Column:
    """True when every listed column is neither NULL nor NaN."""
    return reduce(lambda a, b: a & b, [is_usable(c) for c in cols])


def guarded_ratio(num: Column, den: Column) -> Column:
    """``num / den``, or NULL when the denominator is zero or NULL."""
    return F.when(den != 0, num / den)


def pearson_from_moments(sxy: Column, sxx: Column, syy: Column) -> Column:
    """Pearson's r from centred co-moments, NULL when a side has no variance.

    The value is clipped to [-1, 1] to absorb rounding.
    """
    clipped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), sxy / F.sqrt(sxx * syy)))
    return F.when((sxx > 0) & (syy > 0), clipped)


def round_as_printed(c: Column | str, digits: int, ties_to_even: bool = True) -> Column:
    """Round a value from -1 to 1 to at most 4 ``digits`` as printing it does.

    The exact binary value decides, not its shortest decimal text: 0.015 is
    stored just below and gives 0.01. A value exactly halfway goes to the even
    digit, or away from zero without ``ties_to_even``. Spark's own rounding works on the decimal text. The value is split
    into a short leading part and a rest, so that both scale without error.
    """
    x, scale = F.abs(_col(c)), 10**digits
    head = F.floor(x * 2**27) / F.lit(2.0**27)
    below = F.floor(x * scale).cast("double")
    beyond_half = (head * (2 * scale) - (below * 2 + 1)) + (x - head) * (2 * scale)
    up = (beyond_half > 0) | ((beyond_half == 0) & ((below % 2 == 1) | F.lit(not ties_to_even)))
    size = (below + up.cast("int")) / F.lit(float(scale))
    return F.when((_col(c) < 0) & (size > 0), -size).otherwise(size)
