"""Numeric helpers: half-even rounding, null-safe division, exact means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_even(c: Column | str, places: int) -> Column:
    """Round a double half-even to ``places`` decimals, as rint(x * 10^n) / 10^n.

    Scaling in binary first matches the way analytic databases round floats;
    ``round``/``bround`` round the shortest decimal text instead.
    """
    scale = float(10 ** places)
    return F.rint(_col(c).cast("double") * F.lit(scale)) / F.lit(scale)


def div(num: Column | str, den: Column | str) -> Column:
    """num / den as a double, NULL when den is 0 or NULL (never raises under ANSI)."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def mean_exact(c: Column | str) -> Column:
    """Mean of an integer column: exact integer sum divided once by the count.

    Unlike ``avg`` (which sums in floating point), the result does not depend on
    partition order.
    """
    return div(F.sum(_col(c)), F.count(_col(c)))
