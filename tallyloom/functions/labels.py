"""Share and percentage expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def share(count: Column | str, base: Column | str) -> Column:
    """count / base as an unrounded double, 0.0 unless base is positive.

    Guarded with `when` because ANSI mode raises on division by zero and
    `try_divide` would give NULL rather than 0.0.
    """
    count = F.col(count) if isinstance(count, str) else count
    base = F.col(base) if isinstance(base, str) else base
    return F.when(base > 0, count.cast("double") / base.cast("double")).otherwise(F.lit(0.0))


def percent_label(ratio: Column | str) -> Column:
    """'12.5%': the exact binary value of ratio * 100 rounded to one decimal, halves up.

    Exact ties at one decimal only occur when v is a multiple of 0.25 (the
    only decimals ending in 5 that a double holds exactly); `round` is exact
    there. Elsewhere `format_number` rounds the exact binary value, where
    half-even and half-up agree.
    """
    ratio = F.col(ratio) if isinstance(ratio, str) else ratio
    v = ratio.cast("double") * F.lit(100.0)
    exact_tie = F.pmod(v * F.lit(4.0), F.lit(1.0)) == 0
    return F.concat(F.format_number(F.when(exact_tie, F.round(v, 1)).otherwise(v), 1), F.lit("%"))


def percent_label_whole(ratio: Column | str) -> Column:
    """'13%': ratio * 100 rounded to a whole number, halves up."""
    ratio = F.col(ratio) if isinstance(ratio, str) else ratio
    v = ratio.cast("double") * F.lit(100.0)
    return F.concat(F.round(v, 0).cast("bigint").cast("string"), F.lit("%"))


def padded_peak(peak: Column | str, headroom: float = 1.08) -> Column:
    """Chart ceiling: 1.0 for a zero peak, else min(1, headroom * peak)."""
    peak = F.col(peak) if isinstance(peak, str) else peak
    return F.when(peak == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), peak * F.lit(headroom)))
