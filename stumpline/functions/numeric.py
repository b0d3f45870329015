"""Numeric column rules: overs notation, phases of play and guarded arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def coalesce_zero(col, dtype: str | None = None) -> Column:
    """Null becomes 0 (cast to ``dtype`` when given)."""
    out = F.coalesce(_c(col), F.lit(0))
    return out.cast(dtype) if dtype else out


def overs_to_balls(overs) -> Column:
    """Legal balls of an overs figure in notation: 3.2 means 3 overs and 2 balls (20).

    Whole overs times six plus the first decimal digit, rounded half-to-even so that
    binary fractions such as 0.2000000000000002 read as 2.  Null stays null.
    """
    o = _c(overs)
    whole = F.floor(o)
    return (whole * 6 + F.bround((o - whole) * 10, 0)).cast("int")


def over_phase(over_num) -> Column:
    """``powerplay`` up to over 10, ``middle`` to over 30, ``death`` after; null stays null."""
    o = _c(over_num)
    return (F.when(o.isNull(), F.lit(None).cast("string"))
            .when(o <= 10, F.lit("powerplay"))
            .when(o <= 30, F.lit("middle"))
            .otherwise(F.lit("death")))


def safe_div(num, den, default=0.0) -> Column:
    """``num / den`` as a double, or ``default`` when the divisor is 0 or null."""
    n, d = _c(num), _c(den)
    return F.when((d.isNull()) | (d == 0), F.lit(default).cast("double")).otherwise(
        n.cast("double") / d.cast("double"))
