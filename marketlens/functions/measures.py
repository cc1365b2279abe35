"""Exact rounded ratios and means over decimals.

Reported money, means and percentages have two places, rounded half away
from zero on the exact value.  Spark's decimal division keeps a limited
number of fractional digits, and ``avg`` rounds to a fixed scale first, so
both can land on the wrong side of a half cent on large inputs.  Here the
quotient is formed with integer arithmetic on whole hundredths instead:

    round(A / B, 2) = sign(A·B) · floor((200·|A| + |B|) / (2·|B|)) / 100

where A and B are the operands scaled to whole hundredths.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RESULT_TYPE = "decimal(22,2)"
_WHOLE = "decimal(38,0)"


def _hundredths(c: Column) -> Column:
    """An operand with at most two places as a whole number of hundredths."""
    return (c.cast("decimal(36,2)") * F.lit(100)).cast(_WHOLE)


def _floor_div(num: Column, den: Column) -> Column:
    """Exact floor(num / den) for whole non-negative num and positive den."""
    return ((num - F.pmod(num, den)) / den).cast(_WHOLE)


def ratio2(num: Column, den: Column) -> Column:
    """num / den rounded to 2 places, half away from zero; NULL if den is 0.

    Both operands must have at most two decimal places (counts, sums of
    money, sums of whole days).
    """
    a = _hundredths(num)
    b = _hundredths(den)
    magnitude = _floor_div(F.abs(a) * 200 + F.abs(b), F.abs(b) * 2)
    negative = (a < 0) != (b < 0)
    signed = F.when(negative, -magnitude).otherwise(magnitude)
    return F.when(b != 0, (signed / 100).cast(RESULT_TYPE))


def pct2(part: Column, whole: Column) -> Column:
    """100 × part / whole, two places, half away from zero."""
    return ratio2(part * 100, whole)


def mean2(x: Column) -> Column:
    """Mean of the non-NULL values of x, two places, exact; NULL if none.

    An aggregate expression: use it inside ``agg``.
    """
    return ratio2(F.sum(x), F.count(x))


def money2(x: Column) -> Column:
    """A decimal with two places in the reported money type."""
    return x.cast(RESULT_TYPE)


def count_where(pred: Column) -> Column:
    """Number of rows where ``pred`` is true (0 on empty input)."""
    return F.count(F.when(pred, F.lit(1)))
