"""Number parsing and exact money arithmetic as Column expressions.

Spreadsheet cells arrive as text.  A cell counts as a number only when it is a plain
decimal literal (optional sign, digits, optional fraction, optional exponent) once
surrounding spaces are removed: ``' 12.5 '`` and ``1.2000e+03`` parse, while ``-``,
``$1,200.00``, ``n/a``, ``NaN`` and ``12d`` do not.  Spark's own string-to-double cast
would accept the last two, so the pattern gates the cast.

Money is summed as whole cents in a ``bigint`` and turned back into dollars at the end,
which is exact, stays inside whole-stage code generation, and is cheaper than a wide
decimal sum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal literal: sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A whole count: optional sign, digits, and optionally a point followed only by zeros.
COUNT_PATTERN = r"^[+-]?[0-9]+(\.0*)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_amount(c: Column | str) -> Column:
    """Text cell -> double, NULL when the text is not a plain decimal literal."""
    text = F.trim(_col(c))
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_count(c: Column | str) -> Column:
    """Text cell -> bigint; ``12`` and ``12.0`` give 12, fractions and non-numbers give NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(COUNT_PATTERN), F.split_part(text, F.lit("."), F.lit(1)).try_cast("bigint"))


def cents(c: Column | str) -> Column:
    """Dollar amount (double) -> whole cents (bigint); NULL stays NULL."""
    return F.round(_col(c) * F.lit(100)).cast("bigint")


def cents_or_zero(c: Column | str) -> Column:
    """Whole cents of a dollar amount, 0 when NULL."""
    return F.coalesce(cents(c), F.lit(0).cast("bigint"))


def sum_cents(*columns: str | Column) -> Column:
    """Row-wise sum of several dollar columns in cents, NULL counted as 0."""
    total = F.lit(0).cast("bigint")
    for c in columns:
        total = total + cents_or_zero(c)
    return total


def sum_longs(*columns: str | Column) -> Column:
    """Row-wise sum of several count columns, NULL counted as 0."""
    total = F.lit(0).cast("bigint")
    for c in columns:
        total = total + F.coalesce(_col(c).cast("bigint"), F.lit(0).cast("bigint"))
    return total


def dollars(cents_col: Column | str) -> Column:
    """Whole cents (bigint) -> dollars (double)."""
    return _col(cents_col) / F.lit(100.0)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as double, NULL when the denominator is 0 or NULL."""
    den = _col(denominator)
    return F.when(den != 0, _col(numerator) / den)
