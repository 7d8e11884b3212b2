"""Column expressions used across the analyses; all are built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """First name, a space, last name; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def paid_amount(price: str | Column = "unit_price", quantity: str | Column = "quantity") -> Column:
    """Money of a line: price times quantity (returns have a negative quantity)."""
    return _col(price) * _col(quantity)


def rounded_ratio(numerator: str | Column, denominator: str | Column, places: int,
                  numerator_scale: int = 2, denominator_scale: int = 0) -> Column:
    """numerator / denominator rounded half away from zero to ``places``; NULL on zero.

    The operands are narrowed to ``decimal(20, scale)`` before dividing, which
    leaves the exact quotient about twenty fractional digits, so the final rounding
    is exact for any realistic count or sum. The result is ``decimal(38, places)``.
    """
    num = _col(numerator).cast(T.DecimalType(20, numerator_scale))
    den = _col(denominator).cast(T.DecimalType(20, denominator_scale))
    return F.round(F.try_divide(num, den), places).cast(T.DecimalType(38, places))


def days_between(start: str | Column, end: str | Column) -> Column:
    """Calendar days from start to end, time of day ignored."""
    return F.datediff(_col(end).cast("date"), _col(start).cast("date"))


def whole_months(start: str | Column, end: str | Column) -> Column:
    """Whole months from start to end: calendar months between them, less one when
    the end's day of month and time of day fall before the start's (so 31 January
    to 28 February is 0 months, and 1 January 10:00 to 1 February 09:00 too)."""
    s, e = _col(start), _col(end)
    months = (F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)
    pattern = "ddHHmmssSSSSSS"
    early = F.date_format(e, pattern) < F.date_format(s, pattern)
    return (months - F.when(early, 1).otherwise(0)).cast("int")


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(_col(ts).cast("date"), "month")


def day_of(ts: str | Column) -> Column:
    """Calendar date of a timestamp."""
    return _col(ts).cast("date")
