"""Business measures as Spark column expressions.

Money is summed as a decimal, so a total does not depend on the order in
which partitions are combined, and rounded half up (away from zero at .5)
before it is returned as a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Exact carrier for amounts: 12 integer digits and 8 decimals cover any price
# read from a two-decimal export, and sums widen to 30 digits.
MONEY = DecimalType(20, 8)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """An amount as an exact decimal."""
    return _col(c).cast(MONEY)


def exact_sum(c: Column | str) -> Column:
    """Decimal sum of an amount column (null over no rows)."""
    return F.sum(money(c))


def half_up(c: Column, scale: int) -> Column:
    """Round half up to ``scale`` decimals and return a double."""
    return F.round(c, scale).cast("double")


def round_mean(c: Column | str, scale: int) -> Column:
    """Mean of the non-null values, rounded half up; null when there are none."""
    return half_up(F.avg(_col(c)), scale)


def percent(part: Column, whole: Column, scale: int) -> Column:
    """100 * part / whole rounded half up; null when ``whole`` is zero or null.

    The product is taken before the division so that a value such as 12.5 or
    3.125 is represented exactly before rounding.
    """
    return F.when(whole != 0, half_up(F.lit(100.0) * part / whole, scale))


def exact_percent(part: Column, whole: Column, scale: int) -> Column:
    """100 * part / whole of two decimals, rounded half up once; null when ``whole`` is zero or null.

    A decimal division keeps six digits and would round a first time, so the
    quotient is found from the remainder instead.
    """
    part, whole = part.cast("decimal(28,8)"), whole.cast("decimal(28,8)")
    doubled = F.abs(part) * F.lit(2 * 100 * 10 ** scale) + F.abs(whole)
    divisor = F.abs(whole) * F.lit(2)
    steps = ((doubled - doubled % divisor) / divisor).cast("double")
    sign = F.when((part < 0) != (whole < 0), -1.0).otherwise(1.0)
    return F.when(whole != 0, sign * steps / F.lit(float(10 ** scale)) + 0.0)


def lead_days(purchased: Column | str = "order_purchase_timestamp",
              delivered: Column | str = "order_delivered_customer_date") -> Column:
    """Calendar days from the purchase date to the delivery date."""
    return F.datediff(F.to_date(_col(delivered)), F.to_date(_col(purchased)))


def is_late(delivered: Column | str = "order_delivered_customer_date",
            promised: Column | str = "order_estimated_delivery_date") -> Column:
    """True when delivered strictly after the promised time; an unknown promise is on time."""
    return F.coalesce(_col(delivered) > _col(promised), F.lit(False))


def month_start(ts: Column | str = "order_purchase_timestamp") -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def month_text(ts: Column | str = "order_purchase_timestamp") -> Column:
    """Year and month of a timestamp as 'yyyy-MM' text."""
    return F.date_format(_col(ts), "yyyy-MM")


# An integer written in text: optional spaces, an optional sign and ASCII digits.
_INTEGER_TEXT = r"\A *([+-]?[0-9]+) *\z"


def lenient_int(text: Column | str) -> Column:
    """The 32-bit integer a text spells, else null ('4.0', words and dates give null)."""
    digits = F.regexp_extract(_col(text), _INTEGER_TEXT, 1)
    return F.when(_col(text).rlike(_INTEGER_TEXT), digits.try_cast("int"))
