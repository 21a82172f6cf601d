"""Monetary aggregations that do not depend on row order.

Amounts are converted to whole cents before summing. Cents are stored as doubles: whole numbers
add exactly up to 2**53 (90 trillion in currency), and an extreme amount from a faulty source only
reduces precision in its own group instead of failing the job with an overflow.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, rint, try_divide, when


def to_cents(amount: Column) -> Column:
    """Convert an amount to whole cents, rounding half away from zero."""
    cents = rint(amount * 100)
    # Decimal rounding is slow, so apply it only to amounts with fractional cents.
    return when(cents / 100 == amount, cents).otherwise(rint(F.round(amount, 2) * 100))


def money_sum(amount: Column) -> Column:
    """Sum the amounts after rounding each to the cent. Return null if none are non-null."""
    return F.sum(to_cents(amount)) / 100


def money_mean(amount: Column) -> Column:
    """Average the non-null amounts to the nearest cent, rounding half away from zero."""
    return F.round(try_divide(F.sum(to_cents(amount)), count(amount))) / 100
