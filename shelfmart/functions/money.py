"""Money helpers: cents as decimals and the profit margin."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_cents(amount: Column | str, precision: int) -> Column:
    """A floating-point amount as ``decimal(precision, 2)``, rounded half up
    to cents; null when it is null, not finite or too large."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return a.try_cast(f"decimal({precision},2)")


def margin_percent(profit: Column, total: Column) -> Column:
    """Profit over total times 100, exact in decimals, rounded half to even to
    two places.  Null when a value is null, the total is 0, or the absolute
    margin is 1000 or more (it would not fit ``decimal(5,2)``)."""
    ratio = F.try_divide(profit * F.lit(100), total)
    rounded = F.bround(ratio, 2)
    return F.when(F.abs(rounded) < 1000, rounded).cast("decimal(5,2)")
