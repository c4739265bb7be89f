"""Date helpers: strict purchase-date parsing and the April fiscal calendar."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted purchase-date texts: a day, or a day with a time to the second.
_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_DAY_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_purchase_day(text: Column | str) -> Column:
    """The purchase day of a text that is exactly ``yyyy-MM-dd HH:mm:ss`` or
    ``yyyy-MM-dd`` and names a real date and time; null otherwise."""
    t = F.col(text) if isinstance(text, str) else text
    with_time = F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss"))
    day_only = F.try_to_timestamp(t, F.lit("yyyy-MM-dd"))
    return (F.when(t.rlike(_DAY_TIME), F.to_date(with_time))
             .when(t.rlike(_DAY), F.to_date(day_only)))


def fiscal_year(day: Column) -> Column:
    """Fiscal year starting in April, named for the calendar year it starts in."""
    return F.year(F.add_months(day, -3))


def fiscal_quarter(day: Column) -> Column:
    """Fiscal quarter: April to June is 1, January to March is 4."""
    return F.quarter(F.add_months(day, -3))
