"""Forecast the units that each title sells in a coming quarter."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Weight of a quarter relative to the one after it, and the quarters over which sales are spread at least.
DECAY = 0.9
LEAST_QUARTERS = 4


def title_demand(lines: DataFrame, first_day: dt.date, decay: float = DECAY, least_quarters: int = LEAST_QUARTERS) -> DataFrame:
    """Forecast for the three months from ``first_day``, the first of a month, from earlier ``lines`` alone.

    Most titles sell a few units a quarter, so last year's figure is mostly chance.  The
    forecast is the mean of all quarters since the title's first sale, in which each quarter counts
    ``decay`` times as much as the one after it.  A title on sale for less than ``least_quarters``
    counts as if it had sold nothing before, as one early sale says little.

    ``lines`` has ``title``, ``purchase_date`` and ``quantity``.  Returns one row for each title sold before
    ``first_day``, with ``forecast_units``, the ``actual_units`` of those months and the
    ``last_year_units`` of the same months a year before.  All sums are built in one aggregation by title.
    """
    if first_day.day != 1:
        raise ValueError(f"a quarter starts on the first of a month, not on {first_day}")
    months_before = first_day.year * 12 + first_day.month - F.year("purchase_date") * 12 - F.month("purchase_date")
    # 0 for the three months before the first day, 1 for those before them; -1 for the forecast months.
    quarter = F.floor((months_before - 1) / 3)
    past, units = F.col("quarter") >= 0, F.col("quantity").cast("long")

    def units_of(number: int):
        return F.sum(F.when(F.col("quarter") == number, units).otherwise(0))

    sums = lines.select("title", "quantity", quarter.alias("quarter")).where("quarter >= -1").groupBy("title").agg(
        F.sum(F.when(past, units * F.pow(F.lit(decay), "quarter"))).alias("weighted"),
        (F.max(F.when(past, F.col("quarter"))) + 1).alias("quarters"),
        units_of(-1).alias("actual_units"), units_of(3).alias("last_year_units"))
    weights = (1 - F.pow(F.lit(decay), F.greatest("quarters", F.lit(least_quarters)))) / (1 - decay)
    return sums.where("quarters is not null").select(
        "title", F.round(F.col("weighted") / weights, 6).alias("forecast_units"), "actual_units", "last_year_units")
