"""The sales fact: measures of accepted lines with resolved dimension keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.operators.dimensions import date_id_of
from shelfmart.operators.staging import CALENDAR_START, with_profit_margin

# A range table up to this many rows is broadcast; larger ones are joined by
# bucket number instead.
MAX_BROADCAST_RANGES = 10_000


def assign_range(lines: DataFrame, value_col: str, ranges: DataFrame,
                 id_col: str = "profit_range_id", name_col: str | None = "range_name",
                 low_col: str = "min_profit", high_col: str = "max_profit",
                 max_broadcast_rows: int = MAX_BROADCAST_RANGES) -> DataFrame:
    """Add the id (and name) of the range with ``low <= value < high``.

    Ranges must not overlap; a value in no range gets nulls.  A small range
    table (its row count is checked first) is broadcast for a nested-loop
    range join.  Beyond the limit, ranges are cut into equal-width buckets and
    joined on the bucket number, so the join stays a shuffle equi-join.
    """
    keep = [id_col] + ([name_col] if name_col else [])
    r = ranges.select(*keep, F.col(low_col).alias("_lo"), F.col(high_col).alias("_hi"))
    v = F.col(value_col)
    n_ranges = r.limit(max_broadcast_rows + 1).count()
    if n_ranges <= max_broadcast_rows:
        joined = lines.join(F.broadcast(r), (v >= F.col("_lo")) & (v < F.col("_hi")), "left")
        return joined.drop("_lo", "_hi")
    span = r.agg(F.min("_lo").cast("double"), F.max("_hi").cast("double")).first()
    width = max((span[1] - span[0]) / n_ranges, 1e-9)
    origin = span[0]

    def bucket(c):
        return F.floor((c.cast("double") - F.lit(origin)) / F.lit(width)).cast("long")

    spread = r.withColumn("_b", F.explode(F.sequence(bucket(F.col("_lo")), bucket(F.col("_hi")))))
    keyed = lines.withColumn("_b", bucket(v))
    cond = (keyed["_b"] == spread["_b"]) & (v >= spread["_lo"]) & (v < spread["_hi"])
    return keyed.join(spread, cond, "left").drop("_lo", "_hi", "_b")


def fact_sales(lines: DataFrame, dim_book: DataFrame, dim_customer: DataFrame,
               dim_category: DataFrame, dim_location: DataFrame, ranges: DataFrame,
               calendar_start: dt.date = CALENDAR_START) -> DataFrame:
    """One fact row per accepted line.

    ``date_id`` follows from the day; the other keys are equi-joins on the
    natural keys.  The dimensions are written tables, so the planner sees
    their sizes: small ones are broadcast, large ones (books, customers) are
    shuffle-joined, with adaptive execution splitting a heavily sold key.
    ``sale_id`` is the staging id, unique by the input's promise.
    """
    with_margin = with_profit_margin(lines)
    keyed = (with_margin
             .join(dim_book.select("title", "book_id"), "title")
             .join(dim_customer.select("customer_code", "customer_id"), "customer_code")
             .join(dim_category.select(F.col("category_name").alias("category"), "category_id"),
                   "category")
             .join(dim_location.select(F.col("city").alias("ship_city"),
                                       F.col("state").alias("ship_state"), "location_id"),
                   ["ship_city", "ship_state"]))
    banded = assign_range(keyed, "profit", ranges, name_col=None)
    return banded.select(
        F.col("id").alias("source_id"),
        F.col("id").alias("sale_id"),
        date_id_of("purchase_date", calendar_start).alias("date_id"),
        "book_id", "customer_id", "category_id", "location_id", "profit_range_id",
        "quantity", "item_price", "total_amount", "profit", "profit_margin", "purchase_date")
