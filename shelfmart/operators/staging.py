"""Staging: type the raw sales lines and decide which ones enter the warehouse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.dates import fiscal_quarter, fiscal_year, parse_purchase_day
from shelfmart.functions.money import margin_percent, to_cents
from shelfmart.functions.text import is_placeholder, strip_unicode_space
from shelfmart.session import materialize

CALENDAR_START = dt.date(2018, 1, 1)
CALENDAR_END = dt.date(2025, 12, 31)
MAX_TITLE_CHARS = 500

# Warehouse rules in report order; a line breaking none of them is accepted.
RULES = [
    "bad_date", "date_out_of_range", "missing_title", "title_too_long",
    "missing_customer", "bad_quantity", "bad_price", "bad_total", "bad_profit",
    "missing_category", "missing_city", "missing_state",
]

STAGED_COLUMNS = ["id", "purchase_date", "customer_code", "title", "quantity",
                  "item_price", "total_amount", "profit", "category",
                  "ship_city", "ship_state"]


def typed_lines(staging: DataFrame) -> DataFrame:
    """Typed staging lines: the purchase day, money in cents, text as given."""
    return staging.select(
        "id",
        parse_purchase_day("purchase_date").alias("purchase_date"),
        F.col("customer_id").alias("customer_code"),
        "title",
        "quantity",
        to_cents("item_price", 10).alias("item_price"),
        to_cents("total_amount", 12).alias("total_amount"),
        to_cents("profit", 10).alias("profit"),
        "category", "ship_city", "ship_state",
    )


def rule_checks(start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> dict[str, Column]:
    """Each rule as a boolean column over :func:`typed_lines` output."""
    day = F.col("purchase_date")
    return {
        "bad_date": day.isNull(),
        "date_out_of_range": day.isNotNull() & ((day < F.lit(start)) | (day > F.lit(end))),
        "missing_title": is_placeholder(strip_unicode_space("title")),
        "title_too_long": F.coalesce(F.length("title") > MAX_TITLE_CHARS, F.lit(False)),
        "missing_customer": F.col("customer_code").isNull(),
        "bad_quantity": F.coalesce(F.col("quantity") < 1, F.lit(True)),
        "bad_price": F.coalesce(F.col("item_price") < 0, F.lit(True)),
        "bad_total": F.coalesce(F.col("total_amount") < 0, F.lit(True)),
        "bad_profit": F.coalesce(F.col("profit") < 0, F.lit(True)),
        "missing_category": F.col("category").isNull(),
        "missing_city": F.col("ship_city").isNull(),
        "missing_state": F.col("ship_state").isNull(),
    }


def stage_sales(staging: DataFrame, start: dt.date = CALENDAR_START,
                end: dt.date = CALENDAR_END) -> DataFrame:
    """Every staging line typed, with ``reasons``: the broken rules in rule
    order, empty when the line is accepted.  One pass, no shuffle."""
    checks = rule_checks(start, end)
    none = F.array().cast("array<string>")
    # flatten of one- or zero-element arrays keeps the projection in
    # whole-stage code generation (a lambda filter would not).
    reasons = F.flatten(F.array(*[F.when(cond, F.array(F.lit(name))).otherwise(none)
                                  for name, cond in checks.items()]))
    return typed_lines(staging).withColumn("reasons", reasons)


def accepted_lines(staged: DataFrame) -> DataFrame:
    """Lines with no broken rule, without the ``reasons`` column."""
    return staged.where(F.size("reasons") == 0).drop("reasons")


def reject_rows(staged: DataFrame) -> DataFrame:
    """Quarantine rows: one per (id, broken rule)."""
    return (staged.where(F.size("reasons") > 0)
                  .select("id", F.explode("reasons").alias("rule")))


def with_profit_margin(lines: DataFrame) -> DataFrame:
    """Add ``profit_margin`` (decimal(5,2)) to typed lines."""
    return lines.withColumn("profit_margin", margin_percent(F.col("profit"), F.col("total_amount")))


def with_fiscal_period(lines: DataFrame, day_col: str = "purchase_date") -> DataFrame:
    """Add the April-based ``fiscal_year`` and ``fiscal_quarter`` of a day."""
    day = F.col(day_col)
    return lines.withColumns({"fiscal_year": fiscal_year(day), "fiscal_quarter": fiscal_quarter(day)})


def pending_lines(staging: DataFrame, loaded_ids: DataFrame) -> DataFrame:
    """Staging lines waiting for a load: ``processed`` not true and the id not
    among ``loaded_ids`` (a frame with column ``source_id``)."""
    waiting = staging.where(~F.coalesce(F.col("processed"), F.lit(False)))
    return waiting.join(loaded_ids.select(F.col("source_id").alias("id")), "id", "left_anti")


def duplicate_lines(staging: DataFrame, content_cols: list[str] | None = None) -> DataFrame:
    """Lines whose content repeats a line with a smaller id.

    Content is every column but ``id``, ``processed`` and ``created_at``, with
    nulls equal and 0.0 equal to -0.0.  Lines are grouped by content once, with
    equal lines combined before the shuffle.  Only groups of several lines are
    written; as the join reads that table, a group with many lines can be split.
    """
    cols = content_cols or [c for c in staging.columns if c not in ("id", "processed", "created_at")]
    keyed = staging.select("id", F.struct(*cols).alias("_content"))
    groups = materialize(keyed.groupBy("_content")
                              .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
                              .where(F.col("copies") > 1), "repeated-lines")
    return (keyed.join(groups, "_content").where(F.col("id") != F.col("first_id"))
                 .select("id", "first_id", "copies"))
