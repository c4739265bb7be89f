"""Dimension builders: calendar, category, location, book and customer.

Surrogate ids are dense, 1..n in ascending code-point order of the natural
key, assigned with :func:`shelfmart.operators.ordering.sequence_numbers` so
numbering never funnels through one task.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.functions.dates import fiscal_quarter, fiscal_year
from shelfmart.functions.text import strip_unicode_space
from shelfmart.operators.ordering import sequence_numbers
from shelfmart.operators.staging import CALENDAR_END, CALENDAR_START

# Lookup columns of the book dimension with their types.
BOOK_LOOKUP_COLUMNS = {
    "api_found": "boolean", "api_title": "string", "api_author": "string",
    "api_authors_all": "string", "api_first_publish_year": "int", "api_isbn": "string",
    "api_isbn_all": "string", "api_publisher": "string", "api_publishers_all": "string",
    "api_language": "string", "api_number_of_pages": "int", "api_subject": "string",
    "api_edition_count": "int", "api_has_fulltext": "boolean", "api_search_url": "string",
}


def assign_ids(keys: DataFrame, key_cols: list[str], id_col: str, start: int = 1) -> DataFrame:
    """Distinct natural keys numbered ``start..`` in code-point order."""
    distinct = keys.select(*key_cols).distinct()
    return sequence_numbers(distinct, key_cols, id_col, start=start)


def assign_new_ids(keys: DataFrame, existing: DataFrame, key_cols: list[str],
                   id_col: str) -> DataFrame:
    """Existing keys keep their ids; new keys get ``max + 1, ...`` in
    code-point order.  Returns existing and new rows with ``is_new``.

    The existing keys are shuffled: a broadcast would take all of them through Spark's driver at every load."""
    top = existing.agg(F.max(id_col)).first()[0] or 0
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key_cols])
    fresh = (keys.select(*key_cols).where(present)
                 .distinct()
                 .join(existing.select(*key_cols).hint("merge"), key_cols, "left_anti"))
    fresh = sequence_numbers(fresh, key_cols, id_col, start=top + 1)
    return (existing.select(*key_cols, id_col).withColumn("is_new", F.lit(False))
                    .unionByName(fresh.withColumn("is_new", F.lit(True))))


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START,
             end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, ends included.

    ``date_id`` is the day number from ``start`` (1-based), so facts can
    compute it from the date without a join.
    """
    days = (end - start).days + 1
    d = F.col("full_date")
    return (spark.range(days)
                 .select((F.col("id") + 1).alias("date_id"),
                         F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date"))
                 .select("date_id", "full_date",
                         F.year(d).alias("year"), F.quarter(d).alias("quarter"),
                         F.month(d).alias("month"),
                         F.date_format(d, "MMMM").alias("month_name"),
                         F.dayofmonth(d).alias("day"),
                         F.weekday(d).alias("day_of_week"),
                         F.date_format(d, "EEEE").alias("day_name"),
                         (F.weekday(d) >= 5).alias("is_weekend"),
                         F.weekofyear(d).alias("week_of_year"),
                         fiscal_year(d).alias("fiscal_year"),
                         fiscal_quarter(d).alias("fiscal_quarter")))


def date_id_of(day_col: str, start: dt.date = CALENDAR_START):
    """The calendar id of a day, by arithmetic on the calendar start."""
    return (F.datediff(F.col(day_col), F.lit(start)) + 1).cast("long")


def dim_category(lines: DataFrame) -> DataFrame:
    """Distinct category names, exactly as given."""
    ids = assign_ids(lines.select(F.col("category").alias("category_name")),
                     ["category_name"], "category_id")
    return ids.select("category_id", "category_name",
                      F.lit(None).cast("string").alias("category_description"))


def dim_location(lines: DataFrame) -> DataFrame:
    """Distinct (city, state) pairs, exactly as given."""
    ids = assign_ids(lines.select(F.col("ship_city").alias("city"), F.col("ship_state").alias("state")),
                     ["city", "state"], "location_id")
    return ids.select("location_id", "city", "state",
                      F.lit("India").alias("country"), F.lit("Unknown").alias("region"))


def first_category_per_title(lines: DataFrame) -> DataFrame:
    """Each raw title with the category of its line with the smallest id.

    A partial aggregation (``min_by``) keeps a heavily sold title cheap."""
    return (lines.groupBy("title")
                 .agg(F.min_by("category", "id").alias("category")))


def dim_book(lines: DataFrame, lookups: DataFrame | None = None) -> DataFrame:
    """One row per raw title: ``title_clean`` strips outer Unicode white
    space, ``category`` is the first-seen category.  ``lookups`` (one row per
    ``lookup_key``, the stripped title) fills the ``api_*`` columns, with
    no-hit values for a title without a result; without it they stay null."""
    firsts = first_category_per_title(lines)
    ids = sequence_numbers(firsts, ["title"], "book_id")
    books = ids.select("book_id", "title",
                       strip_unicode_space("title").alias("title_clean"), "category")
    if lookups is None:
        return books.select("*", *[F.lit(None).cast(t).alias(c)
                                   for c, t in BOOK_LOOKUP_COLUMNS.items()])
    from shelfmart.operators.enrichment import attach_title_results
    return attach_title_results(books, lookups.select("lookup_key", *BOOK_LOOKUP_COLUMNS)).select(
        "book_id", "title", "title_clean", "category", *BOOK_LOOKUP_COLUMNS)


def customer_totals(lines: DataFrame) -> DataFrame:
    """Lifetime totals per customer code: first purchase day, number of lines
    and amount spent, as ``bigint`` and ``decimal(22,2)``."""
    return (lines.groupBy(F.col("customer_code"))
                 .agg(F.min("purchase_date").alias("first_purchase_date"),
                      F.count(F.lit(1)).alias("total_purchases"),
                      F.sum("total_amount").alias("total_amount_spent")))


def report_types(customers: DataFrame) -> DataFrame:
    """``customers`` with their totals as ``int`` and ``decimal(12,2)``, for reports.

    A total that doesn't fit stops the job; it never turns into null."""
    def fitted(name: str, kind: str):
        narrow = F.col(name).try_cast(kind)
        message = F.concat(F.lit(f"{name} exceeds {kind}: "), F.col(name).cast("string"))
        return F.when(narrow.isNull() & F.col(name).isNotNull(), F.raise_error(message).cast(kind)).otherwise(narrow)

    return customers.withColumns({
        "total_purchases": fitted("total_purchases", "int"),
        "total_amount_spent": fitted("total_amount_spent", "decimal(12,2)")})


def dim_customer(lines: DataFrame) -> DataFrame:
    """One row per customer code.

    Lifetime totals aren't stored with the members, where an append would leave them
    behind; :func:`with_lifetime_totals` takes them from the fact."""
    ids = assign_ids(lines.select("customer_code"), ["customer_code"], "customer_id")
    return ids.select("customer_id", "customer_code", F.lit("Unknown").alias("customer_name"),
                      F.lit("Individual").alias("customer_type"))


def with_lifetime_totals(customers: DataFrame, fact: DataFrame) -> DataFrame:
    """Add each customer's first purchase, number of lines and amount spent.

    The fact's ids and amounts are written together, so the totals follow every load
    and count no line twice, wherever an earlier load stopped."""
    totals = customer_totals(fact.select(F.col("customer_id").alias("customer_code"), "purchase_date", "total_amount"))
    return customers.join(totals.withColumnRenamed("customer_code", "customer_id"), "customer_id")


def sum_customer_totals(parts: DataFrame) -> DataFrame:
    """One row per customer from ``parts``, lifetime totals of different lines."""
    return parts.groupBy("customer_code").agg(
        F.min("first_purchase_date").alias("first_purchase_date"),
        F.sum("total_purchases").alias("total_purchases"),
        F.sum("total_amount_spent").cast("decimal(22,2)").alias("total_amount_spent"))


AUDITED_WITH_UPDATE = {"dim_book", "dim_customer"}


def with_audit_columns(df: DataFrame, as_of: dt.datetime, updated: bool = False) -> DataFrame:
    """Add the load time as ``created_at`` (and ``updated_at``)."""
    stamp = F.lit(as_of).cast("timestamp_ntz")
    cols = {"created_at": stamp}
    if updated:
        cols["updated_at"] = stamp
    return df.withColumns(cols)


def align_to(df: DataFrame, schema, as_of: dt.datetime) -> DataFrame:
    """Rows of ``df`` in the column order and types of ``schema``: audit
    columns take ``as_of``, other absent columns are typed nulls."""
    stamp = F.lit(as_of).cast("timestamp_ntz")
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in ("created_at", "updated_at"):
            cols.append(stamp.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)
