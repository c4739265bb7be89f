"""Reports over the star schema.

Each report aggregates the fact by its integer foreign key first (partial
then final hash aggregation), and only then joins the much smaller result to
the dimension for names.  The fact is never shuffled whole for a report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _measures(with_quantity: bool = False, with_margin: bool = False) -> list:
    aggs = [F.count(F.lit(1)).alias("total_sales")]
    if with_quantity:
        aggs.append(F.sum(F.col("quantity").cast("long")).alias("total_quantity"))
    aggs += [F.sum("total_amount").alias("total_revenue"), F.sum("profit").alias("total_profit")]
    if with_margin:
        aggs += [F.sum("profit_margin").alias("_margin_sum"),
                 F.count("profit_margin").alias("_margin_n")]
    return aggs


def sales_by_category(fact: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Sales, quantity, revenue, profit and the plain mean margin per category,
    largest revenue first."""
    per_key = fact.groupBy("category_id").agg(*_measures(with_quantity=True, with_margin=True))
    named = per_key.join(dim_category.select("category_id", "category_name"), "category_id")
    mean = F.when(F.col("_margin_n") > 0,
                  F.col("_margin_sum").cast("double") / F.col("_margin_n"))
    return (named.select("category_name", "total_sales", "total_quantity", "total_revenue",
                         "total_profit", mean.alias("avg_profit_margin"))
                 .orderBy(F.desc("total_revenue"), "category_name"))


def sales_by_date(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Sales, revenue and profit per purchase day with calendar attributes."""
    per_key = fact.groupBy("date_id").agg(*_measures())
    calendar = F.broadcast(dim_date.select("date_id", "full_date", "year", "month",
                                           "month_name", "quarter"))
    return (per_key.join(calendar, "date_id")
                   .select("full_date", "year", "month", "month_name", "quarter",
                           "total_sales", "total_revenue", "total_profit")
                   .orderBy("full_date"))


def sales_by_location(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Sales, revenue and profit per (state, city), largest revenue first."""
    per_key = fact.groupBy("location_id").agg(*_measures())
    return (per_key.join(dim_location.select("location_id", "state", "city"), "location_id")
                   .select("state", "city", "total_sales", "total_revenue", "total_profit")
                   .orderBy(F.desc("total_revenue"), "state", "city"))


def top_books(fact: DataFrame, dim_book: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` books with the largest revenue; ties go to the smaller id.

    ``orderBy(...).limit(k)`` plans as a distributed top-k: each partition
    keeps its best ``k`` rows before the final merge.
    """
    per_book = fact.groupBy("book_id").agg(*_measures())
    best = per_book.orderBy(F.desc("total_revenue"), "book_id").limit(k)
    books = dim_book.select("book_id", "title",
                            F.coalesce("api_author", F.lit("Unknown Author")).alias("api_author"))
    return (best.join(books, "book_id")
                .select("book_id", "title", "api_author", "total_sales", "total_revenue",
                        "total_profit")
                .orderBy(F.desc("total_revenue"), "book_id"))


def training_star_join(fact: DataFrame, dim_category: DataFrame, dim_location: DataFrame,
                       dim_date: DataFrame) -> DataFrame:
    """Model input rows: profit, quantity and total with category, city,
    state, month and quarter, one per fact line."""
    return (fact.join(dim_category.select("category_id", F.col("category_name").alias("category")),
                      "category_id")
                .join(dim_location.select("location_id", "city", "state"), "location_id")
                .join(F.broadcast(dim_date.select("date_id", "month", "quarter")), "date_id")
                .select("source_id", "profit", "quantity", "total_amount", "category",
                        "city", "state", "month", "quarter"))


def sales_book_extract(fact: DataFrame, dim_book: DataFrame, dim_customer: DataFrame,
                       dim_category: DataFrame, as_of_year: int = 2025) -> DataFrame:
    """Each sale with its day, customer, title, money, category, book age and
    author.  The book is found by id, so every line appears exactly once."""
    books = dim_book.select(
        "book_id", "title",
        (F.lit(as_of_year) - F.coalesce("api_first_publish_year", F.lit(2020))).cast("int")
        .alias("book_age"),
        F.coalesce("api_author", F.lit("Unknown Author")).alias("author"))
    return (fact.join(books, "book_id")
                .join(dim_customer.select("customer_id", "customer_code"), "customer_id")
                .join(dim_category.select("category_id", F.col("category_name").alias("category")),
                      "category_id")
                .select("source_id", "purchase_date", "customer_code", "title", "item_price",
                        "total_amount", "quantity", "category", "book_age", "author"))


def verify_load(fact: DataFrame, dim_book: DataFrame, dim_customer: DataFrame,
                dim_location: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Eight load checks as one row: fact and dimension counts, calendar
    range, null totals, revenue and profit.  One aggregate per table."""
    f = fact.agg(F.count(F.lit(1)).alias("sales_count"),
                 F.count_if(F.col("total_amount").isNull()).alias("null_total_count"),
                 F.sum("total_amount").alias("total_revenue"),
                 F.sum("profit").alias("total_profit"))
    b = dim_book.agg(F.count(F.lit(1)).alias("book_count"))
    c = dim_customer.agg(F.count(F.lit(1)).alias("customer_count"))
    loc = dim_location.agg(F.count(F.lit(1)).alias("location_count"))
    d = dim_date.agg(F.min("full_date").alias("calendar_min"), F.max("full_date").alias("calendar_max"))
    one = F.lit(1)
    row = (f.withColumn("_k", one).join(b.withColumn("_k", one), "_k")
            .join(c.withColumn("_k", one), "_k").join(loc.withColumn("_k", one), "_k")
            .join(d.withColumn("_k", one), "_k"))
    return row.select("sales_count", "book_count", "customer_count", "location_count",
                      "calendar_min", "calendar_max", "null_total_count",
                      "total_revenue", "total_profit")


def quality_report(fact: DataFrame, dim_book: DataFrame, dim_customer: DataFrame,
                   dim_category: DataFrame, dim_location: DataFrame,
                   dim_date: DataFrame) -> DataFrame:
    """The nine text metrics of the warehouse, one aggregate per table."""
    def metric(name: str, value):
        return F.lit(name).alias("metric_name"), value.cast("string").alias("metric_value")

    f = fact.agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("rev"),
                 F.sum("profit").alias("prof"))
    books = dim_book.agg(F.count(F.lit(1)).alias("n"),
                         F.count_if(F.coalesce("api_found", F.lit(False))).alias("found"))
    cal = dim_date.agg(F.min("full_date").alias("lo"), F.max("full_date").alias("hi"))
    parts = [
        f.select(*metric("Total Sales Records", F.col("n"))),
        books.select(*metric("Total Books", F.col("n"))),
        books.select(*metric("Books with API Data", F.col("found"))),
        dim_customer.agg(F.count(F.lit(1)).alias("n")).select(*metric("Total Customers", F.col("n"))),
        dim_category.agg(F.count(F.lit(1)).alias("n")).select(*metric("Total Categories", F.col("n"))),
        dim_location.agg(F.count(F.lit(1)).alias("n")).select(*metric("Total Locations", F.col("n"))),
        cal.select(*metric("Date Range", F.coalesce(
            F.concat(F.date_format("lo", "yyyy-MM-dd"), F.lit(" to "),
                     F.date_format("hi", "yyyy-MM-dd")), F.lit("No data")))),
        f.select(*metric("Total Revenue", F.concat(
            F.lit("INR "), F.coalesce(F.col("rev").cast("string"), F.lit("0"))))),
        f.select(*metric("Total Profit", F.concat(
            F.lit("INR "), F.coalesce(F.col("prof").cast("string"), F.lit("0"))))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sales_by_fiscal_quarter(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Sales, revenue and profit per April-based fiscal year and quarter."""
    per_day = fact.groupBy("date_id").agg(*_measures())
    calendar = F.broadcast(dim_date.select("date_id", "fiscal_year", "fiscal_quarter"))
    return (per_day.join(calendar, "date_id")
                   .groupBy("fiscal_year", "fiscal_quarter")
                   .agg(F.sum("total_sales").alias("total_sales"),
                        F.sum("total_revenue").alias("total_revenue"),
                        F.sum("total_profit").alias("total_profit"))
                   .orderBy("fiscal_year", "fiscal_quarter"))


def rejects_by_rule(quarantine: DataFrame, staged_lines: int) -> DataFrame:
    """Rejected lines per broken rule with their share of all staged lines."""
    return (quarantine.groupBy("rule").agg(F.count(F.lit(1)).alias("lines"))
                      .withColumn("share", F.col("lines") / F.lit(max(staged_lines, 1)))
                      .orderBy(F.desc("lines"), "rule"))
