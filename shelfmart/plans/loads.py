"""The star schema as it grows: each load adds new members, its sales and its customer totals.

A load writes only what it adds, see :mod:`shelfmart.sources.load_log`:

    staged/accepted=true|false   its lines, typed, with the broken rules
    quarantine                   a row per rejected line and broken rule
    dim_*                        members that no earlier load brought, with the next ids
    fact_sales                   its accepted lines with all ids
    book_categories              the first category of each of its titles
    customer_totals              its part of the customers' lifetime totals
    summary                      what the load added, as one row

Ids never change once given.  What an earlier load may have to share with a later one, such as a
customer's totals, is stored by load and merged on reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.functions.text import strip_unicode_space
from shelfmart.operators import dimensions as dims
from shelfmart.operators.facts import fact_sales
from shelfmart.operators.staging import reject_rows, stage_sales
from shelfmart.plans.staging import STAGED_LINES_SQL
from shelfmart.plans.warehouse import run_together
from shelfmart.session import new_run_dir
from shelfmart.sources import tables
from shelfmart.sources.load_log import LoadLog

# Dimensions that grow: their natural key in the lines and in the dimension, and their id.
MEMBERS = {
    "dim_book": ({"title": "title"}, "book_id"),
    "dim_customer": ({"customer_code": "customer_code"}, "customer_id"),
    "dim_category": ({"category": "category_name"}, "category_id"),
    "dim_location": ({"ship_city": "city", "ship_state": "state"}, "location_id"),
}

# Expected rows in SQL (DuckDB): what each yearly load adds.
REPLAY_LOADS_SQL = "WITH " + STAGED_LINES_SQL + r""",
years AS (SELECT id, year(created_at) AS load_year, coalesce(year(created_at), 9999) AS place FROM staging_oltp),
lines AS (SELECT a.*, y.place FROM accepted a JOIN years y USING (id)),
firsts AS (
  SELECT 'customer' AS kind, min(place) AS place FROM lines GROUP BY customer_code
  UNION ALL SELECT 'book', min(place) FROM lines GROUP BY title
  UNION ALL SELECT 'location', min(place) FROM lines GROUP BY ship_city, ship_state),
added AS (
  SELECT place, count_if(kind = 'customer') AS customers, count_if(kind = 'book') AS books,
         count_if(kind = 'location') AS locations
  FROM firsts GROUP BY place)
SELECT y.load_year, count(*) AS staged_lines, count(a.id) AS accepted_lines,
       coalesce(any_value(d.customers), 0) AS new_customers, coalesce(any_value(d.books), 0) AS new_books,
       coalesce(any_value(d.locations), 0) AS new_locations,
       CAST(coalesce(sum(a.total_amount), 0) AS DECIMAL(22,2)) AS total_revenue
FROM years y LEFT JOIN accepted a USING (id) LEFT JOIN added d ON d.place = y.place
GROUP BY y.load_year"""


def _write_new_members(log: LoadLog, lines: DataFrame, table: str, path: str) -> None:
    names, id_col = MEMBERS[table]
    keys = lines.select(*[F.col(c).alias(name) for c, name in names.items()])
    known = log.table(table)
    if known is None:
        known = log.spark.createDataFrame([], f"{id_col} long, " + ", ".join(f"{c} string" for c in names.values()))
    found = dims.assign_new_ids(keys, known, list(names.values()), id_col)
    found.where("is_new").select(id_col, *names.values()).write.parquet(f"{path}/{table}")


def append_load(log: LoadLog, name: str, lines: DataFrame, ranges: DataFrame, load_year: int | None = None) -> None:
    """Add the staging ``lines`` as the load ``name``, unless it is finished already.

    Members are written before the sales that need them.  The lines are read once; all
    later steps read what the load has written."""
    if name in log:
        return
    spark, path = log.spark, log.new_folder()
    stage_sales(lines).withColumn("accepted", F.size("reasons") == 0).write.partitionBy("accepted").parquet(f"{path}/staged")
    schema = stage_sales(lines).withColumn("accepted", F.lit(True)).schema
    staged = spark.read.schema(schema).parquet(f"{path}/staged")
    accepted = staged.where("accepted").drop("accepted", "reasons")
    run_together([lambda table=table: _write_new_members(log, accepted, table, path) for table in MEMBERS])

    books, customers, categories, locations = (log.table(t, also=path) for t in MEMBERS)
    # These two grow with the sales.  As broadcasts, all members would pass through Spark's driver at every load.
    books, customers = books.hint("merge"), customers.hint("merge")
    totals = dims.customer_totals(accepted).join(customers, "customer_code").drop("customer_code")
    first = F.min_by(F.struct("id", "category"), "id").alias("first")
    run_together([
        lambda: fact_sales(accepted, books, customers, categories, locations, ranges).write.parquet(f"{path}/fact_sales"),
        lambda: reject_rows(staged.where("not accepted")).write.parquet(f"{path}/quarantine"),
        lambda: accepted.groupBy("title").agg(first).join(books, "title").select("book_id", "first.*").write.parquet(f"{path}/book_categories"),
        lambda: totals.write.parquet(f"{path}/customer_totals"),
    ])
    new = {table: spark.read.parquet(f"{path}/{table}").count() for table in MEMBERS}
    (staged.agg(
        F.lit(load_year).cast("int").alias("load_year"), F.count(F.lit(1)).alias("staged_lines"),
        F.count_if("accepted").alias("accepted_lines"), F.lit(new["dim_customer"]).cast("long").alias("new_customers"),
        F.lit(new["dim_book"]).cast("long").alias("new_books"), F.lit(new["dim_location"]).cast("long").alias("new_locations"),
        F.coalesce(F.sum(F.when(F.col("accepted"), F.col("total_amount"))), F.lit(0)).cast("decimal(22,2)").alias("total_revenue"))
     .write.parquet(f"{path}/summary"))
    log.finish(name, path)


def books(log: LoadLog) -> DataFrame:
    """The book dimension of all loads; a title's category is that of its line with the smallest id."""
    firsts = log.table("book_categories").groupBy("book_id").agg(F.min_by("category", "id").alias("category"))
    return log.table("dim_book").join(firsts, "book_id").select(
        "book_id", "title", strip_unicode_space("title").alias("title_clean"), "category")


def customers(log: LoadLog) -> DataFrame:
    """The customer dimension of all loads, with lifetime totals."""
    totals = log.table("customer_totals").groupBy("customer_id").agg(
        F.min("first_purchase_date").alias("first_purchase_date"), F.sum("total_purchases").alias("total_purchases"),
        F.sum("total_amount_spent").cast("decimal(22,2)").alias("total_amount_spent"))
    return log.table("dim_customer").join(totals, "customer_id")


def load_years(staging: DataFrame) -> list[int | None]:
    """The calendar years in which lines were staged, oldest first; None for lines without a time."""
    years = [r[0] for r in staging.select(F.year("created_at")).distinct().collect()]
    return sorted(years, key=lambda year: (year is None, year))


def lines_of_year(staging: DataFrame, year: int | None) -> DataFrame:
    """The lines staged in ``year``, by a range of times that the scan can use."""
    at = F.col("created_at")
    if year is None:
        return staging.where(at.isNull())
    first, after = (F.lit(f"{y:04d}-01-01 00:00:00").cast("timestamp_ntz") for y in (year, year + 1))
    return staging.where((at >= first) & (at < after))


def replay(staging: DataFrame, ranges: DataFrame, root: str) -> LoadLog:
    """Load all staging lines into the warehouse below ``root``, one load for each year in
    which they were staged.  After a stop, the next call goes on with the first unfinished load."""
    log = LoadLog(staging.sparkSession, root)
    for year in load_years(staging):
        append_load(log, f"staged-{year}", lines_of_year(staging, year), ranges, year)
    return log


def replay_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each yearly load added to the warehouse: lines, members and revenue."""
    log = replay(tables.staging(spark, data_dir), tables.profit_ranges(spark, data_dir), new_run_dir(spark, "replay"))
    found = log.table("summary")
    return found if found is not None else spark.createDataFrame(
        [], "load_year int, staged_lines long, accepted_lines long, new_customers long, new_books long, "
            "new_locations long, total_revenue decimal(22,2)")
