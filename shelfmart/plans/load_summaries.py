"""Reports and column profiles that are kept current load by load.

A load stores sums and sketches of its own lines.  What readers ask for is merged from these, so
no load reads the lines of an earlier one, and a report that was given after a load can be given again.
Loads are the years in which lines were staged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.operators.staging import accepted_lines, stage_sales, with_profit_margin
from shelfmart.plans.loads import lines_of_year, load_years
from shelfmart.plans.staging import STAGED_LINES_SQL
from shelfmart.session import materialize, new_run_dir
from shelfmart.sources import tables
from shelfmart.sources.load_log import LoadLog

# The reports whose sums each load stores, with their keys.
SUMS = {"by_category": ["category"], "by_date": ["purchase_date"], "by_location": ["ship_state", "ship_city"]}

# Columns with a median; all columns get a distinct count.
MEDIANS = ["quantity", "item_price", "total_amount", "profit"]

# A rank error of a quarter of a percent, against one percent that the profile allows.
SKETCH_SIZE = 1024

# Expected rows in SQL (DuckDB): each month's figures after every load that brought lines for it.
REPORTS_BY_LOAD_SQL = "WITH " + STAGED_LINES_SQL + r""",
added AS (
  SELECT CAST(date_trunc('month', a.purchase_date) AS DATE) AS sales_month, year(s.created_at) AS load_year,
         count(*) AS sales, sum(a.total_amount) AS revenue, sum(a.profit) AS profit
  FROM accepted a JOIN staging_oltp s USING (id) GROUP BY ALL)
SELECT sales_month, load_year, sales AS added_sales, CAST(revenue AS DECIMAL(22,2)) AS added_revenue,
       CAST(sum(sales) OVER so_far AS BIGINT) AS total_sales,
       CAST(sum(revenue) OVER so_far AS DECIMAL(22,2)) AS total_revenue,
       CAST(sum(profit) OVER so_far AS DECIMAL(20,2)) AS total_profit,
       row_number() OVER so_far > 1 AS is_restated
FROM added WINDOW so_far AS (PARTITION BY sales_month ORDER BY load_year NULLS LAST)"""


def by_load(staging: DataFrame, root: str, write: Callable[[LoadLog, DataFrame, int | None, str], None]) -> LoadLog:
    """Let ``write`` store the summaries of each load that the log below ``root`` lacks."""
    log = LoadLog(staging.sparkSession, root)
    for year in load_years(staging):
        name = f"staged-{year}"
        if name not in log:
            path = log.new_folder()
            write(log, lines_of_year(staging, year), year, path)
            log.finish(name, path)
    return log


def _summed(parts: DataFrame, keys: list[str]) -> DataFrame:
    return parts.groupBy(*keys).agg(
        F.sum("sales").alias("sales"), F.sum("quantity").alias("quantity"), F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
        F.sum("profit").cast("decimal(20,2)").alias("profit"), F.sum("margin").alias("margin"), F.sum("margins").alias("margins"))


def write_sums(log: LoadLog, lines: DataFrame, year: int | None, path: str) -> None:
    """Store the sums of a load's accepted ``lines`` for every report, and the months that it changed."""
    keys = [key for own in SUMS.values() for key in own]
    priced = with_profit_margin(accepted_lines(stage_sales(lines)))
    # One pass over the lines; the reports' sums are taken from the combined ones.
    combined = materialize(priced.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sales"), F.sum(F.col("quantity").cast("long")).alias("quantity"),
        F.sum("total_amount").alias("revenue"), F.sum("profit").alias("profit"),
        F.sum(F.col("profit_margin").cast("decimal(20,2)")).alias("margin"), F.count("profit_margin").alias("margins")), "load-sums")
    for name, own in SUMS.items():
        _summed(combined, own).write.parquet(f"{path}/{name}")

    month = F.trunc("purchase_date", "month").alias("sales_month")
    added = _summed(log.spark.read.parquet(f"{path}/by_date"), [month])
    total = _summed(log.table("by_date", also=path), [month]).select(
        "sales_month", F.col("sales").alias("total_sales"), F.col("revenue").alias("total_revenue"), F.col("profit").alias("total_profit"))
    (added.join(total, "sales_month").select(
        "sales_month", F.lit(year).cast("int").alias("load_year"), F.col("sales").alias("added_sales"),
        F.col("revenue").alias("added_revenue"), "total_sales", "total_revenue", "total_profit",
        (F.col("total_sales") > F.col("sales")).alias("is_restated")).write.parquet(f"{path}/months"))


def report_so_far(log: LoadLog, name: str) -> DataFrame:
    """One of the reports in :data:`SUMS` over all loads so far, from the stored sums."""
    mean = F.when(F.col("margins") > 0, F.col("margin").cast("double") / F.col("margins"))
    return _summed(log.table(name), SUMS[name]).select(
        *SUMS[name], F.col("sales").alias("total_sales"), F.col("quantity").alias("total_quantity"),
        F.col("revenue").alias("total_revenue"), F.col("profit").alias("total_profit"), mean.alias("avg_profit_margin"))


def write_profile(log: LoadLog, lines: DataFrame, year: int | None, path: str) -> None:
    """Store counts and mergeable sketches of every column of a load's ``lines``: those of the load,
    and those of all loads so far, merged with what the load before has stored."""
    stats = []
    for name, kind in lines.dtypes:
        value = F.col(name)
        if kind == "double":
            value = F.when(~F.isnan(value), value)
        ranks = F.kll_sketch_agg_double(value.cast("double"), SKETCH_SIZE) if name in MEDIANS else F.lit(None).cast("binary")
        stats.append(F.struct(F.lit(name).alias("column_name"), F.count(F.lit(1)).alias("line_count"),
                              (F.count(F.lit(1)) - F.count(value)).alias("null_count"),
                              F.hll_sketch_agg(value.cast("string")).alias("distinct"), ranks.alias("ranks")))
    own = materialize(lines.agg(F.array(*stats).alias("stats")).select(F.explode("stats").alias("s")).select("s.*"), "load-profile")
    before = log.last("profile")
    distinct, ranks = F.col("distinct"), F.col("ranks")
    if before is not None:
        own = own.join(before.select("column_name", F.col("all_distinct").alias("earlier"), F.col("all_ranks").alias("earlier_ranks")), "column_name")
        distinct, ranks = F.hll_union("distinct", "earlier"), F.kll_sketch_merge_double("ranks", "earlier_ranks")
    own.select(F.lit(year).cast("int").alias("load_year"), "column_name", "line_count", "null_count", "distinct", "ranks",
               distinct.alias("all_distinct"), ranks.alias("all_ranks")).write.parquet(f"{path}/profile")


def profile_so_far(log: LoadLog) -> DataFrame:
    """The estimates of every load and column: distinct values and medians, of the load and up to it."""
    def median(sketch: str):
        filled = F.when(F.kll_sketch_get_n_double(sketch) > 0, F.col(sketch))
        return F.kll_sketch_get_quantile_double(filled, F.lit(0.5))

    return log.table("profile").select(
        "load_year", "column_name", "line_count", "null_count",
        F.hll_sketch_estimate("distinct").alias("distinct_in_load"), F.hll_sketch_estimate("all_distinct").alias("distinct_so_far"),
        median("ranks").alias("median_in_load"), median("all_ranks").alias("median_so_far"))


def reports_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's sales as reported after every load that changed them."""
    log = by_load(tables.staging(spark, data_dir), new_run_dir(spark, "report-loads"), write_sums)
    return log.table("months") if len(log) else spark.createDataFrame(
        [], "sales_month date, load_year int, added_sales long, added_revenue decimal(22,2), total_sales long, "
            "total_revenue decimal(22,2), total_profit decimal(20,2), is_restated boolean")


def profile_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """A profile of every staging column after each load."""
    log = by_load(tables.staging(spark, data_dir), new_run_dir(spark, "profile-loads"), write_profile)
    return profile_so_far(log) if len(log) else spark.createDataFrame(
        [], "load_year int, column_name string, line_count long, null_count long, distinct_in_load long, "
            "distinct_so_far long, median_in_load double, median_so_far double")
