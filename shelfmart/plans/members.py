"""Jobs on the members behind the sales: their spellings, and titles whose price or category changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.operators import enrichment as enr
from shelfmart.operators.runs import run_starts, value_runs
from shelfmart.operators.spellings import nearest_texts, respell, spellings
from shelfmart.operators.staging import accepted_lines, stage_sales
from shelfmart.plans.staging import STAGED_LINES_SQL
from shelfmart.session import materialize, new_run_dir
from shelfmart.sources import tables

SPELLED = ["customer_id", "title", "category", "ship_city", "ship_state"]

# Expected rows in SQL (DuckDB): every spelling with the preferred one of its member.
UNIFY_SPELLINGS_SQL = "WITH v AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS spelling FROM staging_oltp" for c in SPELLED) + r"""),
m AS (
  SELECT column_name, spelling, count(*) AS lines,
         lower(regexp_replace(nfc_normalize(spelling),
               '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS member
  FROM v WHERE spelling IS NOT NULL GROUP BY column_name, spelling)
SELECT column_name, spelling,
       first_value(spelling) OVER (PARTITION BY column_name, member ORDER BY lines DESC, spelling) AS preferred, lines
FROM m WHERE member NOT IN ('', 'nan')"""

# Expected rows in SQL (DuckDB): runs of lines at one price, compared with the run before.
TITLE_PRICE_CHANGES_SQL = "WITH " + STAGED_LINES_SQL + """,
marked AS (
  SELECT *, CASE WHEN item_price = lag(item_price) OVER w THEN 0 ELSE 1 END AS starts
  FROM accepted WINDOW w AS (PARTITION BY title ORDER BY purchase_date, id)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY title ORDER BY purchase_date, id) AS period FROM marked),
periods AS (
  SELECT title, period, count(*) AS n, any_value(item_price) AS price, min(purchase_date) AS since,
         arg_min(id, (purchase_date, id)) AS first_id
  FROM numbered GROUP BY title, period),
changes AS (
  SELECT *, lag(price) OVER w AS old_price, lag(n) OVER w AS before
  FROM periods WINDOW w AS (PARTITION BY title ORDER BY period))
SELECT first_id AS source_id, title, since AS changed_on, old_price, price AS new_price, before AS lines_before, n AS lines_after
FROM changes WHERE before IS NOT NULL"""

# Expected rows in SQL (DuckDB): stretches of time in which a title keeps its category.
VERSIONED_BOOK_DIMENSION_SQL = "WITH " + STAGED_LINES_SQL + """,
moments AS (
  SELECT a.title, s.created_at, arg_max(a.category, a.id) AS category, count(*) AS sales, sum(a.total_amount) AS revenue
  FROM accepted a JOIN staging_oltp s USING (id) GROUP BY ALL),
marked AS (
  SELECT *, CASE WHEN category = lag(category) OVER w THEN 0 ELSE 1 END AS starts
  FROM moments WINDOW w AS (PARTITION BY title ORDER BY created_at NULLS FIRST)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY title ORDER BY created_at NULLS FIRST) AS version FROM marked),
versions AS (
  SELECT title, version, any_value(category) AS category, sum(sales) AS sales, sum(revenue) AS revenue,
         CASE WHEN count(*) = count(created_at) THEN min(created_at) END AS valid_from
  FROM numbered GROUP BY title, version)
SELECT title, category, valid_from, lead(valid_from) OVER (PARTITION BY title ORDER BY version) AS valid_to,
       CAST(sales AS BIGINT) AS total_sales, CAST(revenue AS DECIMAL(22,2)) AS total_revenue
FROM versions"""


def unify_spellings(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Find one spelling for each member, write the staging lines with it to ``path``, and return
    all spellings."""
    lines = tables.staging(spark, data_dir)
    found = materialize(spellings(lines, SPELLED), "preferred-spellings")
    respell(lines, found).write.parquet(path or new_run_dir(spark, "respelled-lines"))
    return found


def match_cached_titles(spark: SparkSession, data_dir: str, most_edits: int = 2) -> DataFrame:
    """For each title that the volume cache lacks, the cached one that is nearly the same.

    Entries that record a miss answer nothing and are left out."""
    cache = tables.volume_cache(spark, data_dir)
    missing = enr.lookup_keys(tables.staging(spark, data_dir)).join(
        cache.select(F.col("cache_key").alias("lookup_key")), "lookup_key", "left_anti")
    miss = ((F.col("rating") == 0) & (F.col("ratings_count") == 0) & (F.col("page_count") == 0) &
            (F.col("categories") == "Unknown") & (F.col("description") == ""))
    answers = cache.where(~F.coalesce(miss, F.lit(False)))
    return nearest_texts(missing, "lookup_key", answers, "cache_key", most_edits)


def title_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a title's unit price, with the lines sold before and after it."""
    lines = accepted_lines(stage_sales(tables.staging(spark, data_dir))).withColumn("lines", F.lit(1).cast("long"))
    runs = value_runs(lines, "title", ["purchase_date", "id"], "item_price", ["lines"])
    return runs.where(F.col("previous").isNotNull()).select(
        F.col("id").alias("source_id"), "title", F.col("purchase_date").alias("changed_on"),
        F.col("previous.item_price").alias("old_price"), F.col("item_price").alias("new_price"),
        F.col("previous.lines").alias("lines_before"), F.col("lines").alias("lines_after"))


def write_category_versions(staging: DataFrame, path: str) -> DataFrame:
    """Write the stretches of time in which each title keeps its category to ``path/versions``, and the version
    that each accepted line belongs to, by title and ``valid_from``, to ``path/version_of_sale``.

    A title takes the category of the line staged last, of several at one time that with the largest id."""
    spark = staging.sparkSession
    times = staging.select("id", "created_at")
    lines = materialize(accepted_lines(stage_sales(staging)).join(times, "id").select("id", "title", "created_at", "category", "total_amount"),
                        "staged-sales")
    moments = materialize(lines.groupBy("title", "created_at").agg(
        F.max_by("category", "id").alias("category"), F.count(F.lit(1)).alias("total_sales"), F.sum("total_amount").alias("total_revenue")),
        "title-moments")
    runs = value_runs(moments, "title", ["created_at"], "category", ["total_sales", "total_revenue"])
    runs.select("title", "category", F.col("created_at").alias("valid_from"), F.col("next_start.created_at").alias("valid_to"),
                "total_sales", F.col("total_revenue").cast("decimal(22,2)").alias("total_revenue")).write.parquet(f"{path}/versions")
    starts = run_starts(moments, "title", ["created_at"], "category").alias("s")
    same = (F.col("l.title") == F.col("s.title")) & F.col("l.created_at").eqNullSafe(F.col("s.created_at"))
    (lines.alias("l").join(starts, same)
          .select(F.col("l.id").alias("source_id"), "l.title", F.col("s.start.created_at").alias("valid_from"))
          .write.parquet(f"{path}/version_of_sale"))
    return spark.read.parquet(f"{path}/versions")


def versioned_book_dimension(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The book dimension with each title's earlier categories, written with the version of every sale."""
    return write_category_versions(tables.staging(spark, data_dir), path or new_run_dir(spark, "book-versions"))
