"""Staging jobs: typing, rule checks, quarantine, margins, bands, dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.operators import dimensions as dims
from shelfmart.operators import staging as stg
from shelfmart.operators.facts import assign_range
from shelfmart.plans import common
from shelfmart.session import materialize, new_run_dir
from shelfmart.sources import tables
from shelfmart.sources.load_log import LoadLog

# Expected rows in SQL (DuckDB): the typed staging lines with their broken rules.
# Other expected-rows queries build on it as a common table expression.
STAGED_LINES_SQL = r"""
typed AS (
  SELECT id,
         CASE WHEN regexp_full_match(purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN CAST(try_strptime(purchase_date, '%Y-%m-%d %H:%M:%S') AS DATE)
              WHEN regexp_full_match(purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(purchase_date, '%Y-%m-%d') AS DATE) END AS purchase_date,
         customer_id AS customer_code, title, quantity,
         TRY_CAST(item_price AS DECIMAL(10,2)) AS item_price,
         TRY_CAST(total_amount AS DECIMAL(12,2)) AS total_amount,
         TRY_CAST(profit AS DECIMAL(10,2)) AS profit,
         category, ship_city, ship_state, processed,
         regexp_replace(title, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS title_key
  FROM staging_oltp
),
staged AS (
  SELECT * EXCLUDE (title_key, processed),
         list_filter([
           CASE WHEN purchase_date IS NULL THEN 'bad_date' END,
           CASE WHEN purchase_date < DATE '2018-01-01' OR purchase_date > DATE '2025-12-31' THEN 'date_out_of_range' END,
           CASE WHEN title_key IS NULL OR title_key = '' OR lower(title_key) = 'nan' THEN 'missing_title' END,
           CASE WHEN length(title) > 500 THEN 'title_too_long' END,
           CASE WHEN customer_code IS NULL THEN 'missing_customer' END,
           CASE WHEN quantity IS NULL OR quantity < 1 THEN 'bad_quantity' END,
           CASE WHEN item_price IS NULL OR item_price < 0 THEN 'bad_price' END,
           CASE WHEN total_amount IS NULL OR total_amount < 0 THEN 'bad_total' END,
           CASE WHEN profit IS NULL OR profit < 0 THEN 'bad_profit' END,
           CASE WHEN category IS NULL THEN 'missing_category' END,
           CASE WHEN ship_city IS NULL THEN 'missing_city' END,
           CASE WHEN ship_state IS NULL THEN 'missing_state' END], lambda x: x IS NOT NULL) AS reasons,
         processed
  FROM typed
),
accepted AS (SELECT * EXCLUDE (reasons) FROM staged WHERE len(reasons) = 0)
"""

STAGE_SALES_SQL = "WITH " + STAGED_LINES_SQL + """
SELECT id, purchase_date, customer_code, title, quantity, item_price, total_amount, profit,
       category, ship_city, ship_state, reasons FROM staged"""

REJECT_ROWS_SQL = "WITH " + STAGED_LINES_SQL + """
SELECT id, unnest(reasons) AS rule FROM staged"""

# Margin rounded half to even in exact integer arithmetic on cents.
PROFIT_MARGIN_SQL = "WITH " + STAGED_LINES_SQL + r""",
parts AS (
  SELECT id, CAST(profit * 100 AS BIGINT) * 10000 AS n, CAST(total_amount * 100 AS BIGINT) AS d
  FROM typed),
q AS (
  SELECT id, n, d, abs(n) // abs(d) AS q0, abs(n) % abs(d) AS r, abs(d) AS b,
         CASE WHEN (n < 0) <> (d < 0) AND n <> 0 THEN -1 ELSE 1 END AS s
  FROM parts WHERE d IS NOT NULL AND n IS NOT NULL AND d <> 0),
rounded AS (
  SELECT id, s * (q0 + CASE WHEN 2 * r > b THEN 1 WHEN 2 * r = b THEN q0 % 2 ELSE 0 END) AS m
  FROM q)
SELECT t.id, CASE WHEN abs(r.m) < 100000 THEN CAST(r.m AS DECIMAL(18,0)) / 100 END::DECIMAL(5,2)
       AS profit_margin
FROM typed t LEFT JOIN rounded r USING (id)"""

PROFIT_BAND_JOIN_SQL = "WITH " + STAGED_LINES_SQL + """
SELECT t.id, p.profit_range_id, p.range_name
FROM typed t LEFT JOIN profit_ranges p
  ON t.profit >= p.min_profit AND t.profit < p.max_profit"""

FISCAL_PERIODS_SQL = "WITH " + STAGED_LINES_SQL + """
SELECT id, purchase_date AS purchase_day,
       CAST(year(purchase_date - INTERVAL 3 MONTH) AS INT) AS fiscal_year,
       CAST(quarter(purchase_date - INTERVAL 3 MONTH) AS INT) AS fiscal_quarter
FROM typed WHERE purchase_date IS NOT NULL"""

DIM_CATEGORY_SQL = "WITH " + STAGED_LINES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY category) AS BIGINT) AS category_id,
       category AS category_name, CAST(NULL AS VARCHAR) AS category_description
FROM (SELECT DISTINCT category FROM accepted)"""

DIM_LOCATION_SQL = "WITH " + STAGED_LINES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY ship_city, ship_state) AS BIGINT) AS location_id,
       ship_city AS city, ship_state AS state, 'India' AS country, 'Unknown' AS region
FROM (SELECT DISTINCT ship_city, ship_state FROM accepted)"""

DIM_BOOK_SQL = "WITH " + STAGED_LINES_SQL + r"""
SELECT CAST(row_number() OVER (ORDER BY title) AS BIGINT) AS book_id, title,
       regexp_replace(title, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')
         AS title_clean,
       category, CAST(NULL AS BOOLEAN) AS api_found
FROM (SELECT title, arg_min(category, id) AS category FROM accepted GROUP BY title)"""

DIM_CUSTOMER_SQL = "WITH " + STAGED_LINES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY customer_code) AS BIGINT) AS customer_id,
       customer_code, 'Unknown' AS customer_name, 'Individual' AS customer_type,
       min(purchase_date) AS first_purchase_date, CAST(count(*) AS INT) AS total_purchases,
       CAST(sum(total_amount) AS DECIMAL(12,2)) AS total_amount_spent
FROM accepted GROUP BY customer_code"""

ASSIGN_SURROGATE_KEYS_SQL = "WITH " + STAGED_LINES_SQL + """,
existing AS (
  SELECT customer_code, CAST(row_number() OVER (ORDER BY customer_code) AS BIGINT) AS customer_id
  FROM (SELECT DISTINCT customer_code FROM accepted WHERE processed)),
fresh AS (
  SELECT DISTINCT customer_id AS customer_code FROM staging_oltp
  WHERE NOT coalesce(processed, false) AND customer_id IS NOT NULL
    AND customer_id NOT IN (SELECT customer_code FROM existing))
SELECT customer_code, customer_id, false AS is_new FROM existing
UNION ALL
SELECT customer_code,
       (SELECT coalesce(max(customer_id), 0) FROM existing)
         + row_number() OVER (ORDER BY customer_code) AS customer_id, true
FROM fresh"""

PENDING_ROWS_SQL = "WITH " + STAGED_LINES_SQL + """
SELECT s.* FROM staging_oltp s
WHERE NOT coalesce(s.processed, false)
  AND s.id NOT IN (SELECT id FROM accepted WHERE processed)"""

MERGE_CUSTOMER_LIFETIME_SQL = "WITH " + STAGED_LINES_SQL + """
SELECT customer_code, min(purchase_date) AS first_purchase_date,
       CAST(count(*) AS INT) AS total_purchases,
       CAST(sum(total_amount) AS DECIMAL(12,2)) AS total_amount_spent
FROM accepted GROUP BY customer_code"""

DUPLICATE_LINES_SQL = """
WITH g AS (
  SELECT id,
         min(id) OVER w AS first_id, count(*) OVER w AS copies
  FROM staging_oltp
  WINDOW w AS (PARTITION BY purchase_date, customer_id, title, quantity, item_price,
               total_amount, profit, category, ship_city, ship_state))
SELECT id, first_id, copies FROM g WHERE copies > 1 AND id <> first_id"""

PREVIEW_ROWS_SQL = """
SELECT id, title, total_amount FROM staging_oltp ORDER BY id LIMIT 3"""


def stage_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staging line typed, with the rules it breaks (the warehouse
    load writes the same rows and a quarantine table)."""
    wh = common.warehouse(spark, data_dir)
    typed = wh.table("staged").drop("accepted")
    return typed.select(*stg.STAGED_COLUMNS, "reasons")


def reject_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table of the load: one row per (id, broken rule)."""
    return common.warehouse(spark, data_dir).table("quarantine")


def profit_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = stg.typed_lines(tables.staging(spark, data_dir))
    return stg.with_profit_margin(lines).select("id", "profit_margin")


def profit_band_join(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = stg.typed_lines(tables.staging(spark, data_dir)).select("id", "profit")
    return assign_range(lines, "profit", tables.profit_ranges(spark, data_dir)) \
        .select("id", "profit_range_id", "range_name")


def fiscal_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = stg.typed_lines(tables.staging(spark, data_dir)).where(F.col("purchase_date").isNotNull())
    return stg.with_fiscal_period(lines).select(
        "id", F.col("purchase_date").alias("purchase_day"), "fiscal_year", "fiscal_quarter")


def dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.warehouse(spark, data_dir).table("dim_category") \
        .select("category_id", "category_name", "category_description")


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.warehouse(spark, data_dir).table("dim_location") \
        .select("location_id", "city", "state", "country", "region")


def dim_book(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.warehouse(spark, data_dir).table("dim_book") \
        .select("book_id", "title", "title_clean", "category", "api_found")


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.report_types(common.warehouse(spark, data_dir).customers()).select(
        "customer_id", "customer_code", "customer_name", "customer_type", "first_purchase_date",
        "total_purchases", "total_amount_spent")


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids of the load over processed lines, extended with the next
    ids for customer codes that only unprocessed lines hold."""
    existing = common.warehouse(spark, data_dir, processed_only=True).table("dim_customer")
    staging = tables.staging(spark, data_dir)
    waiting = staging.where(~F.coalesce(F.col("processed"), F.lit(False)))
    keys = waiting.select(F.col("customer_id").alias("customer_code"))
    assigned = dims.assign_new_ids(keys, existing.select("customer_code", "customer_id"),
                                   ["customer_code"], "customer_id")
    return assigned.select("customer_code", "customer_id", "is_new")


def pending_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging lines not processed and not in the fact of the processed load."""
    wh = common.warehouse(spark, data_dir, processed_only=True)
    from shelfmart.plans.warehouse import fact
    return stg.pending_lines(tables.staging(spark, data_dir), fact(wh).select("source_id"))


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return stg.duplicate_lines(tables.staging(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` lines with the smallest id: a distributed top-k, not a sort."""
    return (tables.staging(spark, data_dir).select("id", "title", "total_amount")
            .orderBy("id").limit(n))


def add_lifetime_part(log: LoadLog, totals: DataFrame, ids: DataFrame) -> None:
    """Add customer totals and the ids (``source_id``) of the lines in them to ``log``, both or neither."""
    folder = log.new_folder()
    ids.select("source_id").write.parquet(f"{folder}/ids")
    totals.select("customer_code", "first_purchase_date", F.col("total_purchases").cast("long"),
                  F.col("total_amount_spent").cast("decimal(22,2)")).write.parquet(f"{folder}/totals")
    log.finish(f"part-{len(log)}", folder)


def merge_lifetime_totals(log: LoadLog, lines: DataFrame) -> DataFrame:
    """Merge the ``lines`` that ``log`` doesn't hold yet; returns the totals of all customers.

    A merge writes the totals and ids of its new lines only.  Readers add the parts up, so
    repeating it with the same lines changes no total."""
    merged = log.table("ids")
    new = lines if merged is None else lines.join(merged.withColumnRenamed("source_id", "id"), "id", "left_anti")
    new = materialize(new.select("id", "customer_code", "purchase_date", "total_amount"), "merge-lines")
    add_lifetime_part(log, dims.customer_totals(new), new.withColumnRenamed("id", "source_id"))
    return dims.sum_customer_totals(log.table("totals"))


def merge_customer_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime totals after merging unprocessed accepted lines into those of the
    processed load's customer dimension."""
    wh = common.warehouse(spark, data_dir, processed_only=True)
    log = LoadLog(spark, new_run_dir(spark, "customer-merge"))
    add_lifetime_part(log, wh.customers(), wh.table("load_log"))
    staging = tables.staging(spark, data_dir)
    waiting = stg.accepted_lines(stg.stage_sales(
        staging.where(~F.coalesce(F.col("processed"), F.lit(False)))))
    return dims.report_types(merge_lifetime_totals(log, waiting))


# Expected rows in SQL (DuckDB): one row per day of the calendar.
DIM_DATE_SQL = """
SELECT row_number() OVER (ORDER BY d) AS date_id, CAST(d AS DATE) AS full_date,
       CAST(year(d) AS INT) AS year, CAST(quarter(d) AS INT) AS quarter, CAST(month(d) AS INT) AS month,
       monthname(d) AS month_name, CAST(day(d) AS INT) AS day, CAST(isodow(d) - 1 AS INT) AS day_of_week,
       dayname(d) AS day_name, isodow(d) >= 6 AS is_weekend, CAST(weekofyear(d) AS INT) AS week_of_year,
       CAST(year(d - INTERVAL 3 MONTH) AS INT) AS fiscal_year,
       CAST(quarter(d - INTERVAL 3 MONTH) AS INT) AS fiscal_quarter
FROM generate_series(TIMESTAMP '2018-01-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY) AS t(d)"""


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar of the loaded warehouse."""
    return common.warehouse(spark, data_dir).table("dim_date").drop("created_at")
