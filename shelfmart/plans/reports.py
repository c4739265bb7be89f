"""Report jobs over the loaded warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmart.operators import reports
from shelfmart.plans import common
from shelfmart.plans.staging import STAGED_LINES_SQL
from shelfmart.plans.warehouse import fact

# Expected rows in SQL (DuckDB): the loaded star schema, built on the staged
# lines: dimensions numbered in code-point order and the fact with margins
# rounded half to even in integer arithmetic and profit bands.
WAREHOUSE_SQL = STAGED_LINES_SQL + r""",
margins AS (
  SELECT id, CASE WHEN abs(m) < 100000 THEN CAST(m AS DECIMAL(18,0)) / 100 END::DECIMAL(5,2) AS profit_margin
  FROM (
    SELECT id, s * (q0 + CASE WHEN 2 * r > b THEN 1 WHEN 2 * r = b THEN q0 % 2 ELSE 0 END) AS m
    FROM (
      SELECT id, abs(n) // abs(d) AS q0, abs(n) % abs(d) AS r, abs(d) AS b,
             CASE WHEN (n < 0) <> (d < 0) AND n <> 0 THEN -1 ELSE 1 END AS s
      FROM (SELECT id, CAST(profit * 100 AS BIGINT) * 10000 AS n,
                   CAST(total_amount * 100 AS BIGINT) AS d FROM accepted)
      WHERE d <> 0))),
books AS (SELECT title, CAST(row_number() OVER (ORDER BY title) AS BIGINT) AS book_id
          FROM (SELECT DISTINCT title FROM accepted)),
customers AS (SELECT customer_code, CAST(row_number() OVER (ORDER BY customer_code) AS BIGINT) AS customer_id
              FROM (SELECT DISTINCT customer_code FROM accepted)),
categories AS (SELECT category AS category_name, CAST(row_number() OVER (ORDER BY category) AS BIGINT) AS category_id
               FROM (SELECT DISTINCT category FROM accepted)),
locations AS (SELECT ship_city AS city, ship_state AS state,
                     CAST(row_number() OVER (ORDER BY ship_city, ship_state) AS BIGINT) AS location_id
              FROM (SELECT DISTINCT ship_city, ship_state FROM accepted)),
calendar AS (SELECT CAST(row_number() OVER (ORDER BY d) AS BIGINT) AS date_id, CAST(d AS DATE) AS full_date
             FROM range(DATE '2018-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)),
fact AS (
  SELECT a.id AS source_id, a.id AS sale_id, cal.date_id, b.book_id, c.customer_id,
         k.category_id, l.location_id, p.profit_range_id, a.quantity, a.item_price,
         a.total_amount, a.profit, m.profit_margin, a.purchase_date
  FROM accepted a
  JOIN calendar cal ON cal.full_date = a.purchase_date
  JOIN books b ON b.title = a.title
  JOIN customers c ON c.customer_code = a.customer_code
  JOIN categories k ON k.category_name = a.category
  JOIN locations l ON l.city = a.ship_city AND l.state = a.ship_state
  LEFT JOIN margins m ON m.id = a.id
  LEFT JOIN profit_ranges p ON a.profit >= p.min_profit AND a.profit < p.max_profit)
"""

LOAD_WAREHOUSE_SQL = "WITH " + WAREHOUSE_SQL + "SELECT * FROM fact"

SALES_BY_CATEGORY_SQL = "WITH " + WAREHOUSE_SQL + """
SELECT k.category_name, count(*) AS total_sales, CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       sum(f.total_amount) AS total_revenue, sum(f.profit) AS total_profit,
       CAST(sum(f.profit_margin) AS DOUBLE) / count(f.profit_margin) AS avg_profit_margin
FROM fact f JOIN categories k USING (category_id)
GROUP BY k.category_name"""

SALES_BY_DATE_SQL = "WITH " + WAREHOUSE_SQL + """
SELECT c.full_date, CAST(year(c.full_date) AS INT) AS year, CAST(month(c.full_date) AS INT) AS month,
       monthname(c.full_date) AS month_name, CAST(quarter(c.full_date) AS INT) AS quarter,
       count(*) AS total_sales, sum(f.total_amount) AS total_revenue, sum(f.profit) AS total_profit
FROM fact f JOIN calendar c USING (date_id)
GROUP BY c.full_date ORDER BY c.full_date"""

SALES_BY_LOCATION_SQL = "WITH " + WAREHOUSE_SQL + """
SELECT l.state, l.city, count(*) AS total_sales, sum(f.total_amount) AS total_revenue,
       sum(f.profit) AS total_profit
FROM fact f JOIN locations l USING (location_id)
GROUP BY l.state, l.city"""

VERIFY_LOAD_SQL = "WITH " + WAREHOUSE_SQL + """
SELECT (SELECT count(*) FROM fact) AS sales_count, (SELECT count(*) FROM books) AS book_count,
       (SELECT count(*) FROM customers) AS customer_count,
       (SELECT count(*) FROM locations) AS location_count,
       DATE '2018-01-01' AS calendar_min, DATE '2025-12-31' AS calendar_max,
       (SELECT count(*) FROM fact WHERE total_amount IS NULL) AS null_total_count,
       (SELECT sum(total_amount) FROM fact) AS total_revenue,
       (SELECT sum(profit) FROM fact) AS total_profit"""

WAREHOUSE_QUALITY_REPORT_SQL = "WITH " + WAREHOUSE_SQL + """
SELECT 'Total Sales Records' AS metric_name, CAST(count(*) AS VARCHAR) AS metric_value FROM fact
UNION ALL SELECT 'Total Books', CAST(count(*) AS VARCHAR) FROM books
UNION ALL SELECT 'Books with API Data', '0'
UNION ALL SELECT 'Total Customers', CAST(count(*) AS VARCHAR) FROM customers
UNION ALL SELECT 'Total Categories', CAST(count(*) AS VARCHAR) FROM categories
UNION ALL SELECT 'Total Locations', CAST(count(*) AS VARCHAR) FROM locations
UNION ALL SELECT 'Date Range', '2018-01-01 to 2025-12-31'
UNION ALL SELECT 'Total Revenue', 'INR ' || coalesce(CAST(sum(total_amount) AS VARCHAR), '0') FROM fact
UNION ALL SELECT 'Total Profit', 'INR ' || coalesce(CAST(sum(profit) AS VARCHAR), '0') FROM fact"""

TRAINING_STAR_JOIN_SQL = "WITH " + WAREHOUSE_SQL + """
SELECT f.source_id, f.profit, f.quantity, f.total_amount, k.category_name AS category,
       l.city, l.state, CAST(month(f.purchase_date) AS INT) AS month,
       CAST(quarter(f.purchase_date) AS INT) AS quarter
FROM fact f JOIN categories k USING (category_id) JOIN locations l USING (location_id)"""


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh of all staging lines; returns the fact with resolved keys."""
    wh = common.warehouse(spark, data_dir)
    return fact(wh).select("source_id", "sale_id", "date_id", "book_id", "customer_id",
                           "category_id", "location_id", "profit_range_id", "quantity",
                           "item_price", "total_amount", "profit", "profit_margin",
                           "purchase_date")


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = common.warehouse(spark, data_dir)
    return reports.sales_by_category(fact(wh), wh.table("dim_category"))


def sales_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = common.warehouse(spark, data_dir)
    return reports.sales_by_date(fact(wh), wh.table("dim_date"))


def sales_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = common.warehouse(spark, data_dir)
    return reports.sales_by_location(fact(wh), wh.table("dim_location"))


def top_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten books by revenue, authors from the enriched book dimension."""
    wh = common.warehouse(spark, data_dir)
    return reports.top_books(fact(wh), common.enriched_books(spark, data_dir), k=10)


def verify_load(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = common.warehouse(spark, data_dir)
    return wh.table("load_checks")


def warehouse_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = common.warehouse(spark, data_dir)
    return reports.quality_report(fact(wh), wh.table("dim_book"), wh.table("dim_customer"),
                                  wh.table("dim_category"), wh.table("dim_location"),
                                  wh.table("dim_date"))


def training_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = common.warehouse(spark, data_dir)
    return reports.training_star_join(fact(wh), wh.table("dim_category"),
                                      wh.table("dim_location"), wh.table("dim_date"))


def sales_book_extract(spark: SparkSession, data_dir: str, as_of_year: int = 2025) -> DataFrame:
    wh = common.warehouse(spark, data_dir)
    return reports.sales_book_extract(fact(wh), common.enriched_books(spark, data_dir),
                                      wh.table("dim_customer"),
                                      wh.table("dim_category"), as_of_year)


def incremental_fact(wh) -> DataFrame:
    """Fact rows with their natural keys beside the ids."""
    return (fact(wh)
            .join(wh.table("dim_book").select("book_id", "title"), "book_id")
            .join(wh.table("dim_customer").select("customer_id", "customer_code"), "customer_id")
            .join(wh.table("dim_category").select("category_id", "category_name"), "category_id")
            .join(wh.table("dim_location").select("location_id", "city", "state"), "location_id")
            .select("source_id", "date_id", "book_id", "customer_id", "category_id",
                    "location_id", "purchase_date", "title", "customer_code", "category_name",
                    "city", "state", "total_amount", "profit"))


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the processed lines, then append the lines still waiting.

    The warehouse of this job is its own copy, so appending never changes
    the shared loads other jobs read.  Appending again adds nothing."""
    from pyspark.sql import functions as F

    from shelfmart.plans import warehouse as wh_plan
    from shelfmart.session import new_run_dir
    from shelfmart.sources import tables
    staging_lines = tables.staging(spark, data_dir)
    wh = wh_plan.full_refresh(spark, staging_lines.where(F.col("processed")),
                              tables.profit_ranges(spark, data_dir),
                              new_run_dir(spark, "incremental"))
    wh_plan.append_pending(wh, staging_lines)
    return incremental_fact(wh)

INCREMENTAL_LOAD_SQL = "WITH " + WAREHOUSE_SQL.replace(
    "accepted AS (SELECT * EXCLUDE (reasons) FROM staged WHERE len(reasons) = 0)",
    "accepted AS (SELECT * EXCLUDE (reasons) FROM staged WHERE len(reasons) = 0),\n"
    "old AS (SELECT * FROM accepted WHERE processed),\n"
    "new AS (SELECT * FROM accepted WHERE NOT coalesce(processed, false))") .replace(
    "books AS (SELECT title, CAST(row_number() OVER (ORDER BY title) AS BIGINT) AS book_id\n"
    "          FROM (SELECT DISTINCT title FROM accepted)),", """books AS (
  SELECT title, book_id FROM (SELECT title, CAST(row_number() OVER (ORDER BY title) AS BIGINT) AS book_id
                              FROM (SELECT DISTINCT title FROM old))
  UNION ALL
  SELECT title, (SELECT count(DISTINCT title) FROM old) + row_number() OVER (ORDER BY title)
  FROM (SELECT DISTINCT title FROM new WHERE title NOT IN (SELECT title FROM old))),""").replace(
    "customers AS (SELECT customer_code, CAST(row_number() OVER (ORDER BY customer_code) AS BIGINT) AS customer_id\n"
    "              FROM (SELECT DISTINCT customer_code FROM accepted)),", """customers AS (
  SELECT customer_code, customer_id FROM (
    SELECT customer_code, CAST(row_number() OVER (ORDER BY customer_code) AS BIGINT) AS customer_id
    FROM (SELECT DISTINCT customer_code FROM old))
  UNION ALL
  SELECT customer_code, (SELECT count(DISTINCT customer_code) FROM old)
                        + row_number() OVER (ORDER BY customer_code)
  FROM (SELECT DISTINCT customer_code FROM new WHERE customer_code NOT IN (SELECT customer_code FROM old))),""").replace(
    "categories AS (SELECT category AS category_name, CAST(row_number() OVER (ORDER BY category) AS BIGINT) AS category_id\n"
    "               FROM (SELECT DISTINCT category FROM accepted)),", """categories AS (
  SELECT category_name, category_id FROM (
    SELECT category AS category_name, CAST(row_number() OVER (ORDER BY category) AS BIGINT) AS category_id
    FROM (SELECT DISTINCT category FROM old))
  UNION ALL
  SELECT category, (SELECT count(DISTINCT category) FROM old) + row_number() OVER (ORDER BY category)
  FROM (SELECT DISTINCT category FROM new WHERE category NOT IN (SELECT category FROM old))),""").replace(
    "locations AS (SELECT ship_city AS city, ship_state AS state,\n"
    "                     CAST(row_number() OVER (ORDER BY ship_city, ship_state) AS BIGINT) AS location_id\n"
    "              FROM (SELECT DISTINCT ship_city, ship_state FROM accepted)),", """locations AS (
  SELECT city, state, location_id FROM (
    SELECT ship_city AS city, ship_state AS state,
           CAST(row_number() OVER (ORDER BY ship_city, ship_state) AS BIGINT) AS location_id
    FROM (SELECT DISTINCT ship_city, ship_state FROM old))
  UNION ALL
  SELECT ship_city, ship_state, (SELECT count(*) FROM (SELECT DISTINCT ship_city, ship_state FROM old))
                                + row_number() OVER (ORDER BY ship_city, ship_state)
  FROM (SELECT DISTINCT ship_city, ship_state FROM new n
        WHERE NOT EXISTS (SELECT 1 FROM old o WHERE o.ship_city = n.ship_city AND o.ship_state = n.ship_state))),""") + """
SELECT f.source_id, f.date_id, f.book_id, f.customer_id, f.category_id, f.location_id, f.purchase_date,
       b.title, c.customer_code, k.category_name, l.city, l.state, f.total_amount, f.profit
FROM fact f JOIN books b USING (book_id) JOIN customers c USING (customer_id)
JOIN categories k USING (category_id) JOIN locations l USING (location_id)"""


def sales_by_fiscal_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per fiscal year (April to March) and fiscal quarter."""
    wh = common.warehouse(spark, data_dir)
    return reports.sales_by_fiscal_quarter(fact(wh), wh.table("dim_date"))


def rejects_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many staged lines each warehouse rule keeps out, and their share."""
    wh = common.warehouse(spark, data_dir)
    total = spark.read.parquet(wh.table_path("staged")).count()
    return reports.rejects_by_rule(wh.table("quarantine"), total)


SALES_BY_FISCAL_QUARTER_SQL = "WITH " + WAREHOUSE_SQL + """
SELECT CAST(year(purchase_date - INTERVAL 3 MONTH) AS INT) AS fiscal_year,
       CAST(quarter(purchase_date - INTERVAL 3 MONTH) AS INT) AS fiscal_quarter,
       count(*) AS total_sales, sum(total_amount) AS total_revenue, sum(profit) AS total_profit
FROM fact GROUP BY ALL ORDER BY 1, 2"""

REJECTS_BY_RULE_SQL = "WITH " + STAGED_LINES_SQL + """
SELECT rule, count(*) AS lines, count(*) / (SELECT count(*) FROM staging_oltp) AS share
FROM (SELECT unnest(reasons) AS rule FROM staged) GROUP BY rule"""


def _top_books_sql() -> str:
    from shelfmart.plans.enrichment import FETCH_TITLES_SQL
    return "WITH " + WAREHOUSE_SQL + r""",
fetched AS (""" + FETCH_TITLES_SQL + r"""),
bk AS (
  SELECT b.book_id, b.title,
         coalesce(CASE WHEN f.outcome = 'hit'
                       THEN json_extract_string(f.body, '$.docs[0].author_name[0]') END,
                  'Unknown Author') AS api_author
  FROM books b LEFT JOIN fetched f
    ON f.lookup_key = regexp_replace(b.title, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'))
SELECT bk.book_id, bk.title, bk.api_author, count(*) AS total_sales,
       sum(f.total_amount) AS total_revenue, sum(f.profit) AS total_profit
FROM fact f JOIN bk USING (book_id)
GROUP BY ALL ORDER BY total_revenue DESC, book_id LIMIT 10"""


# Expected rows in SQL (DuckDB): the ten best-selling books with their looked-up author.
TOP_BOOKS_SQL = _top_books_sql()


def _enriched_books_sql() -> str:
    from shelfmart.plans.enrichment import FETCH_TITLES_SQL
    return r""",
fetched AS (""" + FETCH_TITLES_SQL + r"""),
bkraw AS (
  SELECT b.book_id, b.title, coalesce(f.outcome = 'hit', false) AS hit, f.body
  FROM books b LEFT JOIN fetched f
    ON f.lookup_key = regexp_replace(b.title, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')),
ebk AS (
  SELECT book_id, title, hit AS api_found,
         CASE WHEN hit THEN coalesce(json_extract_string(body, '$.docs[0].author_name[0]'), 'Unknown Author')
              ELSE 'Unknown Author' END AS api_author,
         coalesce(CASE WHEN hit AND json_type(body, '$.docs[0].first_publish_year') IN ('BIGINT', 'UBIGINT')
                       THEN TRY_CAST(json_extract(body, '$.docs[0].first_publish_year') AS INT) END, 2020)
           AS api_first_publish_year,
         CASE WHEN hit THEN coalesce(json_extract_string(body, '$.docs[0].isbn[0]'), '0') ELSE '0' END AS api_isbn,
         CASE WHEN hit THEN coalesce(json_extract_string(body, '$.docs[0].publisher[0]'), 'Unknown')
              ELSE 'Unknown Publisher' END AS api_publisher,
         coalesce(CASE WHEN hit AND json_type(body, '$.docs[0].number_of_pages_median') IN ('BIGINT', 'UBIGINT')
                       THEN TRY_CAST(json_extract(body, '$.docs[0].number_of_pages_median') AS INT) END, 200)
           AS api_number_of_pages
  FROM bkraw)
"""


# Expected rows in SQL (DuckDB): the book dimension filled from the title lookups.
ENRICHED_BOOK_DIMENSION_SQL = "WITH " + WAREHOUSE_SQL + _enriched_books_sql() + """
SELECT book_id, title, api_found, api_author, api_first_publish_year, api_isbn, api_publisher,
       api_number_of_pages FROM ebk"""

# Expected rows in SQL (DuckDB): the modeling extract with book age and author.
SALES_BOOK_EXTRACT_SQL = "WITH " + WAREHOUSE_SQL + _enriched_books_sql() + """
SELECT f.source_id, f.purchase_date, c.customer_code, e.title, f.item_price, f.total_amount,
       f.quantity, k.category_name AS category, CAST(2025 - e.api_first_publish_year AS INT) AS book_age,
       e.api_author AS author
FROM fact f JOIN ebk e USING (book_id) JOIN customers c USING (customer_id)
JOIN categories k USING (category_id)"""
