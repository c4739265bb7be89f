"""Quality jobs: profiles of the staged lines and warehouse key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmart.operators import quality as q
from shelfmart.sources import tables

# Expected rows in SQL (DuckDB): missing values per staging column.
NULL_COUNTS_SQL = """
SELECT column_name, null_count FROM (
  UNPIVOT (SELECT count_if(id IS NULL) AS id, count_if(purchase_date IS NULL) AS purchase_date,
                  count_if(customer_id IS NULL) AS customer_id, count_if(title IS NULL) AS title,
                  count_if(quantity IS NULL) AS quantity,
                  count_if(item_price IS NULL OR isnan(item_price)) AS item_price,
                  count_if(total_amount IS NULL OR isnan(total_amount)) AS total_amount,
                  count_if(profit IS NULL OR isnan(profit)) AS profit,
                  count_if(category IS NULL) AS category, count_if(ship_city IS NULL) AS ship_city,
                  count_if(ship_state IS NULL) AS ship_state,
                  count_if(processed IS NULL) AS processed,
                  count_if(created_at IS NULL) AS created_at FROM staging_oltp)
  ON COLUMNS(*) INTO NAME column_name VALUE null_count)"""

PROFILE_DISTINCT_SQL = """
SELECT column_name, data_type, non_null_count, distinct_count FROM (
  SELECT 'id' AS column_name, 'bigint' AS data_type, count(id) AS non_null_count, count(DISTINCT id) AS distinct_count FROM staging_oltp
  UNION ALL SELECT 'purchase_date', 'string', count(purchase_date), count(DISTINCT purchase_date) FROM staging_oltp
  UNION ALL SELECT 'customer_id', 'string', count(customer_id), count(DISTINCT customer_id) FROM staging_oltp
  UNION ALL SELECT 'title', 'string', count(title), count(DISTINCT title) FROM staging_oltp
  UNION ALL SELECT 'quantity', 'int', count(quantity), count(DISTINCT quantity) FROM staging_oltp
  UNION ALL SELECT 'item_price', 'double', count(item_price), count(DISTINCT item_price) FROM staging_oltp
  UNION ALL SELECT 'total_amount', 'double', count(total_amount), count(DISTINCT total_amount) FROM staging_oltp
  UNION ALL SELECT 'profit', 'double', count(profit), count(DISTINCT profit) FROM staging_oltp
  UNION ALL SELECT 'category', 'string', count(category), count(DISTINCT category) FROM staging_oltp
  UNION ALL SELECT 'ship_city', 'string', count(ship_city), count(DISTINCT ship_city) FROM staging_oltp
  UNION ALL SELECT 'ship_state', 'string', count(ship_state), count(DISTINCT ship_state) FROM staging_oltp
  UNION ALL SELECT 'processed', 'boolean', count(processed), count(DISTINCT processed) FROM staging_oltp
  UNION ALL SELECT 'created_at', 'timestamp', count(created_at), count(DISTINCT created_at) FROM staging_oltp)"""

CHECK_UNIQUE_SQL = """
SELECT 'staging_oltp' AS table_name, 'id' AS key_column, CAST(id AS VARCHAR) AS key_value, count(*) AS occurrences
FROM staging_oltp WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'gb_cache', 'cache_key', cache_key, count(*) FROM gb_cache
WHERE cache_key IS NOT NULL GROUP BY cache_key HAVING count(*) > 1
UNION ALL SELECT 'profit_ranges', 'profit_range_id', CAST(profit_range_id AS VARCHAR), count(*) FROM profit_ranges
WHERE profit_range_id IS NOT NULL GROUP BY profit_range_id HAVING count(*) > 1
UNION ALL SELECT 'profit_ranges', 'range_name', range_name, count(*) FROM profit_ranges
WHERE range_name IS NOT NULL GROUP BY range_name HAVING count(*) > 1"""


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.null_counts(tables.staging(spark, data_dir))


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.profile_nulls(tables.staging(spark, data_dir))


def profile_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.profile_distinct(tables.staging(spark, data_dir))


def profile_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.profile_distinct_approx(tables.staging(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys the warehouse declares unique, checked on the staged lines and
    the lookup tables."""
    return q.check_unique([
        (tables.staging(spark, data_dir), "staging_oltp", "id"),
        (tables.volume_cache(spark, data_dir), "gb_cache", "cache_key"),
        (tables.profit_ranges(spark, data_dir), "profit_ranges", "profit_range_id"),
        (tables.profit_ranges(spark, data_dir), "profit_ranges", "range_name"),
    ])

# Expected rows in SQL (DuckDB): null profile per staging column, percent rounded half up
# in integer arithmetic.
PROFILE_NULLS_SQL = """
WITH c AS (""" + NULL_COUNTS_SQL + """),
n AS (SELECT count(*) AS rows FROM staging_oltp),
cols(position, column_name, data_type) AS (VALUES
  (1, 'id', 'bigint'), (2, 'purchase_date', 'string'), (3, 'customer_id', 'string'),
  (4, 'title', 'string'), (5, 'quantity', 'int'), (6, 'item_price', 'double'),
  (7, 'total_amount', 'double'), (8, 'profit', 'double'), (9, 'category', 'string'),
  (10, 'ship_city', 'string'), (11, 'ship_state', 'string'), (12, 'processed', 'boolean'),
  (13, 'created_at', 'timestamp'))
SELECT cols.position, cols.column_name, cols.data_type, n.rows - c.null_count AS non_null_count,
       c.null_count,
       CASE WHEN n.rows = 0 THEN 0.0
            ELSE ((2 * c.null_count * 10000 + n.rows) // (2 * n.rows)) / 100.0 END AS null_percent
FROM cols JOIN c USING (column_name), n"""
