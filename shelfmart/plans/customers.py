"""Customer reports over the loaded warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmart.plans import common
from shelfmart.plans.reports import WAREHOUSE_SQL
from shelfmart.plans.warehouse import fact

# Lower edges of the lifetime-spend bands, in INR; the last band is open.
SPEND_EDGES = (0, 5000, 10000, 25000, 50000)

# Expected rows in SQL (DuckDB).
SALES_BY_CUSTOMER_SEGMENT_SQL = "WITH " + WAREHOUSE_SQL + """,
spend AS (SELECT customer_id, count(*) AS n, sum(total_amount) AS spent, sum(profit) AS profit FROM fact GROUP BY 1),
bands AS (SELECT e AS min_spend, lead(e) OVER (ORDER BY e) AS max_spend FROM unnest([0, 5000, 10000, 25000, 50000]) t(e))
SELECT CAST(min_spend AS DECIMAL(12,2)) AS min_spend, CAST(max_spend AS DECIMAL(12,2)) AS max_spend,
       count(*) AS customers, CAST(sum(n) AS BIGINT) AS total_sales, sum(spent) AS total_revenue, sum(profit) AS total_profit
FROM spend JOIN bands ON spent >= min_spend AND (max_spend IS NULL OR spent < max_spend) GROUP BY 1, 2"""

CUSTOMER_RETENTION_SQL = "WITH " + WAREHOUSE_SQL + """,
firsts AS (SELECT customer_id, date_trunc('month', min(purchase_date)) AS cohort FROM fact GROUP BY 1),
active AS (SELECT cohort, datediff('month', cohort, purchase_date) AS m, count(DISTINCT customer_id) AS n,
                  sum(total_amount) AS revenue FROM fact JOIN firsts USING (customer_id) GROUP BY 1, 2),
sizes AS (SELECT cohort, count(*) AS size FROM firsts GROUP BY 1)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(m AS INT) AS months_since, size AS cohort_customers,
       n AS active_customers, n / size AS retention, revenue AS total_revenue
FROM active JOIN sizes USING (cohort)"""


def sales_by_customer_segment(spark: SparkSession, data_dir: str, edges: tuple = SPEND_EDGES) -> DataFrame:
    """Customers, lines, revenue and profit per band of lifetime spend.

    A customer belongs to the last of ``edges`` that the spend reaches."""
    spend = fact(common.warehouse(spark, data_dir)).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("total_amount").alias("spent"), F.sum("profit").alias("profit"))
    low, high = F.lit(None), F.lit(None)
    for edge, after in zip(edges, (*edges[1:], None)):
        reached = F.col("spent") >= F.lit(edge)
        low, high = F.when(reached, F.lit(edge)).otherwise(low), F.when(reached, F.lit(after)).otherwise(high)
    return (spend.groupBy(low.cast("decimal(12,2)").alias("min_spend"), high.cast("decimal(12,2)").alias("max_spend"))
                 .agg(F.count(F.lit(1)).alias("customers"), F.sum("sales").alias("total_sales"),
                      F.sum("spent").cast("decimal(22,2)").alias("total_revenue"),
                      F.sum("profit").cast("decimal(20,2)").alias("total_profit")))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which share of each month's new customers buys again, month by month.

    Lines are first summed per customer and month, so a window holds at most one row
    for each month of a customer."""
    month = F.trunc("purchase_date", "month")
    monthly = (fact(common.warehouse(spark, data_dir)).groupBy("customer_id", month.alias("month"))
               .agg(F.sum("total_amount").alias("spent")))
    placed = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    active = placed.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("spent").cast("decimal(22,2)").alias("total_revenue"))
    # Every customer of a cohort is active in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_customers", size).select(
        "cohort_month", "months_since", "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"), "total_revenue")
