"""The star schema fed by a stream of staging files.

Each micro-batch is one load, named by its batch id, see :mod:`shelfmart.plans.loads`.  A batch
that arrives again after a stop is found in the log and adds nothing, and the checkpoint lets the
next run go on after the last finished batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfmart import schemas
from shelfmart.plans.loads import append_load
from shelfmart.sources.load_log import LoadLog


def start_warehouse_stream(spark: SparkSession, source_dir: str, ranges: DataFrame, root: str,
                           files_per_batch: int = 16, available_now: bool = True) -> StreamingQuery:
    """Load the Parquet files that land in ``source_dir`` into the warehouse below ``root``."""
    stream = (spark.readStream.schema(schemas.STAGING).option("maxFilesPerTrigger", files_per_batch)
                   .parquet(source_dir))
    log = LoadLog(spark, root)
    writer = (stream.writeStream.option("checkpointLocation", f"{root}/_checkpoint")
                    .foreachBatch(lambda batch, number: append_load(log, f"batch-{number}", batch, ranges)))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def streamed_sales(log: LoadLog) -> DataFrame:
    """Every sale of all finished batches with its ids and the text of its members."""
    sales = log.table("fact_sales").drop("sale_id")
    for table, id_col in (("dim_book", "book_id"), ("dim_customer", "customer_id"), ("dim_category", "category_id"),
                          ("dim_location", "location_id")):
        sales = sales.join(log.table(table), id_col)
    return sales.select(
        "source_id", "date_id", "book_id", "customer_id", "category_id", "location_id", "profit_range_id", "quantity",
        "item_price", "total_amount", "profit", F.col("profit_margin"), "purchase_date", "title", "customer_code",
        "category_name", "city", "state")


def run_warehouse_stream(spark: SparkSession, source_dir: str, ranges: DataFrame, root: str,
                         files_per_batch: int = 16) -> DataFrame:
    """Load every landed file, then return all sales so far."""
    start_warehouse_stream(spark, source_dir, ranges, root, files_per_batch).awaitTermination()
    return streamed_sales(LoadLog(spark, root))
