"""Daily sales totals kept up to date from staging files as they land.

Each micro-batch types and checks its lines with the staging rules and
updates per-day totals in Spark's state store.  No watermark is set on
purpose: lines may reach staging hundreds of days after the purchase and
none may be dropped.  The state holds one row per purchase day, so it grows
with the calendar, not with the lines.  Each batch writes the full table of
totals to a new folder named by its batch id and a unique attempt name, so
nothing is ever overwritten; a replayed batch writes the same rows again
under another attempt.  A finished attempt is entered in a log, and readers take
the last one entered, never an attempt that a stop cut off.  The
checkpoint lets a restarted query continue from the last completed batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfmart import schemas
from shelfmart.operators.staging import accepted_lines, stage_sales


_FINISHED = "batch long, path string"


def daily_totals(lines: DataFrame) -> DataFrame:
    """Per purchase day of accepted lines: count, revenue and profit."""
    accepted = accepted_lines(stage_sales(lines))
    return accepted.groupBy("purchase_date").agg(
        F.count(F.lit(1)).alias("total_sales"),
        F.sum("total_amount").alias("total_revenue"),
        F.sum("profit").alias("total_profit"))


def start_daily_sales(spark: SparkSession, source_dir: str, checkpoint_dir: str,
                      output_dir: str, files_per_batch: int = 1,
                      available_now: bool = True) -> StreamingQuery:
    """Start the stream from Parquet files landing in ``source_dir``."""
    stream = (spark.readStream.schema(schemas.STAGING)
              .option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))

    def publish(batch: DataFrame, batch_id: int) -> None:
        attempt = "a" + uuid.uuid4().hex
        path = f"{output_dir}/batch={batch_id}/attempt={attempt}"
        batch.write.parquet(path)
        (spark.createDataFrame([(batch_id, path)], _FINISHED).coalesce(1)
              .write.mode("append").json(f"{output_dir}/_finished"))

    writer = (daily_totals(stream).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """The totals written by the last completed batch."""
    finished = spark.read.schema(_FINISHED).json(f"{output_dir}/_finished")
    return spark.read.parquet(finished.agg(F.max_by("path", "batch")).first()[0])


def run_daily_sales(spark: SparkSession, source_dir: str, work_dir: str,
                    files_per_batch: int = 1) -> DataFrame:
    """Process every landed file, then return the final daily totals."""
    query = start_daily_sales(spark, source_dir, f"{work_dir}/checkpoint", f"{work_dir}/totals",
                              files_per_batch)
    query.awaitTermination()
    return latest_totals(spark, f"{work_dir}/totals")
