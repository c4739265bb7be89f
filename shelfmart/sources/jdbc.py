"""Read a query result from a relational database in parallel slices.

Credentials and the URL come from the caller.  The query is wrapped as a
derived table and split into ``num_partitions`` reads by ranges of a
numeric key, each issued by its own task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_query(spark: SparkSession, url: str, query: str, key: str, lower: int, upper: int,
               num_partitions: int, properties: dict[str, str] | None = None,
               fetch_size: int = 10_000) -> DataFrame:
    """Rows of ``query``, read as ``num_partitions`` key ranges between
    ``lower`` and ``upper`` (rows outside still land in the end ranges)."""
    reader = (spark.read.format("jdbc")
              .option("url", url)
              .option("dbtable", f"({query}) AS q")
              .option("partitionColumn", key)
              .option("lowerBound", str(lower))
              .option("upperBound", str(upper))
              .option("numPartitions", str(num_partitions))
              .option("fetchsize", str(fetch_size)))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 10_000, mode: str = "append") -> None:
    """Write ``df`` to ``table`` with batched inserts from every task."""
    writer = (df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
