"""Import a volume-lookup cache kept as one JSON object.

The old format maps each title key to ``{rating, count, pages, categories,
desc}`` in a single document.  Such a document cannot be split, so one task
parses it; the keyed table it becomes is the form every later job reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENTRY = T.StructType([
    T.StructField("rating", T.DoubleType()), T.StructField("count", T.IntegerType()),
    T.StructField("pages", T.IntegerType()), T.StructField("categories", T.StringType()),
    T.StructField("desc", T.StringType()),
])
CACHE_TABLE = T.StructType([
    T.StructField("cache_key", T.StringType()), T.StructField("rating", T.DoubleType()),
    T.StructField("ratings_count", T.IntegerType()), T.StructField("page_count", T.IntegerType()),
    T.StructField("categories", T.StringType()), T.StructField("description", T.StringType()),
])


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_legacy_cache(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the cache document at ``path``; no rows when it is absent."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], CACHE_TABLE)
    doc = spark.read.text(path, wholetext=True)
    entries = doc.select(F.explode(F.from_json("value", T.MapType(T.StringType(), ENTRY),
                                               {"mode": "FAILFAST"})).alias("cache_key", "e"))
    return entries.select("cache_key", F.col("e.rating").alias("rating"),
                          F.col("e.count").alias("ratings_count"),
                          F.col("e.pages").alias("page_count"),
                          F.col("e.categories").alias("categories"),
                          F.col("e.desc").alias("description"))


def import_legacy_cache(spark: SparkSession, path: str, table_path: str) -> DataFrame:
    """Write the legacy document as the keyed cache table and read it back."""
    read_legacy_cache(spark, path).write.parquet(table_path)
    return spark.read.schema(CACHE_TABLE).parquet(table_path)
