"""Read the raw input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmart import schemas
from shelfmart.sources.legacy_cache import path_exists


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the declared schema of ``name``.

    A declared schema keeps types stable whatever the files hold and lets the
    Parquet scan prune columns and push filters down.
    """
    schema = schemas.INPUT_TABLES[name]
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staging_oltp")


def title_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ol_replies")


def volume_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gb_replies")


def volume_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earlier lookup cache; no rows if there is none yet."""
    if not path_exists(spark, f"{data_dir.rstrip('/')}/gb_cache.parquet"):
        return spark.createDataFrame([], schemas.VOLUME_CACHE)
    return read_table(spark, data_dir, "gb_cache")


def profit_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "profit_ranges")
