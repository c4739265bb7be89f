"""Shared job steps: build each warehouse or lookup result once per session.

Reports, checks and model jobs read the warehouse tables, as a data team
would after a nightly load; the first job that needs a warehouse for an
input folder builds it in the shared work folder and later jobs reuse it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shelfmart.plans import warehouse as wh_plan
from shelfmart.session import new_run_dir
from shelfmart.sources import tables

_BUILT: dict[tuple, object] = {}


def input_state(spark: SparkSession, data_dir: str) -> tuple:
    """Number of the files below ``data_dir`` and a hash of their paths, sizes and times.

    Only the listing is read, not the files."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(data_dir)
                  .select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("h")))
    return tuple(files.agg(F.count("h"), F.sum("h")).first())


def remember(spark: SparkSession, data_dir: str, name: str, build, **parameters):
    """Build ``name`` once for this session, these input files and ``parameters``."""
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), input_state(spark, data_dir), name,
           tuple(sorted(parameters.items())))
    if key not in _BUILT:
        _BUILT[key] = build()
    return _BUILT[key]


def warehouse(spark: SparkSession, data_dir: str,
              processed_only: bool = False) -> wh_plan.Warehouse:
    """The full-refresh warehouse of the staging lines in ``data_dir``.

    ``processed_only`` loads only lines an earlier load took (processed
    true).
    """
    def build():
        staging = tables.staging(spark, data_dir)
        if processed_only:
            staging = staging.where(F.col("processed"))
        root = new_run_dir(spark, "warehouse")
        return wh_plan.full_refresh(spark, staging, tables.profit_ranges(spark, data_dir), root)

    return remember(spark, data_dir, "warehouse", build, processed_only=processed_only)


def enriched_books(spark: SparkSession, data_dir: str):
    """The book dimension of :func:`warehouse` filled from the title lookups
    (the dimension load fed by the enrichment output)."""
    def build():
        from shelfmart.plans.enrichment import title_lookup_results
        wh = warehouse(spark, data_dir)
        path = new_run_dir(spark, "dim-book-enriched")
        wh_plan.write_enriched_books(wh, title_lookup_results(spark, data_dir), path)
        return path

    return spark.read.parquet(remember(spark, data_dir, "dim-book-enriched", build))
