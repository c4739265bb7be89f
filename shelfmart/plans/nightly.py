"""The scheduled run: from staged lines to the enriched sales file that models are built on.

Everything that outlives a run is below one folder::

    warehouse/   versions of the star schema, see shelfmart.plans.warehouse
    titles/      answers of the title search so far
    volumes/     answers of the volume search so far
    export/      versions of the sales file as header CSV; readers follow the last one

The loaded fact is checked before any request is sent.  If the check fails, the run stops and
readers keep the last export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfmart.operators import enrichment as enr
from shelfmart.operators.reports import sales_book_extract
from shelfmart.operators.transports import RecordedTitleSearch, RecordedVolumeSearch
from shelfmart.plans import enrichment
from shelfmart.plans import warehouse as wh_plan
from shelfmart.plans.exports import EXTRACT_SCHEMA
from shelfmart.session import new_run_dir
from shelfmart.sources import tables
from shelfmart.sources.csv_files import read_csv, write_csv
from shelfmart.sources.published import latest_version, new_version, publish

EXPORT_SCHEMA = T.StructType([
    *EXTRACT_SCHEMA.fields,
    T.StructField("google_rating", T.DoubleType()), T.StructField("google_ratings_count", T.IntegerType()),
    T.StructField("google_page_count", T.IntegerType()), T.StructField("google_categories", T.StringType()),
    T.StructField("google_description", T.StringType()),
])


def current_export(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the last sales file that a run below ``root`` has finished."""
    return read_csv(spark, latest_version(spark, f"{root}/export"), EXPORT_SCHEMA)


def run_export(spark: SparkSession, data_dir: str, root: str, title_search=None, volume_search=None,
               staging: DataFrame | None = None) -> DataFrame:
    """Load the warehouse, check it, look up the titles and write the enriched sales file.

    Returns the file's rows: one per accepted line, with the book's age and author and the
    five volume columns.  Rejected lines are in the warehouse's quarantine with their reasons.  Only
    titles without an answer so far are asked for, of ``title_search`` and ``volume_search`` (by
    default the recorded replies in ``data_dir``).  ``staging`` replaces the staged lines of ``data_dir``.
    """
    lines = tables.staging(spark, data_dir) if staging is None else staging
    wh = wh_plan.full_refresh(spark, lines, tables.profit_ranges(spark, data_dir), f"{root}/warehouse",
                              check=wh_plan.check_fact)

    keys = enr.lookup_keys(lines)
    titles = enrichment.answer_titles(
        keys, title_search or RecordedTitleSearch(tables.title_replies(spark, data_dir)), f"{root}/titles")
    cache = f"{root}/volumes"
    enrichment.open_volume_cache(spark, data_dir, cache)
    enrichment.answer_volumes(
        keys, titles, volume_search or RecordedVolumeSearch(tables.volume_replies(spark, data_dir), keep=True),
        cache, new_run_dir(spark, "volume-lookup"))

    books = wh_plan.write_enriched_books(wh, titles, wh.table_path("dim_book_enriched"))
    sales = sales_book_extract(wh_plan.fact(wh), books, wh.table("dim_customer"), wh.table("dim_category"))
    version = new_version(f"{root}/export")
    write_csv(enr.attach_volume_results(sales, spark.read.parquet(cache)).select(*EXPORT_SCHEMA.names), version)
    publish(spark, f"{root}/export", version)
    return current_export(spark, root)


def enriched_sales_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched sales file of a first scheduled run."""
    return run_export(spark, data_dir, new_run_dir(spark, "nightly"))
