"""Export jobs: CSV files that round-trip exactly, and the modeling extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfmart import schemas
from shelfmart.plans import reports
from shelfmart.session import new_run_dir
from shelfmart.sources import tables
from shelfmart.sources.csv_files import read_csv, write_csv
from shelfmart.sources.published import latest_version, new_version, publish

EXTRACT_SCHEMA = T.StructType([
    T.StructField("source_id", T.LongType()), T.StructField("purchase_date", T.DateType()),
    T.StructField("customer_code", T.StringType()), T.StructField("title", T.StringType()),
    T.StructField("item_price", T.DecimalType(10, 2)),
    T.StructField("total_amount", T.DecimalType(12, 2)),
    T.StructField("quantity", T.IntegerType()), T.StructField("category", T.StringType()),
    T.StructField("book_age", T.IntegerType()), T.StructField("author", T.StringType()),
])


def export_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every staging line as header CSV and read it back typed."""
    path = f"{new_run_dir(spark, 'staging-csv')}/csv"
    write_csv(tables.staging(spark, data_dir), path)
    return read_csv(spark, path, schemas.STAGING)


def extract_for_modeling(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the modeling extract as header CSV, skipped when empty, and
    return the rows read back (none when nothing was written).

    A later extract to the same ``path`` replaces this one for its readers, see
    :func:`shelfmart.sources.published.latest_version`."""
    path = path or new_run_dir(spark, "model-extract")
    version = new_version(path)
    extract = reports.sales_book_extract(spark, data_dir)
    if not write_csv(extract, version, skip_empty=True):
        return spark.createDataFrame([], EXTRACT_SCHEMA)
    publish(spark, path, version)
    return read_csv(spark, latest_version(spark, path), EXTRACT_SCHEMA)

# Expected rows in SQL (DuckDB): the CSV round trip returns the staging lines unchanged.
EXPORT_CSV_ROUNDTRIP_SQL = "SELECT * FROM staging_oltp"


def _extract_sql() -> str:
    from shelfmart.plans.reports import SALES_BOOK_EXTRACT_SQL
    return SALES_BOOK_EXTRACT_SQL


# Expected rows in SQL (DuckDB): the modeling extract read back from its CSV files.
EXTRACT_FOR_MODELING_SQL = _extract_sql()
