"""CSV exports round-trip exactly; the raw shop export conforms."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from shelfmart import schemas
from shelfmart.plans import exports, reports
from shelfmart.session import new_run_dir
from shelfmart.sources import csv_files, tables
from shelfmart.sources.csv_files import read_csv, write_csv
from shelfmart.sources.sales_export import read_sales_export


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_staging_round_trip(spark, odd):
    back = {r["id"]: r for r in exports.export_csv_roundtrip(spark, odd).collect()}
    orig = tables.staging(spark, odd).collect()
    assert len(back) == len(orig)
    for r in orig:
        assert all(_same(x, y) for x, y in zip(r, back[r["id"]])), r["id"]


def test_extract_round_trip(spark, sf001):
    back = sorted(tuple(r) for r in exports.extract_for_modeling(spark, sf001).collect())
    orig = sorted(tuple(r) for r in reports.sales_book_extract(spark, sf001).collect())
    assert back == orig


def test_tricky_text_survives(spark):
    # Made-up values for the test: commas, quotes, newlines, outer and no-break spaces.
    texts = ['a, "b"\nc', "", None, "  x  ", " y\t", "\\", '"', "é", "#c"]
    df = spark.createDataFrame([(i, t, 1.5, dt.datetime(2020, 1, 2, 3, 4, 5, 6))
                                for i, t in enumerate(texts)],
                               "id long, t string, x double, ts timestamp_ntz")
    path = f"{new_run_dir(spark, 't-csv')}/csv"
    assert write_csv(df, path)
    back = sorted(tuple(r) for r in read_csv(spark, path, df.schema).collect())
    assert back == sorted(tuple(r) for r in df.collect())


def test_empty_extract_writes_nothing(spark):
    path = f"{new_run_dir(spark, 't-empty')}/csv"
    empty = spark.createDataFrame([], exports.EXTRACT_SCHEMA)
    assert write_csv(empty, path, skip_empty=True) is False


def test_missing_optional_column_is_null(spark):
    df = spark.createDataFrame([(1, "2020-01-01", "C1", "T", 1, 1.0, 1.0, 0.5)],
                               "`source_id` long, `Purchase-date` string, `Customer ID` string, "
                               "`Title` string, `Quantity` int, `Item Price` double, "
                               "`Total_Amount` double, `Profit (INR)` double")
    path = f"{new_run_dir(spark, 't-export')}/csv"
    write_csv(df, path)
    row = read_sales_export(spark, path).first()
    assert row["ship_city"] is None and row["title"] == "T" and row["quantity"] == 1


def test_missing_required_column_fails(spark):
    import pytest
    df = spark.createDataFrame([(1, "T")], "`source_id` long, `Title` string")
    path = f"{new_run_dir(spark, 't-export2')}/csv"
    write_csv(df, path)
    with pytest.raises(ValueError):
        read_sales_export(spark, path)


def test_staging_schema_is_declared(spark, sf0001):
    assert tables.staging(spark, sf0001).schema == schemas.STAGING


def test_first_existing_path(spark, sf0001):
    import os

    from shelfmart.sources.csv_files import first_existing
    real = os.path.join(sf0001, "staging_oltp.parquet")
    missing = os.path.join(sf0001, "no_such_table.parquet")
    assert first_existing(spark, [missing, real]) == real
    assert first_existing(spark, [missing]) is None


def test_exports_match_sql(spark, sf001, odd):
    from tests.oracle import assert_same_rows
    for d in (sf001, odd):
        assert_same_rows(exports.export_csv_roundtrip(spark, d), d, exports.EXPORT_CSV_ROUNDTRIP_SQL)
        assert_same_rows(exports.extract_for_modeling(spark, d), d, exports.EXTRACT_FOR_MODELING_SQL)


def test_files_hold_a_limited_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(csv_files, "FILE_ROWS", 10)
    path = new_run_dir(spark, "t-csv-files")
    write_csv(spark.range(25).coalesce(1), path)
    back = read_csv(spark, path, spark.range(0).schema).groupBy(F.input_file_name()).count().collect()
    assert sorted(r["count"] for r in back) == [5, 10, 10]
