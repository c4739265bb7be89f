"""Warehouse load and reports against expected-rows SQL, plus report invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfmart.plans import reports as jobs
from tests.oracle import assert_same_rows

CASES = [
    ("load_warehouse", jobs.LOAD_WAREHOUSE_SQL),
    ("sales_by_category", jobs.SALES_BY_CATEGORY_SQL),
    ("sales_by_date", jobs.SALES_BY_DATE_SQL),
    ("sales_by_location", jobs.SALES_BY_LOCATION_SQL),
    ("verify_load", jobs.VERIFY_LOAD_SQL),
    ("warehouse_quality_report", jobs.WAREHOUSE_QUALITY_REPORT_SQL),
    ("training_star_join", jobs.TRAINING_STAR_JOIN_SQL),
    ("sales_by_fiscal_quarter", jobs.SALES_BY_FISCAL_QUARTER_SQL),
    ("rejects_by_rule", jobs.REJECTS_BY_RULE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, odd), odd, sql)


def test_reports_are_ordered(spark, sf001):
    cat = [r["total_revenue"] for r in jobs.sales_by_category(spark, sf001).collect()]
    assert cat == sorted(cat, reverse=True)
    days = [r["full_date"] for r in jobs.sales_by_date(spark, sf001).collect()]
    assert days == sorted(days)


def test_reports_reconcile_with_fact(spark, sf001):
    fact = jobs.load_warehouse(spark, sf001)
    total = fact.agg(F.sum("total_amount"), F.count(F.lit(1))).first()
    for report in (jobs.sales_by_category, jobs.sales_by_date, jobs.sales_by_location):
        got = report(spark, sf001).agg(F.sum("total_revenue"), F.sum("total_sales")).first()
        assert got[0] == total[0] and got[1] == total[1]


def test_sale_ids_unique_and_keys_resolved(spark, sf001):
    fact = jobs.load_warehouse(spark, sf001)
    assert fact.select("sale_id").distinct().count() == fact.count()
    nulls = fact.where(F.col("book_id").isNull() | F.col("customer_id").isNull() |
                       F.col("category_id").isNull() | F.col("location_id").isNull())
    assert nulls.count() == 0


def test_band_edges(spark):
    from decimal import Decimal as D

    from shelfmart.operators.facts import assign_range
    ranges = spark.createDataFrame(
        [(1, "Very Low", D("0"), D("20")), (2, "Low", D("20"), D("50")),
         (3, "Medium", D("50"), D("100")), (4, "High", D("100"), D("200")),
         (5, "Very High", D("200"), D("999999"))],
        "profit_range_id long, range_name string, min_profit decimal(10,2), max_profit decimal(10,2)")
    lines = spark.createDataFrame(
        [(1, D("20.00")), (2, D("200.00")), (3, D("-0.01")), (4, D("999999.00")), (5, None),
         (6, D("0.00")), (7, D("19.99"))], "id long, profit decimal(10,2)")
    for limit in (10_000, 2):
        got = {r["id"]: r["range_name"] for r in
               assign_range(lines, "profit", ranges, max_broadcast_rows=limit).collect()}
        assert got == {1: "Low", 2: "Very High", 3: None, 4: None, 5: None, 6: "Very Low",
                       7: "Very Low"}


def test_margin_half_even(spark):
    from decimal import Decimal as D

    from shelfmart.functions.money import margin_percent
    df = spark.createDataFrame(
        [(D("1.00"), D("800.00")), (D("1.00"), D("0.00")), (D("20.00"), D("200.00")),
         (D("50.00"), D("600.00")), (D("15.00"), D("1.00")), (D("-3.00"), D("800.00"))],
        "p decimal(10,2), t decimal(12,2)")
    got = [r[0] for r in df.select(margin_percent(F.col("p"), F.col("t"))).collect()]
    assert got == [D("0.12"), None, D("10.00"), D("8.33"), None, D("-0.38")]
