"""Incremental appends and lifetime merges are safe to repeat."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.operators import dimensions as dims
from shelfmart.operators import staging as stg
from shelfmart.plans import loads, reports, staging
from shelfmart.plans import warehouse as wh_plan
from shelfmart.session import new_run_dir
from shelfmart.sources import tables
from shelfmart.sources.load_log import LoadLog
from tests.oracle import assert_same_rows, rows_of_spark


def test_incremental_load_matches_sql(spark, sf001):
    assert_same_rows(reports.incremental_load(spark, sf001), sf001, reports.INCREMENTAL_LOAD_SQL)


def test_rerun_of_append_adds_nothing(spark, sf0001):
    lines = tables.staging(spark, sf0001)
    wh = wh_plan.full_refresh(spark, lines.where(F.col("processed")),
                              tables.profit_ranges(spark, sf0001), new_run_dir(spark, "t-inc"))
    wh_plan.append_pending(wh, lines)
    first = sorted(rows_of_spark(reports.incremental_fact(wh)))
    wh_plan.append_pending(wh, lines)
    second = sorted(rows_of_spark(reports.incremental_fact(wh)))
    assert first == second
    ids = [r[0] for r in first]
    assert len(ids) == len(set(ids))
    for name, key in [("dim_book", "book_id"), ("dim_customer", "customer_id"),
                      ("dim_category", "category_id"), ("dim_location", "location_id")]:
        d = wh.table(name)
        n = d.count()
        assert d.select(key).distinct().count() == n
        assert d.agg(F.min(key), F.max(key)).first() == (1, n)


def test_full_refresh_publishes_new_version(spark, sf0001):
    root = new_run_dir(spark, "t-refresh")
    lines = tables.staging(spark, sf0001)
    ranges = tables.profit_ranges(spark, sf0001)
    first = wh_plan.full_refresh(spark, lines, ranges, root)
    second = wh_plan.full_refresh(spark, lines, ranges, root)
    assert first.path != second.path
    assert wh_plan.current(spark, root).path == second.path
    assert wh_plan.fact(first).count() == wh_plan.fact(second).count()


def test_merge_step_is_repeatable(spark, sf0001):
    run = new_run_dir(spark, "t-merge")
    wh = staging.common.warehouse(spark, sf0001, processed_only=True)
    totals = wh.customers().select("customer_code", "first_purchase_date", "total_purchases", "total_amount_spent")
    log = LoadLog(spark, run)
    staging.add_lifetime_part(log, totals, wh.table("load_log"))
    lines = tables.staging(spark, sf0001)
    waiting = stg.accepted_lines(stg.stage_sales(
        lines.where(~F.coalesce(F.col("processed"), F.lit(False)))))
    once = staging.merge_lifetime_totals(log, waiting)
    assert log.last("ids").count() == waiting.count(), "a merge writes its own lines' ids only"
    twice = staging.merge_lifetime_totals(LoadLog(spark, run), waiting)
    assert sorted(rows_of_spark(once)) == sorted(rows_of_spark(twice))
    assert LoadLog(spark, run).last("ids").count() == LoadLog(spark, run).last("totals").count() == 0
    assert_same_rows(dims.report_types(once), sf0001, staging.MERGE_CUSTOMER_LIFETIME_SQL)


def test_customer_totals_follow_an_append_and_a_stop(spark, sf0001, monkeypatch):
    """The load stops after the fact, before the quarantine and the load log."""
    lines = tables.staging(spark, sf0001)
    wh = wh_plan.full_refresh(spark, lines.where(F.col("processed")),
                              tables.profit_ranges(spark, sf0001), new_run_dir(spark, "t-stop"))
    write = wh_plan._write

    def stop(df, path, *args, **kwargs):
        if path.endswith("load_log"):
            raise KeyboardInterrupt
        write(df, path, *args, **kwargs)

    monkeypatch.setattr(wh_plan, "_write", stop)
    with pytest.raises(KeyboardInterrupt):
        wh_plan.append_pending(wh, lines)
    monkeypatch.undo()
    wh_plan.append_pending(wh, lines)
    found = {r.customer_code: (r.total_purchases, r.total_amount_spent) for r in wh.customers().collect()}
    accepted = stg.accepted_lines(stg.stage_sales(lines))
    wanted = {r.customer_code: (r.total_purchases, r.total_amount_spent) for r in dims.customer_totals(accepted).collect()}
    assert found == wanted
    quarantine = wh.table("quarantine")
    assert quarantine.count() == quarantine.distinct().count()


def test_large_totals_are_kept_and_never_become_null(spark):
    day = dt.date(2020, 1, 1)
    lines = spark.createDataFrame([("A", day, Decimal("9999999999.99")), ("A", day, Decimal("0.02")), ("B", day, None)],
                                  "customer_code string, purchase_date date, total_amount decimal(12,2)")
    totals = dims.customer_totals(lines)
    merged = {r.customer_code: r for r in dims.sum_customer_totals(totals.union(dims.customer_totals(lines))).collect()}
    assert merged["A"].total_amount_spent == Decimal("20000000000.02") and merged["A"].total_purchases == 4
    assert merged["B"].total_amount_spent is None
    with pytest.raises(Exception, match="total_amount_spent exceeds"):
        dims.report_types(totals).collect()


def test_a_load_sends_no_growing_dimension_through_the_driver(spark, sf0001, monkeypatch):
    plans = []

    def seen(build):
        def wrapped(*args, **options):
            if isinstance(args[0], DataFrame):
                plans.append(args[0]._jdf.queryExecution().executedPlan().toString())
            rows = build(*args, **options)
            plans.append(rows._jdf.queryExecution().executedPlan().toString())
            return rows
        return wrapped

    monkeypatch.setattr(loads, "fact_sales", seen(loads.fact_sales))
    monkeypatch.setattr(dims, "sequence_numbers", seen(dims.sequence_numbers))
    loads.append_load(LoadLog(spark, new_run_dir(spark, "t-load")), "first", tables.staging(spark, sf0001),
                      tables.profit_ranges(spark, sf0001))
    joins = [line for plan in plans for line in plan.splitlines() if "Join [title" in line or "Join [customer_code" in line]
    assert len(joins) >= 4 and all("SortMergeJoin" in line for line in joins)
