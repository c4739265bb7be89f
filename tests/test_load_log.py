"""Loads that build on each other: replayed, streamed and summarised."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from shelfmart.plans import load_summaries, loads, reports, warehouse
from shelfmart.session import new_run_dir
from shelfmart.sources import tables
from shelfmart.sources.load_log import LoadLog
from shelfmart.streaming.warehouse_stream import run_warehouse_stream, streamed_sales
from tests.oracle import assert_same_rows, rows_of_spark


def some_lines(spark, folder):
    """Staging lines of few years, some without a time."""
    lines = tables.staging(spark, folder)
    return lines.where("created_at is null or year(created_at) in (2019, 2020)")


def named_sales(log):
    """Every sale with the texts that its ids stand for."""
    return sorted(rows_of_spark(streamed_sales(log).drop("book_id", "customer_id", "category_id", "location_id")), key=str)


def expected_sales(spark, folder, lines):
    """The same from a full load."""
    full = warehouse.full_refresh(spark, lines, tables.profit_ranges(spark, folder), new_run_dir(spark, "t-full"))
    fact = warehouse.fact(full).drop("sale_id")
    for table, columns in (("dim_book", ["book_id", "title"]), ("dim_customer", ["customer_id", "customer_code"]),
                           ("dim_category", ["category_id", "category_name"]), ("dim_location", ["location_id", "city", "state"])):
        fact = fact.join(full.table(table).select(*columns), columns[0]).drop(columns[0])
    return full, sorted(rows_of_spark(fact), key=str)


def test_replayed_loads_match_sql(spark, odd):
    assert_same_rows(loads.replay_loads(spark, odd), odd, loads.REPLAY_LOADS_SQL)


def test_replay_after_a_stop_equals_one_full_load(spark, sf0001, monkeypatch):
    lines, ranges = some_lines(spark, sf0001), tables.profit_ranges(spark, sf0001)
    root = new_run_dir(spark, "t-replay")

    def stop(self, name, path):
        raise OSError("stopped before the load was entered")

    with monkeypatch.context() as stopped:
        stopped.setattr(LoadLog, "finish", stop)
        with pytest.raises(OSError):
            loads.replay(lines, ranges, root)
    assert LoadLog(spark, root).table("fact_sales") is None
    first = loads.replay(lines.where("year(created_at) = 2019"), ranges, root)
    ids = {r.title: r.book_id for r in loads.books(first).collect()}
    log = loads.replay(lines, ranges, root)
    assert len(log) == len(loads.load_years(lines))

    full, sales = expected_sales(spark, sf0001, lines)
    assert named_sales(log) == sales
    assert ids.items() <= {r.title: r.book_id for r in loads.books(log).collect()}.items()
    books = ["title", "title_clean", "category"]
    assert sorted(rows_of_spark(loads.books(log).select(*books))) == sorted(rows_of_spark(full.table("dim_book").select(*books)))
    totals = ["customer_code", "first_purchase_date", "total_purchases", "total_amount_spent"]
    assert sorted(rows_of_spark(loads.customers(log).select(*totals))) == sorted(rows_of_spark(full.customers().select(*totals)))
    for table, (_, key) in loads.MEMBERS.items():
        count, distinct, top = log.table(table).agg(F.count(key), F.count_distinct(key), F.max(key)).first()
        assert count == distinct == top
    assert sorted(rows_of_spark(log.table("quarantine"))) == sorted(rows_of_spark(full.table("quarantine")))

    # Nothing is new: no load runs again.
    loads.replay(lines, ranges, root)
    assert named_sales(LoadLog(spark, root)) == sales


def test_streamed_batches_count_once(spark, sf0001):
    lines, ranges = some_lines(spark, sf0001), tables.profit_ranges(spark, sf0001)
    landing, root = new_run_dir(spark, "t-landing"), new_run_dir(spark, "t-stream")
    lines.repartition(4, "id").write.parquet(landing)
    found = run_warehouse_stream(spark, landing, ranges, root, files_per_batch=2)
    _, sales = expected_sales(spark, sf0001, lines)
    assert found.count() == len(sales)
    log = LoadLog(spark, root)
    assert len(log) >= 2 and named_sales(log) == sales
    loads.append_load(log, "batch-0", lines, ranges)  # arrives again
    run_warehouse_stream(spark, landing, ranges, root)
    assert named_sales(LoadLog(spark, root)) == sales


def test_reports_by_load(spark, odd):
    assert_same_rows(load_summaries.reports_by_load(spark, odd), odd, load_summaries.REPORTS_BY_LOAD_SQL)


def test_reports_so_far_equal_those_of_the_warehouse(spark, sf0001):
    log = load_summaries.by_load(tables.staging(spark, sf0001), new_run_dir(spark, "t-sums"), load_summaries.write_sums)
    found = load_summaries.report_so_far(log, "by_category")
    assert sorted(rows_of_spark(found)) == sorted(rows_of_spark(reports.sales_by_category(spark, sf0001)))
    by_date = load_summaries.report_so_far(log, "by_date").select("purchase_date", "total_sales", "total_revenue", "total_profit")
    assert sorted(rows_of_spark(by_date)) == sorted(rows_of_spark(reports.sales_by_date(spark, sf0001).select(
        "full_date", "total_sales", "total_revenue", "total_profit")))
    places = load_summaries.report_so_far(log, "by_location").select("ship_state", "ship_city", "total_sales", "total_revenue", "total_profit")
    assert sorted(rows_of_spark(places)) == sorted(rows_of_spark(reports.sales_by_location(spark, sf0001)))


def test_profiles_keep_their_error(spark, odd):
    found = {(r.load_year, r.column_name): r for r in load_summaries.profile_by_load(spark, odd).collect()}
    lines = tables.staging(spark, odd).withColumn("load", F.year("created_at")).toPandas()
    years = load_summaries.load_years(tables.staging(spark, odd))
    columns = [c for c in lines.columns if c != "load"]
    assert set(found) == {(year, c) for year in years for c in columns}
    for i, year in enumerate(years):
        own = lines[lines.load.isna() if year is None else lines.load == year]
        so_far = lines[lines.load.isin([y for y in years[:i + 1] if y]) | (lines.load.isna() if year is None else False)]
        for c in columns:
            row = found[year, c]
            assert (row.line_count, row.null_count) == (len(own), int(own[c].isna().sum()))
            for part, distinct, median in ((own, row.distinct_in_load, row.median_in_load), (so_far, row.distinct_so_far, row.median_so_far)):
                exact = part[c].nunique()
                assert abs(distinct - exact) <= max(2, exact / 10)
                values = sorted(part[c].dropna()) if c in load_summaries.MEDIANS else []
                if not values:
                    assert median is None
                    continue
                below, above = bisect_left(values, median), len(values) - bisect_right(values, median)
                assert below + above < len(values) and max(below, above) <= 0.51 * len(values) + 1
