"""The scheduled run: its sales file, its gate and what a second run asks for."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfmart.operators.quality import fact_problems
from shelfmart.operators.transports import RecordedTitleSearch, RecordedVolumeSearch
from shelfmart.plans import enrichment, nightly, reports
from shelfmart.plans import warehouse as wh_plan
from shelfmart.session import new_run_dir
from shelfmart.sources import tables
from tests.oracle import rows_of_spark


class Counted:
    """A transport that notes the texts it is asked for."""

    def __init__(self, transport):
        self.transport, self.asked = transport, []

    def request(self, queries, query_col, attempt_col=None):
        self.asked += [r[0] for r in queries.select(query_col).collect()]
        return self.transport.request(queries, query_col, attempt_col)


def run(spark, data, root, **more):
    titles = Counted(RecordedTitleSearch(tables.title_replies(spark, data)))
    volumes = Counted(RecordedVolumeSearch(tables.volume_replies(spark, data)))
    found = nightly.run_export(spark, data, root, titles, volumes, **more)
    return sorted(rows_of_spark(found), key=str), titles.asked, volumes.asked


def test_export_gate_and_second_run(spark, sf0001):
    root = new_run_dir(spark, "t-nightly")
    first, titles, volumes = run(spark, sf0001, root)
    sales = reports.sales_book_extract(spark, sf0001)
    looked_up = enrichment.google_books_enrichment(spark, sf0001).drop("title").withColumnRenamed("id", "source_id")
    assert first == sorted(rows_of_spark(sales.join(looked_up, "source_id").select(*nightly.EXPORT_SCHEMA.names)), key=str)
    wh = wh_plan.current(spark, f"{root}/warehouse")
    assert len(first) + wh.table("quarantine").select("id").distinct().count() == tables.staging(spark, sf0001).count()
    assert titles and volumes

    # A line that arrives under an id already taken breaks the fact: no request, no new file.
    lines = tables.staging(spark, sf0001)
    with pytest.raises(RuntimeError, match="repeated source_id"):
        run(spark, sf0001, root, staging=lines.union(lines.where(F.col("id") == first[0][0])))
    assert sorted(rows_of_spark(nightly.current_export(spark, root)), key=str) == first
    assert wh_plan.current(spark, f"{root}/warehouse").path == wh.path

    again, titles_again, volumes_again = run(spark, sf0001, root)
    assert again == first
    answered = {r[0] for r in spark.read.parquet(f"{root}/titles").select("lookup_key").collect()}
    assert not answered & set(titles_again)
    unanswered = enrichment.enr.lookup_keys(lines).join(
        spark.read.parquet(f"{root}/volumes").withColumnRenamed("cache_key", "lookup_key"), "lookup_key", "left_anti").count()
    assert len(set(volumes_again)) <= 2 * unanswered


def test_every_problem_of_a_fact_is_named(spark):
    fact = spark.createDataFrame(
        [(1, 2, 5.0, 7), (2, None, 5.0, 7), (3, 1, -1.0, 7), (3, 1, 1.0, 7), (4, 1, 1.0, None), (5, 1, 1.0, 8), (6, 1, 1.0, 8)],
        "source_id long, quantity int, profit double, book_id long")
    books = spark.createDataFrame([(7,)], "book_id long")
    found = fact_problems(fact, {"book_id": books}, ("quantity", "profit"))
    assert sorted(map(tuple, found.collect())) == [
        ("negative", "profit", 1), ("null", "book_id", 1), ("null", "quantity", 1), ("repeated", "source_id", 1), ("unknown", "book_id", 2)]
    assert fact_problems(fact.where("source_id = 1"), {"book_id": books}, ("quantity", "profit")).isEmpty()
