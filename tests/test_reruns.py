"""Jobs that are repeated, stopped or given other inputs within one session."""

from __future__ import annotations

import datetime as dt
import http.client
import io
import urllib.error
import urllib.parse

import pytest
from pyspark.sql import functions as F

from shelfmart.operators.features import book_features, draw_rows
from shelfmart.operators.staging import duplicate_lines
from shelfmart.operators.transports import http_fetcher
from shelfmart.plans import common, enrichment, staging
from shelfmart.session import new_run_dir
from shelfmart.streaming.daily_sales import latest_totals
from tests.oracle import assert_same_rows


def test_results_are_built_anew_for_other_inputs_and_parameters(spark):
    data = new_run_dir(spark, "t-inputs")
    spark.range(3).write.parquet(f"{data}/a.parquet")
    built = []

    def build():
        built.append(len(built))
        return built[-1]

    assert [common.remember(spark, data, "x", build, n=n) for n in (1, 1, 2, 1)] == [0, 0, 1, 0]
    spark.range(4).write.mode("append").parquet(f"{data}/a.parquet")
    assert common.remember(spark, data, "x", build, n=1) == 2


def test_unfinished_stream_attempts_are_ignored(spark):
    out = new_run_dir(spark, "t-attempts")
    for batch, attempt in ((0, "a"), (1, "b")):
        spark.range(batch + 1).write.parquet(f"{out}/batch={batch}/attempt={attempt}")
    log = spark.createDataFrame([(0, f"{out}/batch=0/attempt=a")], "batch long, path string")
    log.write.json(f"{out}/_finished")
    assert latest_totals(spark, out).count() == 1


def test_repeated_lines_with_one_very_common_line(spark):
    rows = [(i, 0.0 if i % 2 else -0.0, None) for i in range(3000)] + [(5000, 1.0, "a"), (5001, 1.0, None), (5002, 1.0, "a")]
    found = duplicate_lines(spark.createDataFrame(rows, "id long, x double, y string").repartition(5)).collect()
    assert sorted(map(tuple, found)) == [(i, 0, 3000) for i in range(1, 3000)] + [(5002, 5000, 2)]


def test_volume_cache_may_be_absent_and_outlives_a_run(spark, sf0001):
    data = new_run_dir(spark, "t-no-cache")
    for name in ("staging_oltp", "ol_replies", "gb_replies", "profit_ranges"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{data}/{name}.parquet")
    cache = f"{data}-cache"
    run, _ = enrichment.volume_lookup_run(spark, data, batch_keys=5, cache_path=cache)
    asked = spark.read.parquet(f"{run}/cascade")
    answered = spark.read.parquet(cache)
    assert asked.select("batch").distinct().count() > 1
    assert answered.count() == asked.where("outcome <> 'error'").count() == answered.select("cache_key").distinct().count()
    again, _ = enrichment.volume_lookup_run(spark, data, batch_keys=10**6, cache_path=cache)
    assert spark.read.parquet(f"{again}/cascade").count() == asked.where("outcome = 'error'").count()


def test_calendar(spark, sf0001):
    assert_same_rows(staging.dim_date(spark, sf0001), sf0001, staging.DIM_DATE_SQL)
    days = {r.full_date: r for r in staging.dim_date(spark, sf0001).collect()}
    monday = days[dt.date(2018, 12, 31)]
    assert (monday.day_name, monday.day_of_week, monday.week_of_year, monday.is_weekend) == ("Monday", 0, 1, False)
    assert days[dt.date(2021, 1, 1)].week_of_year == 53
    assert (days[dt.date(2021, 3, 31)].fiscal_year, days[dt.date(2021, 3, 31)].fiscal_quarter) == (2020, 4)
    assert (days[dt.date(2021, 4, 4)].fiscal_quarter, days[dt.date(2021, 4, 4)].is_weekend) == (1, True)


def test_book_features_of_known_books(spark):
    rows = spark.createDataFrame(
        [(1, 0, 4.0, 300.0, 2, 30.0), (2, 25, 4.5, 149.0, 0, 10.0), (3, 5, 2.0, 600.0, 1, 6.0), (4, -1, 3.0, 0.0, 1, 6.0)],
        "source_id long, book_age int, rating_clean double, pages_clean double, category_encoded int, item_price double")
    a, b, c, d = sorted(book_features(rows).collect())
    assert (a.length_tier, a.rating_tier, a.quality_score, a.price_per_page) == (2, 2, 4.0, 0.1)
    assert (a.category_rating, a.category_age, a.category_quality) == (8.0, 0.0, 8.0)
    assert (a.is_new_release, a.is_recent, a.is_classic, a.book_age_log) == (1, 1, 0, 0.0)
    assert (b.length_tier, b.rating_tier, b.is_new_release, b.is_recent, b.is_classic) == (0, 3, 0, 0, 1)
    assert (c.length_tier, c.rating_tier, c.is_new_release, c.is_recent) == (3, 0, 0, 1)
    assert a.page_count_log == pytest.approx(5.70711) and b.book_age_log == pytest.approx(3.258097)
    assert d.book_age_log is None and d.price_per_page is None and d.quality_score == 1.5


def test_rows_for_a_fit_are_bounded(spark):
    rows = spark.range(20_000).select(F.col("id").alias("source_id"))
    assert abs(draw_rows(rows, 1000).count() - 1000) < 200
    assert draw_rows(rows, 20_000).count() == 20_000


class Reply(io.BytesIO):
    status = 200


@pytest.mark.parametrize("answer, wanted", [
    (Reply("é".encode()), ("ok", 200, "é")),
    (Reply(b"\xff"), ("error", None)),
    (urllib.error.URLError(TimeoutError("late")), ("timeout", None, None)),
    (TimeoutError(), ("timeout", None, None)),
    (http.client.IncompleteRead(b""), ("error", None)),
    (urllib.error.URLError("refused"), ("error", None)),
    (urllib.error.HTTPError("u", 503, "busy", None, io.BytesIO(b"busy")), ("error", 503, "busy")),
])
def test_live_request_and_its_failures(monkeypatch, answer, wanted):
    """No service is called: the request is caught and answered here."""
    sent = []

    def urlopen(url, timeout):
        sent.append(url)
        if isinstance(answer, Exception):
            raise answer
        return answer

    monkeypatch.setattr("urllib.request.urlopen", urlopen)
    found = http_fetcher("http://books.example/v", "q")("intitle:C++ & more+inauthor:A B")
    assert found[:len(wanted)] == wanted
    assert sent == ["http://books.example/v?q=intitle%3AC%2B%2B+%26+more+inauthor%3AA+B"]
