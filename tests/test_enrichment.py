"""Lookup jobs against plain-Python versions of the same rules."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfmart.operators.transports import RecordedVolumeSearch
from shelfmart.plans import enrichment as jobs
from tests import brute
from tests.oracle import assert_same_rows

DIRS = ["sf0.01", "odd"]


def _pd(data_dir, name):
    return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


@pytest.fixture(scope="module", params=DIRS)
def data_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_lookup_keys_match_sql(spark, data_dir):
    assert_same_rows(jobs.lookup_keys(spark, data_dir), data_dir, jobs.LOOKUP_KEYS_SQL)


def test_fetch_titles_match_sql(spark, data_dir):
    assert_same_rows(jobs.fetch_titles(spark, data_dir), data_dir, jobs.FETCH_TITLES_SQL)


def test_fetch_titles_match_attempt_chain(spark, data_dir):
    want = brute.fetch_titles(_pd(data_dir, "staging_oltp"), _pd(data_dir, "ol_replies"))
    got = {r["lookup_key"]: (r["attempts"], r["outcome"], r["body"])
           for r in jobs.fetch_titles(spark, data_dir).collect()}
    assert got == want


def test_parse_open_library(spark, data_dir):
    replies = _pd(data_dir, "ol_replies")
    ok = replies[replies["status"] == "ok"]
    want = {r.reply_id: brute.title_values(r.body) for r in ok.itertuples()}
    got = {r["reply_id"]: {k: v for k, v in r.asDict().items() if k != "reply_id"}
           for r in jobs.parse_open_library(spark, data_dir).collect()}
    assert got == want


def test_parse_google(spark, data_dir):
    replies = _pd(data_dir, "gb_replies")
    ok = replies[replies["status"] == "ok"]
    want = {r.reply_id: brute.volume_values(r.body) for r in ok.itertuples()}
    got = {r["reply_id"]: {k: v for k, v in r.asDict().items() if k != "reply_id"}
           for r in jobs.parse_google(spark, data_dir).collect()}
    assert got == want


def test_open_library_enrichment_keeps_every_line(spark, data_dir):
    staging = _pd(data_dir, "staging_oltp")
    chains = brute.fetch_titles(staging, _pd(data_dir, "ol_replies"))
    got = {r["id"]: r.asDict() for r in jobs.open_library_enrichment(spark, data_dir).collect()}
    assert len(got) == len(staging)
    for line in staging.itertuples():
        k = brute.key_of(_none(line.title))
        chain = chains.get(k)
        want = brute.title_values(chain[2]) if chain and chain[1] == "hit" else brute.TITLE_NO_HIT
        row = got[line.id]
        assert {c: row[c] for c in want} == want, line.id


def test_cascade_and_cache(spark, data_dir):
    staging = _pd(data_dir, "staging_oltp")
    titles = {r["lookup_key"]: r for r in jobs.title_lookup_results(spark, data_dir).collect()}
    cache = _pd(data_dir, "gb_cache")
    cached = set(cache["cache_key"])
    keys = {brute.key_of(_none(t)) for t in staging["title"]} - {None}
    misses = {k: (brute.isbn_of(titles[k]["api_isbn"]), brute.author_of(titles[k]["api_author"]))
              for k in keys if k not in cached}
    got_misses = {r["lookup_key"]: (r["isbn"], r["author"])
                  for r in jobs.cache_misses(spark, data_dir).collect()}
    assert got_misses == misses
    want = brute.cascade(misses, _pd(data_dir, "gb_replies"))
    got = {r["lookup_key"]: (r["requests"], r["outcome"], r["body"])
           for r in jobs.fetch_cascade(spark, data_dir).collect()}
    assert got == want
    new_cache = jobs.update_cache(spark, data_dir)
    assert new_cache.select("cache_key").distinct().count() == new_cache.count()
    added = {k for k, v in want.items() if v[1] in ("hit", "miss")}
    assert {r["cache_key"] for r in new_cache.collect()} == cached | added


def test_google_enrichment_uses_cache_as_stored(spark, data_dir):
    staging = _pd(data_dir, "staging_oltp")
    cache = {r["cache_key"]: r for r in jobs.update_cache(spark, data_dir).collect()}
    got = {r["id"]: r for r in jobs.google_books_enrichment(spark, data_dir).collect()}
    assert len(got) == len(staging)
    for line in staging.itertuples():
        k = brute.key_of(_none(line.title))
        row = got[line.id]
        if k in cache:
            c = cache[k]
            assert (row["google_rating"], row["google_ratings_count"], row["google_page_count"],
                    row["google_categories"], row["google_description"]) == \
                (c["rating"], c["ratings_count"], c["page_count"], c["categories"], c["description"])
        else:
            assert (row["google_rating"], row["google_ratings_count"], row["google_page_count"],
                    row["google_categories"], row["google_description"]) == (0.0, 0, 0, "Unknown", "")


def test_sample_is_seeded_and_exact(spark, data_dir):
    a = {r[0] for r in jobs.sample_lookup_keys(spark, data_dir, 50, 42).collect()}
    b = {r[0] for r in jobs.sample_lookup_keys(spark, data_dir, 50, 42)
         .repartition(3).collect()}
    keys = jobs.lookup_keys(spark, data_dir).count()
    assert a == b and len(a) == min(50, keys)
    assert jobs.sample_lookup_keys(spark, data_dir, 0).count() == keys
    assert jobs.sample_lookup_keys(spark, data_dir, keys + 5).count() == keys


def test_summary_and_coverage(spark, data_dir):
    s = jobs.enrichment_summary(spark, data_dir).first()
    found = jobs.open_library_enrichment(spark, data_dir).where(F.col("api_found")).count()
    assert s["total_columns"] == 28 and s["found_rows"] == found
    c = jobs.enrichment_coverage(spark, data_dir).first()
    g = jobs.google_books_enrichment(spark, data_dir)
    assert c["rated_rows"] == g.where(F.col("google_rating") > 0).count()
    assert c["total_rows"] == g.count()


def test_percent_rounds_half_up(spark):
    from shelfmart.operators.enrichment import percent
    df = spark.createDataFrame([(368, 3480), (1, 8), (0, 0)], "a long, b long")
    got = [r[0] for r in df.select(percent(F.col("a"), F.col("b"), 2)).collect()]
    assert got == [10.57, 12.5, None]


def test_summary_matches_sql(spark, data_dir):
    assert_same_rows(jobs.enrichment_summary(spark, data_dir), data_dir, jobs.ENRICHMENT_SUMMARY_SQL)


def test_top_books_match_sql(spark, data_dir):
    from shelfmart.plans import reports
    assert_same_rows(reports.top_books(spark, data_dir), data_dir, reports.TOP_BOOKS_SQL,
                     ordered=True)


def test_enriched_books_and_extract_match_sql(spark, data_dir):
    from shelfmart.plans import reports
    assert_same_rows(jobs.enriched_book_dimension(spark, data_dir), data_dir,
                     reports.ENRICHED_BOOK_DIMENSION_SQL)
    assert_same_rows(reports.sales_book_extract(spark, data_dir), data_dir,
                     reports.SALES_BOOK_EXTRACT_SQL)


def test_recorded_bodies_are_not_broadcast(spark, capsys):
    # Queries and replies made up for the test; the last query repeats the first.
    replies = spark.createDataFrame([(1, "a", "ok", 200, "A"), (2, "b", "ok", 200, "B"), (3, "a", "ok", 200, "later")],
                                    "reply_id long, query string, status string, http_status int, body string")
    asked = spark.createDataFrame([(1, "a"), (2, "c"), (3, "a")], "k int, query string")
    found = RecordedVolumeSearch(replies, keep=True).request(asked, "query")
    assert sorted((r.k, r.status, r.body) for r in found.collect()) == [(1, "ok", "A"), (2, "error", None), (3, "ok", "A")]
    found.explain()
    assert "SortMergeJoin" in capsys.readouterr().out


def test_enriched_lines_are_packed_tightly(spark, sf0001):
    files = spark.read.parquet(f"{jobs.google_books_run(spark, sf0001)}/parquet").inputFiles()
    assert files and all(f.endswith(".zstd.parquet") for f in files)
