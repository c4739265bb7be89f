"""Lookups through the live transport with a made-up in-process service."""

from __future__ import annotations

import json
import tempfile

from pyspark.sql import functions as F

from shelfmart.operators import enrichment as enr
from shelfmart.operators.transports import LiveTransport
from shelfmart.session import new_run_dir

# Made-up service behaviour for the test, keyed by title.
HIT = json.dumps({"docs": [{"title": "T", "author_name": ["A"], "isbn": ["1", "2", "3", "4"],
                            "subject": ["s1", "s2", "s3", "s4", "s5", "s6"], "key": "/w/1"}]})
SPARSE = json.dumps({"docs": [{"title": "T", "author_name": []}]})
EMPTY = json.dumps({"docs": []})


def fake_service(title: str):
    if title.startswith("hit"):
        return "ok", 200, HIT
    if title.startswith("sparse"):
        return "ok", 200, SPARSE
    if title.startswith("empty"):
        return "ok", 200, EMPTY
    return "error", 503, "<html>busy</html>"


class FlakyService:
    """Times out twice for every title, then answers with a hit.  Calls are
    counted in files, since every request round runs in fresh workers."""

    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self, title):
        import hashlib
        import os
        path = os.path.join(self.folder, hashlib.md5(title.encode()).hexdigest())
        n = (int(open(path).read()) if os.path.exists(path) else 0) + 1
        with open(path, "w") as f:
            f.write(str(n))
        return ("timeout", None, None) if n < 3 else ("ok", 200, HIT)


def _requests(spark, store: str) -> int:
    return spark.read.parquet(f"{store}/round-*").count()


def test_outcomes_and_request_counts(spark):
    titles = ["hit one", "  hit one\t", "sparse", "empty", "down", None, " ", "NaN"]
    lines = spark.createDataFrame([(i, t) for i, t in enumerate(titles)], "id long, title string")
    keys = enr.lookup_keys(lines)
    store = new_run_dir(spark, "t-live")
    fetched = enr.fetch_titles(keys, LiveTransport(fake_service, tasks=2, requests_per_second=0),
                               store)
    got = {r["lookup_key"]: (r["attempts"], r["outcome"]) for r in fetched.collect()}
    assert got == {"hit one": (1, "hit"), "sparse": (1, "hit"), "empty": (1, "miss"),
                   "down": (3, "failed")}
    assert _requests(spark, store) == 1 + 1 + 1 + 3
    enriched = {r["id"]: r for r in
                enr.attach_title_results(lines, enr.title_results(fetched)).collect()}
    assert enriched[0]["api_isbn_all"] == "1, 2, 3" and enriched[0]["api_subject"] == "s1, s2, s3, s4, s5"
    assert enriched[1]["api_found"] and enriched[1]["api_search_url"] == "https://openlibrary.org/w/1"
    sparse = enriched[2]
    assert sparse["api_found"] and sparse["api_author"] == "Unknown Author"
    assert sparse["api_authors_all"] == "Unknown" and sparse["api_publisher"] == "Unknown"
    assert enriched[3]["api_publisher"] == "Unknown Publisher" and not enriched[3]["api_found"]
    for i in (4, 5, 6, 7):
        assert not enriched[i]["api_found"] and enriched[i]["api_authors_all"] == "Unknown Author"


def test_retries_until_hit(spark):
    lines = spark.createDataFrame([(1, "a"), (2, "b")], "id long, title string")
    store = new_run_dir(spark, "t-flaky")
    service = FlakyService(tempfile.mkdtemp(prefix="flaky-"))
    fetched = enr.fetch_titles(enr.lookup_keys(lines),
                               LiveTransport(service, tasks=1, requests_per_second=0), store)
    assert {(r["attempts"], r["outcome"]) for r in fetched.collect()} == {(3, "hit")}
    assert _requests(spark, store) == 6
    assert fetched.where(F.col("body").isNull()).count() == 0


def test_enrichment_keeps_existing_columns_and_inputs_without_titles(spark):
    lines = spark.createDataFrame([(1, "hit one", "mine")], "id long, title string, api_title string")
    store = new_run_dir(spark, "t-dup")
    keys = enr.lookup_keys(lines)
    results = enr.title_results(enr.fetch_titles(
        keys, LiveTransport(fake_service, tasks=1, requests_per_second=0), store))
    row = enr.attach_title_results(lines, results).first()
    assert row["api_title"] == "mine" and row["api_title_api_dup"] == "T"
    assert row["api_found"] is True
    untitled = spark.createDataFrame([(1, "x")], "id long, other string")
    assert enr.attach_title_results(untitled, results).columns == ["id", "other"]


def test_trial_run_on_a_sample(spark):
    titles = [f"hit {i}" for i in range(20)] + ["hit 0", None]
    lines = spark.createDataFrame([(i, t) for i, t in enumerate(titles)], "id long, title string")
    out = enr.enrich_titles(lines, LiveTransport(fake_service, tasks=2, requests_per_second=0),
                            new_run_dir(spark, "t-trial"), sample_size=5)
    assert out.count() == len(titles)
    found = {r["title"] for r in out.where("api_found").collect()}
    assert len(found) == 5
