"""Spellings, near matches, and the history of titles."""

from __future__ import annotations

import random
import re
import unicodedata
from itertools import groupby

from pyspark.sql import functions as F

from shelfmart.operators.runs import run_starts, value_runs
from shelfmart.operators.spellings import nearest_texts
from shelfmart.plans import members
from shelfmart.session import new_run_dir
from shelfmart.sources import tables
from tests.oracle import assert_same_rows, rows_of_spark


def test_unified_lines_have_one_spelling_per_member(spark, odd):
    path = f"{new_run_dir(spark, 't-respelled')}/staging_oltp.parquet"
    found = members.unify_spellings(spark, odd, path)
    assert_same_rows(found, odd, members.UNIFY_SPELLINGS_SQL)
    changed = {(r.column_name, r.spelling): r.preferred for r in found.collect()}
    before, after = ({r.id: r for r in frame.collect()} for frame in (tables.staging(spark, odd), spark.read.parquet(path)))
    assert before.keys() == after.keys()
    for key, row in before.items():
        wanted = row.asDict() | {c: changed.get((c, row[c]), row[c]) for c in members.SPELLED}
        assert {k: str(v) for k, v in after[key].asDict().items()} == {k: str(v) for k, v in wanted.items()}
    again = members.unify_spellings(spark, path.rsplit("/", 1)[0])
    assert again.where("spelling <> preferred").isEmpty()


def test_price_changes_and_versions_match_sql(spark, odd):
    assert_same_rows(members.title_price_changes(spark, odd), odd, members.TITLE_PRICE_CHANGES_SQL)
    path = new_run_dir(spark, "t-versions")
    versions = members.versioned_book_dimension(spark, odd, path)
    assert_same_rows(versions, odd, members.VERSIONED_BOOK_DIMENSION_SQL)
    counted = spark.read.parquet(f"{path}/version_of_sale").groupBy("title", "valid_from").agg(F.count_distinct("source_id"))
    assert sorted(rows_of_spark(counted), key=str) == sorted(rows_of_spark(versions.select("title", "valid_from", "total_sales")), key=str)


def test_runs_of_one_very_common_key_match_a_plain_loop(spark):
    rng = random.Random(5)
    rows = [("a", i, rng.choice("xxxxxxxy") if i % 700 > 300 else "x", i % 5) for i in range(3000)]
    rows += [(f"k{i % 50}", i, rng.choice(["x", None]), 1) for i in range(300)] + [("b", None, "x", 2), ("b", 1, "x", 3)]
    frame = spark.createDataFrame(rows, "key string, at int, value string, n int").repartition(5)
    ordered = sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0))
    wanted, starts = [], {}
    for key, own in groupby(ordered, key=lambda r: r[0]):
        runs = [list(run) for _, run in groupby(own, key=lambda r: r[2])]
        for i, run in enumerate(runs):
            starts |= {(key, r[1]): run[0][1] for r in run}
            wanted.append((key, run[0][1], run[0][2], sum(r[3] for r in run),
                           (runs[i - 1][0][2], sum(r[3] for r in runs[i - 1])) if i else None,
                           (runs[i + 1][0][1],) if i + 1 < len(runs) else None))
    for partitions in (1, 11):
        found = value_runs(frame, "key", ["at"], "value", ["n"], partitions)
        assert sorted(rows_of_spark(found), key=str) == sorted(wanted, key=str)
        assert {(r.key, r.at): r.start.at for r in run_starts(frame, "key", ["at"], "value", partitions).collect()} == starts
    assert value_runs(frame.limit(0), "key", ["at"], "value", ["n"]).count() == 0


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def member(text: str) -> str:
    return re.sub(r"^\s+|\s+\Z", "", unicodedata.normalize("NFC", text)).lower()


def test_nearest_texts_match_comparing_all_pairs(spark):
    rng = random.Random(8)
    known = ["", "a", "ab", "Ganges", "Élan  vital", "élan vital", "The Book of Rivers", "the book of rivers"]
    known += ["".join(rng.choice("abc ") for _ in range(rng.randrange(1, 12))) + "." for _ in range(60)]
    keys = ["b", "gangs", "GANGES ", "xyz", "elan vital", "Book of Rivers", "The Bok of Riverss", "he Book of River"]
    for text in known[8:]:
        changed = list(text)
        for _ in range(rng.randrange(4)):
            place = rng.randrange(len(changed) + 1)
            changed[place:place + rng.randrange(2)] = rng.choice(["", "a", "q"])
        keys.append("".join(changed))
    found = nearest_texts(spark.createDataFrame([(k,) for k in keys], "key string"), "key",
                          spark.createDataFrame([(k,) for k in known], "text string"), "text")
    for row in found.collect():
        distance, text = min((edits(member(row.key), member(k)), k) for k in known)
        assert (row.distance, row.text) == ((distance, text) if distance <= 2 else (None, None)), row


def test_near_cached_titles_are_answers(spark, sf0001):
    found = members.match_cached_titles(spark, sf0001)
    cached = {r.cache_key for r in tables.volume_cache(spark, sf0001).collect()}
    rows = found.collect()
    assert rows and len({r.lookup_key for r in rows}) == len(rows)
    assert all(r.lookup_key not in cached and (r.cache_key in cached or r.distance is None) for r in rows)
