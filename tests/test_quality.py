"""Profiles and key checks against expected-rows SQL and exact counts."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from shelfmart.operators import quality as q
from shelfmart.plans import quality as jobs
from tests.oracle import assert_same_rows, rows_of_spark


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("name,sql", [("null_counts", jobs.NULL_COUNTS_SQL),
                                      ("profile_distinct", jobs.PROFILE_DISTINCT_SQL),
                                      ("check_unique", jobs.CHECK_UNIQUE_SQL),
                                      ("profile_nulls", jobs.PROFILE_NULLS_SQL)])
def test_matches_sql(spark, data_dir, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, data_dir), data_dir, sql)


def test_profile_nulls_splits_rows(spark, data_dir):
    rows = pd.read_parquet(os.path.join(data_dir, "staging_oltp.parquet"))
    prof = jobs.profile_nulls(spark, data_dir).orderBy("position").collect()
    assert [r["column_name"] for r in prof] == list(rows.columns)
    for r in prof:
        assert r["non_null_count"] + r["null_count"] == len(rows)
        assert r["null_percent"] == round(r["null_count"] * 100 / len(rows) + 1e-12, 2)
    assert {r["data_type"] for r in prof} <= {"bigint", "string", "int", "double", "boolean",
                                              "timestamp"}


def test_approx_distinct_within_bound(spark, data_dir):
    exact = {r["column_name"]: r["distinct_count"] for r in jobs.profile_distinct(spark, data_dir).collect()}
    for r in jobs.profile_distinct_approx(spark, data_dir).collect():
        e = exact[r["column_name"]]
        if e <= 1:
            assert r["approx_distinct"] == e
        else:
            assert abs(r["approx_distinct"] - e) <= 0.15 * e


def test_check_unique_finds_made_up_repeats(spark):
    # Made-up rows for the test: id 2 appears twice, a null key is ignored.
    df = spark.createDataFrame([(1,), (2,), (2,), (None,)], "id long")
    got = rows_of_spark(q.check_unique([(df, "t", "id")]))
    assert got == [("t", "id", "2", 2)]


def test_null_counts_count_nan(spark):
    df = spark.createDataFrame([(1.0, "nan"), (float("nan"), ""), (None, None)], "x double, s string")
    got = dict(rows_of_spark(q.null_counts(df)))
    assert got == {"x": 2, "s": 1}


def test_check_references_ignores_null_keys(spark):
    fact = spark.createDataFrame([(1, 10, None), (2, 11, 5), (3, None, 6)],
                                 "source_id long, a_id long, b_id long")
    dims = {"a_id": spark.createDataFrame([(10,)], "a_id long"),
            "b_id": spark.createDataFrame([(5,)], "b_id long")}
    got = sorted(rows_of_spark(q.check_references(fact, dims)))
    assert got == [(2, "a_id", 11), (3, "b_id", 6)]
