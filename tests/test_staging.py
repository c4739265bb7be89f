"""Staging rules, margins, bands and dimensions against expected-rows SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfmart.plans import staging as jobs
from tests.oracle import assert_same_rows

CASES = [
    ("stage_sales", jobs.STAGE_SALES_SQL),
    ("reject_rows", jobs.REJECT_ROWS_SQL),
    ("profit_margin", jobs.PROFIT_MARGIN_SQL),
    ("profit_band_join", jobs.PROFIT_BAND_JOIN_SQL),
    ("fiscal_periods", jobs.FISCAL_PERIODS_SQL),
    ("dim_category", jobs.DIM_CATEGORY_SQL),
    ("dim_location", jobs.DIM_LOCATION_SQL),
    ("dim_book", jobs.DIM_BOOK_SQL),
    ("dim_customer", jobs.DIM_CUSTOMER_SQL),
    ("assign_surrogate_keys", jobs.ASSIGN_SURROGATE_KEYS_SQL),
    ("pending_rows", jobs.PENDING_ROWS_SQL),
    ("duplicate_lines", jobs.DUPLICATE_LINES_SQL),
    ("preview_rows", jobs.PREVIEW_ROWS_SQL),
    ("merge_customer_lifetime", jobs.MERGE_CUSTOMER_LIFETIME_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, odd), odd, sql)


def test_quarantine_and_accepted_split_all_ids(spark, sf001):
    staged = jobs.stage_sales(spark, sf001)
    rejected = jobs.reject_rows(spark, sf001).select("id").distinct()
    accepted = staged.where(F.size("reasons") == 0).select("id")
    assert rejected.join(accepted, "id").count() == 0
    assert rejected.count() + accepted.count() == staged.count()


def test_duplicates_keep_null_positions_apart(spark):
    from shelfmart.operators.staging import duplicate_lines
    rows = [(1, "a", None), (2, "a", None), (3, None, "a"), (4, None, "a"), (5, None, "a"),
            (6, "b", "c")]
    df = spark.createDataFrame(rows, "id long, x string, y string")
    got = sorted(tuple(r) for r in duplicate_lines(df, ["x", "y"]).collect())
    assert got == [(2, 1, 2), (4, 3, 3), (5, 3, 3)]


def test_outer_white_space_goes_and_inner_stays(spark):
    from shelfmart.functions.text import strip_unicode_space
    # Python also counts the separators 1C to 1F as white space, Unicode doesn't.
    chars = [chr(c) for c in range(1, 0xD800) if not 0x1C <= c <= 0x1F]
    gap = " \u3000" * 200_000
    texts = [c + "a" + c for c in chars] + [f"\u00a0b{gap}b\n", gap, "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = [r[0] for r in rows.orderBy("id").select(strip_unicode_space("text")).collect()]
    assert got == [t if t is None else t.strip() for t in texts]
