"""Customer reports, the volume-enriched books and the leak-free model input."""

from __future__ import annotations

import math
from statistics import median

import pytest

from shelfmart.plans import customers, enrichment, modeling
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("d", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["sales_by_customer_segment", "customer_retention"])
def test_customer_reports_match_sql(spark, request, d, name):
    data = request.getfixturevalue(d)
    assert_same_rows(getattr(customers, name)(spark, data), data, getattr(customers, f"{name.upper()}_SQL"))


def test_books_carry_the_values_of_their_lines(spark, sf0001):
    books = {r.title: tuple(r)[2:] for r in enrichment.google_enriched_book_dimension(spark, sf0001).collect()}
    lines = enrichment.google_books_enrichment(spark, sf0001).where("title is not null").collect()
    assert len(books) > 10
    assert all(books[r.title] == (r.google_rating, r.google_page_count, r.google_categories) for r in lines if r.title in books)


def test_features_are_fitted_on_training_rows(spark, sf0001):
    rows = {r.source_id: r for r in modeling.leak_free_features(spark, sf0001).collect()}
    given = {r.source_id: r for r in modeling.training_rows(spark, sf0001).collect()}
    assert rows.keys() == given.keys()
    assert sum(r.is_test for r in rows.values()) == math.ceil(0.2 * len(rows))
    train = [i for i, r in rows.items() if not r.is_test]
    threshold = median(float(given[i].profit) for i in train)
    codes = {v: n for n, v in enumerate(sorted({given[i].category for i in train}))}
    for i, r in rows.items():
        assert r.threshold == pytest.approx(threshold) and r.is_high_profit == (float(given[i].profit) >= r.threshold)
        assert r.category_encoded == codes.get(given[i].category, len(codes))
    for place in range(9):
        values = [rows[i].scaled_features[place] for i in train]
        assert sum(values) / len(values) == pytest.approx(0, abs=1e-9)
