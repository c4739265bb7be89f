"""Quarterly demand forecasts per title."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from shelfmart.operators.demand import title_demand
from shelfmart.plans.demand import forecast_title_demand

FIRST_DAY = dt.date(2025, 10, 1)
SCHEMA = "title string, purchase_date date, quantity int"


def plain_forecast(sold: list[tuple[dt.date, int]]) -> float:
    """Weighted mean of the quarters before the first day, quarter by quarter."""
    end, total, weights, quarter = 2025 * 12 + 10, 0.0, 0.0, 0
    oldest = min(day.year * 12 + day.month for day, _ in sold)
    while quarter < 4 or end - 3 * quarter > oldest:
        months = range(end - 3 * quarter - 3, end - 3 * quarter)
        total += 0.9 ** quarter * sum(n for day, n in sold if day.year * 12 + day.month in months)
        weights += 0.9 ** quarter
        quarter += 1
    return total / weights


def test_forecasts_match_a_plain_loop_and_ignore_later_lines(spark):
    rng = random.Random(3)
    past = [(f"t{rng.choice((0, 0, 0, rng.randrange(30)))}", FIRST_DAY - dt.timedelta(days=rng.randrange(1, 2500)), rng.randrange(1, 9))
            for _ in range(400)] + [("new", dt.date(2025, 9, 30), 4), ("old", dt.date(2018, 1, 1), 2)]
    later = [("t0", FIRST_DAY, 5), ("t0", dt.date(2025, 12, 31), 6), ("t0", dt.date(2026, 1, 1), 700), ("unseen", FIRST_DAY, 1)]
    alone = {r.title: r for r in title_demand(spark.createDataFrame(past, SCHEMA), FIRST_DAY).collect()}
    found = {r.title: r for r in title_demand(spark.createDataFrame(past + later, SCHEMA), FIRST_DAY).collect()}
    assert found.keys() == alone.keys() == {t for t, _, _ in past}
    for title, r in found.items():
        sold = [(day, n) for t, day, n in past if t == title]
        assert r.forecast_units == alone[title].forecast_units == pytest.approx(plain_forecast(sold), abs=1e-5)
        assert r.last_year_units == sum(n for day, n in sold if dt.date(2024, 10, 1) <= day <= dt.date(2024, 12, 31))
        assert r.actual_units == (11 if title == "t0" else 0)
    assert title_demand(spark.createDataFrame([], SCHEMA), FIRST_DAY).count() == 0
    with pytest.raises(ValueError):
        title_demand(spark.createDataFrame([], SCHEMA), dt.date(2025, 10, 2))


@pytest.mark.parametrize("d", ["sf001", "odd"])
def test_forecasts_are_nearer_than_last_years_units(spark, request, d):
    rows = forecast_title_demand(spark, request.getfixturevalue(d)).collect()
    assert len({r.title for r in rows}) == len(rows) > 100
    assert all(r.forecast_units >= 0 for r in rows)
    assert sum(abs(r.forecast_units - r.actual_units) for r in rows) < sum(abs(r.last_year_units - r.actual_units) for r in rows)
