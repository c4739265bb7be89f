"""Features, metrics and models: exact oracles on small rows built here,
quality floors and reload equality on the warehouse rows."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfmart.operators import features as fx
from shelfmart.operators import metrics as mx
from shelfmart.operators.ordering import exact_median, sequence_numbers
from shelfmart.plans import modeling
from shelfmart.session import new_run_dir


def _labels(spark, tp, fp, fn, tn):
    rows = [(1, 1)] * tp + [(0, 1)] * fp + [(1, 0)] * fn + [(0, 0)] * tn
    return spark.createDataFrame(rows, "is_high_profit int, prediction int")


def test_binary_metrics_exact(spark):
    m = mx.binary_metrics(_labels(spark, 306, 31, 42, 317)).first()
    assert round(m["accuracy"], 4) == 0.8951
    assert round(m["precision"], 4) == 0.9080
    assert round(m["recall"], 4) == 0.8793
    assert round(m["f1"], 4) == 0.8934


def test_zero_divisors_give_zero(spark):
    m = mx.binary_metrics(_labels(spark, 0, 0, 3, 5)).first()
    assert (m["precision"], m["recall"], m["f1"]) == (0.0, 0.0, 0.0)


def test_confusion_and_report(spark):
    scored = _labels(spark, 5, 2, 1, 0)
    cm = {r["actual"]: (r["predicted_0"], r["predicted_1"])
          for r in mx.confusion_matrix(scored).collect()}
    assert cm == {0: (0, 2), 1: (1, 5)}
    rep = {r["label"]: r for r in mx.classification_report(scored).collect()}
    assert rep["1"]["precision"] == 5 / 7 and rep["1"]["recall"] == 5 / 6
    assert rep["0"]["precision"] == 0.0 and rep["0"]["support"] == 2
    assert rep["accuracy"]["f1"] == 5 / 8 and rep["accuracy"]["support"] == 8
    assert rep["macro avg"]["recall"] == (0 + 5 / 6) / 2
    assert math.isclose(rep["weighted avg"]["precision"], (0 * 2 + 5 / 7 * 6) / 8)


def test_roc_auc_matches_all_pairs(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice([0, 1]), float(rnd.randint(0, 9))) for _ in range(300)]
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    want = sum(1.0 if p > n else 0.5 if p == n else 0.0
               for p, n in itertools.product(pos, neg)) / (len(pos) * len(neg))
    df = spark.createDataFrame(rows, "y int, s double")
    assert math.isclose(mx.roc_auc(df, "s", "y").first()[0], want, rel_tol=1e-12)
    one_class = spark.createDataFrame([(1, 0.3)], "y int, s double")
    assert mx.roc_auc(one_class, "s", "y").first()[0] is None


def test_regression_metrics_match_numpy(spark):
    rnd = np.random.default_rng(3)
    y = rnd.normal(100, 30, 500)
    p = y + rnd.normal(0, 10, 500)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(y, p)], "y double, p double")
    m = mx.regression_metrics(df, "y", "p").first()
    assert math.isclose(m["r2"], 1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum(), rel_tol=1e-9)
    assert math.isclose(m["mae"], np.abs(y - p).mean(), rel_tol=1e-9)
    assert math.isclose(m["rmse"], math.sqrt(((y - p) ** 2).mean()), rel_tol=1e-9)
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 0.0)], "y double, p double")
    assert mx.regression_metrics(const, "y", "p").first()["r2"] is None


@pytest.mark.parametrize("n", [1, 2, 7, 10, 1001])
def test_exact_median(spark, n):
    rnd = random.Random(n)
    vals = [round(rnd.uniform(-5, 50), 2) for _ in range(n)] + [None]
    df = spark.createDataFrame([(v,) for v in vals], "v double").repartition(5)
    assert math.isclose(exact_median(df, "v"), float(np.median([v for v in vals if v is not None])))


def test_hand_made_median_label(spark):
    profits = [(1, 20.0), (2, 50.0), (3, 1.0), (4, 200.0), (5, 0.0), (6, 100.0)]
    df = spark.createDataFrame(profits, "source_id long, profit double")
    labelled, threshold = fx.median_label(df)
    assert threshold == 35.0
    got = {r["source_id"]: r["is_high_profit"] for r in labelled.collect()}
    assert got == {1: 0, 2: 1, 3: 0, 4: 1, 5: 0, 6: 1}


def test_sequence_numbers_any_partitioning(spark):
    rnd = random.Random(1)
    words = list({"".join(rnd.choice("aAbé ") for _ in range(4)) for _ in range(400)})
    df = spark.createDataFrame([(w,) for w in words], "w string")
    for parts in (1, 3, 13):
        got = {r["w"]: r["n"] for r in sequence_numbers(df.repartition(parts), ["w"], "n",
                                                        partitions=parts).collect()}
        want = {w: i + 1 for i, w in enumerate(sorted(words, key=lambda s: [ord(c) for c in s]))}
        assert got == want


def test_stratified_quota_and_repeatability(spark):
    rows = [(i, 1 if i % 3 == 0 else 0) for i in range(1, 1001)]
    df = spark.createDataFrame(rows, "source_id long, is_high_profit int")
    a = fx.stratified_split(df)
    b = fx.stratified_split(df.repartition(7))
    test_a = {r[0] for r in a.where("split = 'test'").select("source_id").collect()}
    test_b = {r[0] for r in b.where("split = 'test'").select("source_id").collect()}
    assert test_a == test_b and len(test_a) == 200
    ones = sum(1 for i in test_a if i % 3 == 0)
    assert abs(ones - 200 * 333 / 1000) < 1
    assert fx.class_quotas({0: 3, 1: 4}, 0.2) == {0: 1, 1: 1}


def test_split_sorts_only_rows_near_the_quotas(spark, monkeypatch):
    # Some ids repeat.
    rows = spark.range(20_000).select(
        (F.col("id") % 19_000).alias("source_id"), (F.col("id") % 3 == 0).cast("int").alias("is_high_profit"))
    numbered = []

    def number(df, *args, **kwargs):
        numbered.append(df.count())
        return sequence_numbers(df, *args, **kwargs)

    monkeypatch.setattr(fx, "sequence_numbers", number)
    got = fx.stratified_split(rows).withColumn("h", F.xxhash64(F.lit(42), "source_id")).collect()
    assert sum(numbered) < 200
    quotas = fx.class_quotas({c: sum(r["is_high_profit"] == c for r in got) for c in (0, 1)}, 0.2)
    for c, quota in quotas.items():
        own = sorted((r["h"], r["source_id"], r["split"]) for r in got if r["is_high_profit"] == c)
        last = own[quota - 1][:2]
        assert all((split == "test") == ((h, i) <= last) for h, i, split in own)


def test_scaler_uses_population_deviation(spark):
    df = spark.createDataFrame([([1.0, 5.0],), ([3.0, 5.0],)], "features array<double>")
    stats = fx.fit_scaler(df, 2)
    assert stats == [(2.0, 1.0), (5.0, 0.0)]
    out = [r[0] for r in fx.apply_scaler(df, stats).select("scaled_features").collect()]
    assert out == [[-1.0, 0.0], [1.0, 0.0]]


def test_classifier_floor_and_reload(spark, sf001):
    summary = modeling.train_profit_classifier(spark, sf001).first()
    preds = modeling.train_gbt_classifier(spark, sf001)
    shares = preds.groupBy("is_high_profit").count().collect()
    larger = max(r["count"] for r in shares) / sum(r["count"] for r in shares)
    assert summary["accuracy"] >= larger
    assert summary["features"] == fx.FEATURES
    for k in ("accuracy", "precision", "recall", "f1", "roc_auc"):
        assert 0.0 <= summary[k] <= 1.0
    run = modeling.classifier_run(spark, sf001)
    vocab, stats, model = modeling.load_scorer(spark, run)
    test_rows = spark.read.parquet(f"{run}/features").where(F.col("split") == "test")
    again = modeling.score_lines(test_rows.select("source_id", "category", "city", "state",
                                                  "month", "quarter", "quantity"),
                                 vocab, stats, model)
    before = {r["source_id"]: (r["prediction"], round(r["probability"], 12)) for r in preds.collect()}
    after = {r["source_id"]: (r["prediction"], round(r["probability"], 12)) for r in again.collect()}
    assert before == after
    # The features are stored once; beside the scaled ones are only the columns to fit and score.
    assert set(spark.read.parquet(f"{run}/scaled").columns) == {"source_id", "is_high_profit", "split", "scaled_features"}
    # Pending lines can be scored again in the same session.
    scores = [sorted(map(tuple, modeling.batch_score_profit(spark, sf001).collect())) for _ in range(2)]
    assert scores[0] == scores[1] and all(r[1] in (0, 1) and 0 <= r[2] <= 1 for r in scores[0])


def test_a_later_summary_replaces_the_first(spark):
    path = new_run_dir(spark, "t-summary")
    for accuracy in (0.5, 0.75):
        row = spark.createDataFrame([("m", "t", ["f"], 1.0, accuracy, 0.0, 0.0, 0.0, 0.0)], modeling.SUMMARY_SCHEMA)
        assert modeling.write_summary(row, path).first().accuracy == accuracy
    assert modeling.read_summary(spark, path).count() == 1


def test_cross_validation_covers_every_model(spark, sf0001):
    rows = modeling.cross_validate_r2(spark, sf0001, k=2).collect()
    assert len(rows) == 3 and all(r.folds == 2 and r.cv_r2_mean <= 1 and r.cv_r2_std >= 0 for r in rows)


def test_unseen_values_get_extra_code(spark):
    vocab = {"category": spark.createDataFrame([("A", 0), ("B", 1)], "value string, code int")}
    rows = spark.createDataFrame([("A",), ("Z",)], "category string")
    got = {r["category"]: r["category_encoded"] for r in
           fx.apply_vocabularies(rows, vocab, unseen_code=True).collect()}
    assert got == {"A": 0, "Z": 2}


def test_regressors_beat_mean(spark, sf001):
    rows = modeling.prepare_enriched_features(spark, sf001)
    assert rows.where(F.greatest(*[F.col(c).isNull() for c in rows.columns])).count() == 0
    train = rows.where(~modeling.holdout_flag())
    mean = train.agg(F.avg("profit")).first()[0]
    cmp = {r["model"]: r for r in modeling.compare_models(spark, sf001).collect()}
    test = rows.where(modeling.holdout_flag()).withColumn("p", F.lit(mean))
    base = mx.regression_metrics(test, "profit", "p").first()["r2"]
    assert cmp["ridge"]["test_r2"] > 0
    for name in ("random_forest", "gradient_boosting"):
        assert cmp[name]["test_r2"] > base
    assert sum(r["is_best"] for r in cmp.values()) == 1
    for r in cmp.values():
        assert math.isclose(r["gap"], r["train_r2"] - r["test_r2"])


@pytest.mark.parametrize("name", ["median_profit_label", "label_distribution", "label_encode",
                                  "profit_features"])
def test_model_inputs_match_sql(spark, sf001, name):
    from tests.oracle import assert_same_rows
    sql = getattr(modeling, f"{name.upper()}_SQL")
    assert_same_rows(getattr(modeling, name)(spark, sf001), sf001, sql)


def test_approx_median_rank_bound(spark, sf001):
    rows = modeling.training_rows(spark, sf001).select("category", F.col("profit").cast("double"))
    values = {}
    for r in rows.collect():
        values.setdefault(r[0], []).append(r[1])
    values[None] = [v for vs in list(values.values()) for v in vs]
    for r in modeling.approx_median_profit(spark, sf001).collect():
        vs = sorted(values[r["category"]])
        n = len(vs)
        assert r["rows"] == n and r["approx_median"] in vs
        below = sum(1 for v in vs if v < r["approx_median"])
        upto = sum(1 for v in vs if v <= r["approx_median"])
        assert below <= n / 2 + 0.001 * n + 1 and upto >= n / 2 - 0.001 * n - 1
