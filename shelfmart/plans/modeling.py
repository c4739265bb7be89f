"""Model jobs: the high/low profit classifier and the enriched regressors.

A classifier run writes, below its own folder: the three vocabularies, the
feature table with its split, the scaler statistics, the fitted model, the
test predictions and a JSON run summary.  Batch scoring reloads all of them
from storage.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmart.operators import features as fx
from shelfmart.operators import metrics as mx
from shelfmart.operators import models
from shelfmart.operators import staging as stg
from shelfmart.operators.ordering import exact_median, sequence_numbers
from shelfmart.operators.quality import null_counts
from shelfmart.plans import common, reports
from shelfmart.plans.warehouse import fact
from shelfmart.session import materialize, new_run_dir
from shelfmart.sources import tables
from shelfmart.sources.published import latest_version, new_version, publish

MODEL_NAME = "GradientBoostingClassifier"
SUMMARY_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("task", T.StringType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("threshold", T.DoubleType()), T.StructField("accuracy", T.DoubleType()),
    T.StructField("precision", T.DoubleType()), T.StructField("recall", T.DoubleType()),
    T.StructField("f1", T.DoubleType()), T.StructField("roc_auc", T.DoubleType()),
])
TEXT_COLUMNS = ["category", "city", "state"]


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.training_star_join(spark, data_dir)


def labelled_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, float]:
    return fx.median_label(training_rows(spark, data_dir))


def median_profit_label(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled, _ = labelled_rows(spark, data_dir)
    return labelled.select("source_id", "profit", "threshold", "is_high_profit")


def approx_median_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.approx_median_by(training_rows(spark, data_dir), "category") \
        .select("category", "rows", "approx_median")


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled, _ = labelled_rows(spark, data_dir)
    return fx.label_distribution(labelled)


def write_summary(summary: DataFrame, path: str) -> DataFrame:
    """Write the one-row run summary as JSON and read it back.  A later summary at the
    same ``path`` replaces this one for its readers."""
    spark, version = summary.sparkSession, new_version(path)
    summary.coalesce(1).write.json(version)
    publish(spark, path, version)
    return read_summary(spark, path)


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).json(latest_version(spark, path))


def summary_row(spark: SparkSession, threshold: float, metrics: DataFrame,
                auc: DataFrame) -> DataFrame:
    one = F.lit(1)
    joined = metrics.withColumn("_k", one).join(auc.withColumn("_k", one), "_k")
    return joined.select(
        F.lit(MODEL_NAME).alias("model"), F.lit("classification").alias("task"),
        F.array(*[F.lit(f) for f in fx.FEATURES]).alias("features"),
        F.lit(threshold).cast("double").alias("threshold"),
        "accuracy", "precision", "recall", "f1", "roc_auc")


def classifier_run(spark: SparkSession, data_dir: str, fit_rows: int | None = None,
                   **model_overrides) -> str:
    """Run the whole classifier job once per session, input and parameters.

    ``fit_rows`` bounds the training rows that the trees are fitted on, as every level
    of every tree passes over them; by default all are used.  About as many are drawn
    by a seeded hash.  Labels, split, scaling and test scores always cover all rows."""
    def build():
        run = new_run_dir(spark, "profit-classifier")
        labelled, threshold = labelled_rows(spark, data_dir)
        labelled = materialize(labelled, "model-input")
        print("null counts of the model input:")
        print({r["column_name"]: r["null_count"] for r in null_counts(labelled).collect()})
        print("label shares:", [tuple(r) for r in fx.label_distribution(labelled).collect()])
        vocab = fx.fit_vocabularies(labelled, TEXT_COLUMNS)
        for c, v in vocab.items():
            v.write.parquet(f"{run}/vocab/{c}")
        vocab = {c: spark.read.parquet(f"{run}/vocab/{c}") for c in TEXT_COLUMNS}
        feats = fx.profit_features(fx.apply_vocabularies(labelled, vocab))
        split = fx.stratified_split(feats)
        split.write.parquet(f"{run}/features")
        split = spark.read.parquet(f"{run}/features")
        stats = fx.fit_scaler(split.where(F.col("split") == "train"), len(fx.FEATURES))
        spark.createDataFrame(
            [(i, name, float(m), float(s)) for i, (name, (m, s)) in
             enumerate(zip(fx.FEATURES, stats))],
            "position int, feature string, mean double, deviation double") \
            .write.parquet(f"{run}/scaler")
        scaled = fx.apply_scaler(split, stats)
        scaled.select("source_id", "is_high_profit", "split", "scaled_features").write.parquet(f"{run}/scaled")
        scaled = spark.read.parquet(f"{run}/scaled")
        train = scaled.where(F.col("split") == "train")
        if fit_rows is not None:
            train = fx.draw_rows(train, fit_rows)
        model = models.train_classifier(train, **model_overrides)
        model.write().save(f"{run}/model")
        preds = models.score_classifier(model, scaled.where(F.col("split") == "test"))
        preds.select("source_id", "is_high_profit", "prediction", "probability") \
            .write.parquet(f"{run}/test_predictions")
        preds = spark.read.parquet(f"{run}/test_predictions")
        summary = summary_row(spark, threshold, mx.binary_metrics(preds),
                              mx.roc_auc(preds, "probability", "is_high_profit"))
        write_summary(summary, f"{run}/summary")
        return run

    return common.remember(spark, data_dir, "profit-classifier", build, fit_rows=fit_rows, **model_overrides)


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    run = classifier_run(spark, data_dir)
    return spark.read.parquet(f"{run}/features").select(
        "source_id", "category_encoded", "city_encoded", "state_encoded")


def profit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    run = classifier_run(spark, data_dir)
    return spark.read.parquet(f"{run}/features").select(
        "source_id", "quantity_log", "is_bulk_order", "month_sin", "month_cos", "features")


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    run = classifier_run(spark, data_dir)
    return spark.read.parquet(f"{run}/features").select("source_id", "is_high_profit", "split")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    run = classifier_run(spark, data_dir)
    return spark.read.parquet(f"{run}/scaled").select("source_id", "split", "scaled_features")


def train_gbt_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    run = classifier_run(spark, data_dir)
    return spark.read.parquet(f"{run}/test_predictions")


def train_profit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    run = classifier_run(spark, data_dir)
    return read_summary(spark, f"{run}/summary")


def load_scorer(spark: SparkSession, run: str):
    """Reload the vocabularies, scaler statistics and model of a run."""
    vocab = {c: spark.read.parquet(f"{run}/vocab/{c}") for c in TEXT_COLUMNS}
    stats = [(r["mean"], r["deviation"]) for r in
             spark.read.parquet(f"{run}/scaler").orderBy("position").collect()]
    model = GBTClassificationModel.load(f"{run}/model")
    return vocab, stats, model


def score_lines(lines: DataFrame, vocab, stats, model) -> DataFrame:
    """Feature and score typed model rows (category, city, state, month,
    quarter, quantity); unseen text values get the extra code."""
    feats = fx.profit_features(fx.apply_vocabularies(lines, vocab, unseen_code=True))
    scored = models.score_classifier(model, fx.apply_scaler(feats, stats))
    return scored.select("source_id", "prediction", "probability")


def batch_score_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accepted staging lines that wait for a load with the saved model."""
    run = classifier_run(spark, data_dir)
    vocab, stats, model = load_scorer(spark, run)
    staging = tables.staging(spark, data_dir)
    waiting = staging.where(~F.coalesce(F.col("processed"), F.lit(False)))
    lines = stg.accepted_lines(stg.stage_sales(waiting)).select(
        F.col("id").alias("source_id"), "category", F.col("ship_city").alias("city"),
        F.col("ship_state").alias("state"), F.month("purchase_date").alias("month"),
        F.quarter("purchase_date").alias("quarter"), "quantity")
    out = new_run_dir(spark, "batch-scores")
    score_lines(lines, vocab, stats, model).write.parquet(out)
    return spark.read.parquet(out)


def leak_free_features(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Classifier input that learns nothing from its test rows.

    The split comes first.  Median, codes and scaling are fitted on the training rows and
    saved beside the features.  Text that no training row has shares the code after the last.
    """
    def build():
        run = new_run_dir(spark, "leak-free-features")
        rows = fx.stratified_split(training_rows(spark, data_dir).withColumn("_all", F.lit(0)), "_all", seed=seed)
        rows = materialize(rows.withColumn("is_test", F.col("split") == "test").drop("_all", "split"), "split-rows")
        train = rows.where(~F.col("is_test"))
        threshold = exact_median(train, "profit")
        vocab = fx.fit_vocabularies(train, TEXT_COLUMNS)
        for c, v in vocab.items():
            v.write.parquet(f"{run}/vocab/{c}")
        vocab = {c: spark.read.parquet(f"{run}/vocab/{c}") for c in TEXT_COLUMNS}
        feats = materialize(fx.profit_features(fx.apply_vocabularies(rows, vocab, unseen_code=True)), "leak-free-rows")
        stats = fx.fit_scaler(feats.where(~F.col("is_test")), len(fx.FEATURES))
        spark.createDataFrame([(i, name, m, s) for i, (name, (m, s)) in enumerate(zip(fx.FEATURES, stats))],
                              "position int, feature string, mean double, deviation double").write.parquet(f"{run}/scaler")
        spark.createDataFrame([(threshold,)], "threshold double").write.parquet(f"{run}/threshold")
        if threshold is None:
            stats = [(0.0, 1.0)] * len(fx.FEATURES)
        label = (F.col("profit").cast("double") >= F.lit(threshold).cast("double")).cast("int")
        (fx.apply_scaler(feats, stats).withColumns({
            "threshold": F.lit(threshold).cast("double"), "is_high_profit": label}).write.parquet(f"{run}/features"))
        return run

    run = common.remember(spark, data_dir, "leak-free-features", build, seed=seed)
    return spark.read.parquet(f"{run}/features").select(
        "source_id", "is_test", "threshold", "is_high_profit", "category_encoded", "city_encoded", "state_encoded",
        "scaled_features")


# --- enriched regression models -------------------------------------------

def enriched_features_run(spark: SparkSession, data_dir: str, as_of_year: int = 2025) -> str:
    def build():
        from shelfmart.plans.enrichment import google_books_run
        run = new_run_dir(spark, "enriched-features")
        wh = common.warehouse(spark, data_dir)
        books = common.enriched_books(spark, data_dir).select(
            "book_id", (F.lit(as_of_year) - F.coalesce("api_first_publish_year", F.lit(2020)))
            .cast("int").alias("book_age"),
            F.coalesce("api_found", F.lit(False)).cast("int").alias("has_api_data"))
        volumes = spark.read.parquet(f"{google_books_run(spark, data_dir)}/parquet").select(
            F.col("id").alias("source_id"), "google_rating", "google_page_count")
        rows = (fact(wh).join(books, "book_id")
                .join(wh.table("dim_category").select("category_id",
                                                       F.col("category_name").alias("category")),
                      "category_id")
                .join(volumes, "source_id", "left")
                .select("source_id", "purchase_date", "book_age", "has_api_data", "category",
                        F.col("item_price").cast("double").alias("item_price"), "quantity",
                        F.col("profit").cast("double").alias("profit"),
                        F.when(F.col("google_rating") > 0, F.col("google_rating")).alias("_rating"),
                        F.when(F.col("google_page_count") > 0,
                               F.col("google_page_count").cast("double")).alias("_pages")))
        rows.write.parquet(f"{run}/base")
        rows = spark.read.parquet(f"{run}/base")
        rating_fill = exact_median(rows, "_rating")
        pages_fill = exact_median(rows, "_pages")
        vocab = fx.fit_vocabularies(rows, ["category"])
        vocab["category"].write.parquet(f"{run}/vocab/category")
        vocab = {"category": spark.read.parquet(f"{run}/vocab/category")}
        out = fx.apply_vocabularies(rows, vocab).select(
            "source_id", "purchase_date", "book_age", "has_api_data",
            F.coalesce("_rating", F.lit(rating_fill).cast("double")).alias("rating_clean"),
            F.coalesce("_pages", F.lit(pages_fill).cast("double")).alias("pages_clean"),
            "category_encoded", "item_price", "quantity", "profit")
        out.dropna(subset=[c for c in out.columns if c != "purchase_date"]).write.parquet(f"{run}/features")
        return run

    return common.remember(spark, data_dir, "enriched-features", build, as_of_year=as_of_year)


def prepare_enriched_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{enriched_features_run(spark, data_dir)}/features").drop("purchase_date")


def book_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derived book features of every enriched row."""
    return fx.book_features(prepare_enriched_features(spark, data_dir))


def holdout_flag(seed: int = 42, test_share: float = 0.2):
    """Seeded hash holdout of about ``test_share`` of the rows by source id."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("source_id")), F.lit(10_000))
    return bucket < F.lit(int(test_share * 10_000))


def regression_run(spark: SparkSession, data_dir: str) -> str:
    """Fit the three regressors on one split; store predictions and scores."""
    def build():
        run = new_run_dir(spark, "regressors")
        rows = prepare_enriched_features(spark, data_dir).withColumn("_test", holdout_flag())
        frame = materialize(models.regression_frame(rows), "regression-input")
        train, test = frame.where(~F.col("_test")), frame.where(F.col("_test"))
        groups = models.group_rows(train)

        def fit_and_score(item):
            name, est = item
            model = models.fit(est, train, groups)
            model.write().save(f"{run}/model/{name}")
            out = []
            for part, df in (("train", train), ("test", test)):
                preds = models.predict(model, df).select(
                    "source_id", F.col("profit"), F.col("prediction"))
                preds.write.parquet(f"{run}/predictions/{name}/{part}")
                m = mx.regression_metrics(spark.read.parquet(f"{run}/predictions/{name}/{part}"),
                                          "profit", "prediction").first()
                out.append((name, part, m["r2"], m["mae"], m["rmse"]))
            return out

        # The three fits are independent Spark jobs; run them side by side.
        with ThreadPoolExecutor(max_workers=3) as pool:
            scores = [row for rows in pool.map(fit_and_score,
                                               models.regression_estimators().items())
                      for row in rows]
        spark.createDataFrame(scores, "model string, part string, r2 double, mae double, "
                                      "rmse double").write.parquet(f"{run}/scores")
        return run

    return common.remember(spark, data_dir, "regressors", build)


def _test_predictions(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{regression_run(spark, data_dir)}/predictions/{name}/test")


def train_ridge_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    return _test_predictions(spark, data_dir, "ridge")


def train_forest_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    return _test_predictions(spark, data_dir, "random_forest")


def train_gbt_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    return _test_predictions(spark, data_dir, "gradient_boosting")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test scores per model, the overfit gap, and the best model
    (highest test R², ties to the first name in code-point order)."""
    scores = spark.read.parquet(f"{regression_run(spark, data_dir)}/scores")
    wide = scores.groupBy("model").pivot("part", ["train", "test"]).agg(
        F.first("r2").alias("r2"), F.first("mae").alias("mae"), F.first("rmse").alias("rmse"))
    ranked = sequence_numbers(
        wide.withColumn("_neg", -F.coalesce(F.col("test_r2"), F.lit(-math.inf))),
        ["_neg", "model"], "_rank", partitions=1)
    return ranked.select("model", "train_r2", "test_r2", "test_mae", "test_rmse",
                         (F.col("train_r2") - F.col("test_r2")).alias("gap"),
                         (F.col("_rank") == 1).alias("is_best"))


def cross_validate_r2(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """K-fold cross-validated test R² per model (mean and population
    deviation).  Folds follow the seeded hash order of the source ids, dealt
    round-robin, so fold sizes differ by at most one row."""
    rows = prepare_enriched_features(spark, data_dir) \
        .withColumn("_h", F.xxhash64(F.lit(seed), F.col("source_id")))
    numbered = sequence_numbers(rows, ["_h", "source_id"], "_n", start=0)
    frame = materialize(models.regression_frame(numbered.withColumn("fold", F.pmod("_n", F.lit(k)))),
                        "folds")
    groups = models.group_rows(frame, ["fold"])

    def fold_r2(task):
        est, fold = task
        others = F.col("fold") != fold
        model = models.fit(est, frame.where(others), groups.where(others))
        scored = models.predict(model, frame.where(F.col("fold") == fold))
        return mx.regression_metrics(scored, "profit", "prediction").first()["r2"]

    out = []
    # Folds are independent fits, run side by side as MLlib's cross-validator does.
    with ThreadPoolExecutor(max_workers=k) as pool:
        for name, est in models.regression_estimators(seed).items():
            r2s = list(pool.map(fold_r2, [(est, fold) for fold in range(k)]))
            mean = sum(r2s) / k
            std = math.sqrt(sum((r - mean) ** 2 for r in r2s) / k)
            out.append((name, k, mean, std))
    return spark.createDataFrame(out, "model string, folds int, cv_r2_mean double, "
                                      "cv_r2_std double")


# Expected rows in SQL (DuckDB) of the model-input queries, over the loaded star schema.
def _model_sql(select: str) -> str:
    from shelfmart.plans.reports import WAREHOUSE_SQL
    return "WITH " + WAREHOUSE_SQL + """,
t AS (
  SELECT f.source_id, f.profit, f.quantity, f.total_amount, k.category_name AS category,
         l.city, l.state, CAST(month(f.purchase_date) AS INT) AS month,
         CAST(quarter(f.purchase_date) AS INT) AS quarter
  FROM fact f JOIN categories k USING (category_id) JOIN locations l USING (location_id)),
m AS (SELECT median(CAST(profit AS DOUBLE)) AS threshold FROM t),
lab AS (SELECT t.*, m.threshold,
               CASE WHEN CAST(t.profit AS DOUBLE) >= m.threshold THEN 1 ELSE 0 END AS is_high_profit
        FROM t, m),
enc AS (SELECT lab.*,
               CAST(dense_rank() OVER (ORDER BY category) - 1 AS INT) AS category_encoded,
               CAST(dense_rank() OVER (ORDER BY city) - 1 AS INT) AS city_encoded,
               CAST(dense_rank() OVER (ORDER BY state) - 1 AS INT) AS state_encoded
        FROM lab)
""" + select


MEDIAN_PROFIT_LABEL_SQL = _model_sql(
    "SELECT source_id, profit, threshold, is_high_profit FROM lab")

LABEL_DISTRIBUTION_SQL = _model_sql("""
SELECT is_high_profit, count(*) AS rows, count(*) / (SELECT count(*) FROM lab) AS share
FROM lab GROUP BY is_high_profit""")

LABEL_ENCODE_SQL = _model_sql(
    "SELECT source_id, category_encoded, city_encoded, state_encoded FROM enc")

PROFIT_FEATURES_SQL = _model_sql("""
SELECT source_id, ln(1 + quantity) AS quantity_log,
       CASE WHEN quantity >= 3 THEN 1 ELSE 0 END AS is_bulk_order,
       sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos,
       [category_encoded, city_encoded, state_encoded, quarter, sin(2 * pi() * month / 12),
        cos(2 * pi() * month / 12), quantity, ln(1 + quantity),
        CASE WHEN quantity >= 3 THEN 1 ELSE 0 END]::DOUBLE[] AS features
FROM enc""")
