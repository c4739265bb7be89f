"""Model metrics as aggregations: nothing but a few counts or sums reaches
Spark's driver, and no pairs of rows are formed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.operators.ordering import prefix_totals


def _ratio(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def confusion_counts(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: tp, fp, fn and tn, class 1 positive."""
    y, p = F.col(label), F.col(prediction)
    return scored.agg(F.count_if((y == 1) & (p == 1)).alias("tp"),
                      F.count_if((y == 0) & (p == 1)).alias("fp"),
                      F.count_if((y == 1) & (p == 0)).alias("fn"),
                      F.count_if((y == 0) & (p == 0)).alias("tn"))


def binary_metrics(scored: DataFrame, label: str = "is_high_profit",
                   prediction: str = "prediction") -> DataFrame:
    """Accuracy, and precision, recall and F1 of class 1; 0 for a zero divisor."""
    c = confusion_counts(scored, label, prediction)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    precision, recall = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    return c.select(_ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
                    precision.alias("precision"), recall.alias("recall"),
                    _ratio(2 * precision * recall, precision + recall).alias("f1"))


def confusion_matrix(scored: DataFrame, label: str = "is_high_profit",
                     prediction: str = "prediction") -> DataFrame:
    """Rows for actual 0 and 1 with predicted_0 and predicted_1 counts."""
    c = confusion_counts(scored, label, prediction)
    cells = F.array(
        F.struct(F.lit(0).alias("actual"), F.col("tn").alias("predicted_0"), F.col("fp").alias("predicted_1")),
        F.struct(F.lit(1).alias("actual"), F.col("fn").alias("predicted_0"), F.col("tp").alias("predicted_1")))
    return c.select(F.explode(cells).alias("c")).select("c.*")


def classification_report(scored: DataFrame, label: str = "is_high_profit",
                          prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, and macro and
    weighted means."""
    c = confusion_counts(scored, label, prediction)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f1, f0 = _ratio(2 * p1 * r1, p1 + r1), _ratio(2 * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    acc = _ratio(tp + tn, n)

    def weighted(a, b):
        return _ratio(a * s0 + b * s1, n)

    def row(name, precision, recall, f1, support):
        return F.struct(F.lit(name).alias("label"), precision.alias("precision"),
                        recall.alias("recall"), f1.alias("f1"),
                        support.cast("long").alias("support"))

    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("accuracy", acc, acc, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f0, f1), n))
    return c.select(F.explode(rows).alias("r")).select("r.*")


def roc_auc(scored: DataFrame, score: str, label: str) -> DataFrame:
    """Exact area under the ROC curve, ties counted half.

    Rows are counted per distinct score (positives and negatives), then
    each score's positives are credited with the negatives below it plus
    half of those tied with it.  One row; null when a class is empty."""
    hist = (scored.groupBy(F.col(score).cast("double").alias("_s"))
                  .agg(F.count_if(F.col(label) == 1).alias("_pos"),
                       F.count_if(F.col(label) == 0).alias("_neg")))
    placed = prefix_totals(hist, "_s", ["_neg"])
    credit = F.col("_pos").cast("double") * (F.col("_neg_before") + F.col("_neg") / 2.0)
    sums = placed.agg(F.sum(credit).alias("_c"), F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n"))
    return sums.select(F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                              F.col("_c") / (F.col("_p").cast("double") * F.col("_n")))
                        .alias("roc_auc"))


def regression_metrics(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """R², mean absolute error and root mean squared error in one pass.

    The total sum of squares comes from ``var_pop`` (a numerically stable
    merge of partial moments); R² is null when the target is constant."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    err = y - p
    agg = scored.agg(F.count(F.lit(1)).alias("n"), F.var_pop(y).alias("var"),
                     F.sum(err * err).alias("sse"), F.avg(F.abs(err)).alias("mae"))
    sst = F.col("var") * F.col("n")
    return agg.select(F.when(sst > 0, 1 - F.col("sse") / sst).alias("r2"), "mae",
                      F.sqrt(F.col("sse") / F.col("n")).alias("rmse"))
