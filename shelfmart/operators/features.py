"""Model features: the median label, text codes, calendar and quantity
features, the stratified holdout and standard scaling."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.operators.ordering import exact_median, sequence_numbers
from shelfmart.session import materialize

FEATURES = ["category_encoded", "city_encoded", "state_encoded", "quarter", "month_sin",
            "month_cos", "quantity", "quantity_log", "is_bulk_order"]
# Hashes of ids are counted in two to the power of so many ranges.
HASH_RANGE_BITS = 16

ENCODED = {"category": "category_encoded", "city": "city_encoded", "state": "state_encoded"}


def median_label(rows: DataFrame, col: str = "profit") -> tuple[DataFrame, float]:
    """Add ``threshold`` (the exact interpolated median of ``col``) and
    ``is_high_profit`` (1 when the value is at or above it)."""
    threshold = exact_median(rows, col)
    labelled = rows.withColumns({
        "threshold": F.lit(threshold).cast("double"),
        "is_high_profit": (F.col(col).cast("double") >= F.lit(threshold)).cast("int"),
    })
    return labelled, threshold


def approx_median_by(rows: DataFrame, group_col: str, col: str = "profit",
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate median per group plus one overall row (group null).

    ``percentile_approx`` merges small sketches per partition, so memory
    does not grow with the group size; a rank error of at most
    ``n / accuracy`` is allowed."""
    value = F.col(col).cast("double")
    per_group = rows.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(value, 0.5, accuracy).alias("approx_median"))
    overall = rows.agg(F.count(F.lit(1)).alias("rows"),
                       F.percentile_approx(value, 0.5, accuracy).alias("approx_median")) \
        .select(F.lit(None).cast("string").alias(group_col), "rows", "approx_median")
    return per_group.unionByName(overall)


def label_distribution(labelled: DataFrame, label: str = "is_high_profit") -> DataFrame:
    """Rows and share of each class, largest share first."""
    counts = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return (counts.withColumn("share", F.col("rows") / total)
                  .orderBy(F.desc("share"), label))


def fit_vocabularies(rows: DataFrame, cols: list[str]) -> dict[str, DataFrame]:
    """Per text column, its distinct values (null as the text ``None``)
    coded 0, 1, ... in code-point order."""
    vocab = {}
    for c in cols:
        values = rows.select(F.coalesce(F.col(c), F.lit("None")).alias("value")).distinct()
        vocab[c] = sequence_numbers(values, ["value"], "code", start=0) \
            .withColumn("code", F.col("code").cast("int"))
    return vocab


def apply_vocabularies(rows: DataFrame, vocab: dict[str, DataFrame],
                       unseen_code: bool = False) -> DataFrame:
    """Add ``<col>_encoded`` codes.  With ``unseen_code`` a value missing
    from the vocabulary gets the vocabulary size; otherwise it stays null."""
    out = rows
    for c, v in vocab.items():
        name = ENCODED.get(c, f"{c}_encoded")
        out = out.withColumn("_v", F.coalesce(F.col(c), F.lit("None"))) \
                 .join(v.withColumnsRenamed({"value": "_v", "code": name}), "_v", "left") \
                 .drop("_v")
        if unseen_code:
            size = v.count()
            out = out.withColumn(name, F.coalesce(F.col(name), F.lit(size)).cast("int"))
    return out


def sale_features(rows: DataFrame) -> DataFrame:
    """Add what a line's ``month`` and ``quantity`` say: the month's place in the year as
    sine and cosine, the logarithm of the quantity, and whether it is a bulk order."""
    month_angle = F.lit(2 * math.pi) * F.col("month") / F.lit(12)
    return rows.withColumns({
        "quantity_log": F.log1p(F.col("quantity").cast("double")),
        "is_bulk_order": (F.col("quantity") >= 3).cast("int"),
        "month_sin": F.sin(month_angle),
        "month_cos": F.cos(month_angle),
    })


def profit_features(encoded: DataFrame) -> DataFrame:
    """The nine model features, also as the array ``features``."""
    return sale_features(encoded).withColumn("features", F.array(*[F.col(c).cast("double") for c in FEATURES]))


def class_quotas(class_counts: dict[int, int], test_size: float) -> dict[int, int]:
    """Test rows per class: ``ceil(test_size * total)`` split by class share,
    floors first and the remainder to the largest fractions."""
    total = sum(class_counts.values())
    want = math.ceil(test_size * total - 1e-9)
    exact = {c: want * n / total for c, n in class_counts.items()}
    quota = {c: math.floor(x) for c, x in exact.items()}
    rest = want - sum(quota.values())
    for c in sorted(exact, key=lambda c: (-(exact[c] - quota[c]), c))[:rest]:
        quota[c] += 1
    return quota


def stratified_split(labelled: DataFrame, label: str = "is_high_profit", test_size: float = 0.2,
                     seed: int = 42, id_col: str = "source_id") -> DataFrame:
    """Add ``split`` ('train' or 'test'): each class sends its quota of rows
    with the smallest seeded hash of the id to test.

    Rows are counted by class and range of hashes.  Only those in the range where a class's
    quota ends are sorted, so the work grows with the rows, and a large class never sits in one task."""
    draw = F.xxhash64(F.lit(seed), F.col(id_col))
    drawn = labelled.select(label, id_col, draw.alias("_h"), F.shiftright(draw, 64 - HASH_RANGE_BITS).alias("_range"))
    ranges = materialize(drawn.groupBy(label, "_range").agg(F.count(F.lit(1)).alias("_n")), "hash-ranges")
    counts = {r[0]: r[1] for r in ranges.groupBy(label).agg(F.sum("_n")).collect()}
    if not counts:
        return labelled.withColumn("split", F.lit("train"))
    quota = class_quotas(counts, test_size)
    upto = ranges.withColumn("_upto", F.sum("_n").over(Window.partitionBy(label).orderBy("_range")))
    ends = F.lit(False)
    for c, q in quota.items():
        ends = ends | ((F.col(label) == F.lit(c)) & (F.col("_upto") >= F.lit(q)) & (F.col("_upto") - F.col("_n") < F.lit(q)))
    near, places = F.lit(False), {}
    for row in upto.where(ends).collect():
        near = near | ((F.col(label) == F.lit(row[label])) & (F.col("_range") == F.lit(row["_range"])))
        places[row[label]] = quota[row[label]] - (row["_upto"] - row["_n"])
    # The last test row of each class.
    ranked = sequence_numbers(drawn.where(near).drop("_range"), ["_h", id_col], "_rank", group_cols=[label], start=1)
    last = F.lit(False)
    for c, q in places.items():
        last = last | ((F.col(label) == F.lit(c)) & (F.col("_rank") == F.lit(q)))
    in_test = F.lit(False)
    for row in ranked.where(last).collect():
        before = (draw < F.lit(row["_h"])) | ((draw == F.lit(row["_h"])) & (F.col(id_col) <= F.lit(row[id_col])))
        in_test = in_test | ((F.col(label) == F.lit(row[label])) & before)
    return labelled.withColumn("split", F.when(in_test, "test").otherwise("train"))


def draw_rows(rows: DataFrame, about: int, id_col: str = "source_id", seed: int = 42) -> DataFrame:
    """About ``about`` of ``rows``, or all if there are no more, by a seeded hash of the id."""
    total = rows.count()
    draw = F.pmod(F.xxhash64(F.lit(seed), F.lit("fit"), F.col(id_col)), F.lit(1 << 30))
    return rows if total <= about else rows.where(draw < F.lit(int((about << 30) / total)))


# Upper edges of the tiers; a value on an edge belongs to the tier above.
LENGTH_EDGES = (150, 300, 500)
RATING_EDGES = (3.0, 4.0, 4.5)

# Ages in years: new and recent books are up to these, classics from the last.
NEW_RELEASE_AGE, RECENT_AGE, CLASSIC_AGE = 1, 5, 25

# Pages from which the length no longer adds to the quality score.
FULL_LENGTH = 300


def book_features(rows: DataFrame, length_edges: tuple = LENGTH_EDGES, rating_edges: tuple = RATING_EDGES,
                  new_release_age: int = NEW_RELEASE_AGE, recent_age: int = RECENT_AGE,
                  classic_age: int = CLASSIC_AGE, keep: tuple = ("source_id",)) -> DataFrame:
    """Features of a book's age, length, rating and price, a row per row of ``rows``.
    The columns ``keep`` stay beside them.

    Logarithms are ``ln(1 + x)``; tiers count the edges at or below a value.  The quality
    score is the rating, weighted from one half for no pages to one for ``FULL_LENGTH`` pages or
    more.  The ``category_*`` columns multiply the category's code with rating, age and
    quality.  A logarithm of zero or less and a division by zero are null.
    """
    if not new_release_age <= recent_age < classic_age:
        raise ValueError("new releases must be recent, and recent books no classics")

    def log(name: str):
        return F.when(F.col(name) > -1, F.log1p(F.col(name).cast("double")))

    def tier(name: str, edges: tuple):
        return sum((F.col(name) >= F.lit(e)).cast("int") for e in edges)

    pages = F.greatest(F.lit(0.0), F.least(F.col("pages_clean") / F.lit(FULL_LENGTH), F.lit(1.0)))
    code, age = F.col("category_encoded").cast("double"), F.col("book_age")
    quality = F.col("rating_clean") * (F.lit(0.5) + pages / 2)
    return rows.select(
        *keep, log("pages_clean").alias("page_count_log"), tier("pages_clean", length_edges).alias("length_tier"),
        tier("rating_clean", rating_edges).alias("rating_tier"), quality.alias("quality_score"),
        log("book_age").alias("book_age_log"), (age <= new_release_age).cast("int").alias("is_new_release"),
        (age <= recent_age).cast("int").alias("is_recent"), (age >= classic_age).cast("int").alias("is_classic"),
        (code * F.col("rating_clean")).alias("category_rating"), (code * age).alias("category_age"),
        (code * quality).alias("category_quality"),
        F.when(F.col("pages_clean") != 0, F.col("item_price") / F.col("pages_clean")).alias("price_per_page"))


def fit_scaler(train: DataFrame, width: int, col: str = "features") -> list[tuple[float, float]]:
    """Mean and population deviation of each array position over ``train``."""
    aggs = []
    for i in range(width):
        x = F.col(col)[i]
        aggs += [F.avg(x), F.stddev_pop(x)]
    row = train.agg(*aggs).first()
    return [(row[2 * i], row[2 * i + 1]) for i in range(width)]


def apply_scaler(rows: DataFrame, stats: list[tuple[float, float]], col: str = "features",
                 out: str = "scaled_features") -> DataFrame:
    """Z-scores with fitted statistics; a zero deviation only centers."""
    scaled = [(F.col(col)[i] - F.lit(m)) / F.lit(s if s else 1.0) for i, (m, s) in enumerate(stats)]
    return rows.withColumn(out, F.array(*scaled))
