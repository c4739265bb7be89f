"""Distributed numbering and running totals.

A window with an ORDER BY but no PARTITION BY runs in a single task, which
does not survive large inputs.  These helpers range-partition the rows,
sort inside each partition, and add per-partition offsets taken from a small
aggregate (one row per partition), so every step stays parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.session import materialize

_POS_MASK = (1 << 33) - 1


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sequence_numbers(df: DataFrame, order_cols: list[str], name: str,
                     group_cols: tuple[str, ...] | list[str] = (), start: int = 1,
                     partitions: int | None = None) -> DataFrame:
    """Number the rows ``start, start + 1, ...`` within each group, in
    ascending order of ``order_cols`` (which should order rows totally).

    Strings compare by code point.  The numbering is the same for any input
    partitioning.  ``group_cols`` is meant for a few groups, such as classes.
    """
    keys = [*group_cols, *order_cols]
    ranged = materialize(df.repartitionByRange(_partitions(df, partitions), *keys)
                           .sortWithinPartitions(*keys)
                           .withColumn("_seq_mid", F.monotonically_increasing_id()),
                         "numbered")
    ranged = (ranged.withColumn("_seq_pid", F.shiftright("_seq_mid", 33))
                    .withColumn("_seq_pos", F.col("_seq_mid").bitwiseAND(F.lit(_POS_MASK))))
    stats = (ranged.groupBy("_seq_pid", *group_cols)
                   .agg(F.min("_seq_pos").alias("_seq_first"),
                        F.count(F.lit(1)).alias("_seq_n")))
    before = (Window.partitionBy(*group_cols).orderBy("_seq_pid")
                    .rowsBetween(Window.unboundedPreceding, -1))
    stats = stats.withColumn("_seq_before", F.coalesce(F.sum("_seq_n").over(before), F.lit(0)))
    stats = stats.select("_seq_pid", *group_cols, "_seq_first", "_seq_before")
    if not group_cols:
        # One row per partition: a bounded side, safe to broadcast.
        stats = F.broadcast(stats)
    numbered = ranged.join(stats, ["_seq_pid", *group_cols])
    seq = F.lit(start) + F.col("_seq_before") + F.col("_seq_pos") - F.col("_seq_first")
    return (numbered.withColumn(name, seq.cast("long"))
                    .drop("_seq_mid", "_seq_pid", "_seq_pos", "_seq_first", "_seq_before"))


def prefix_totals(df: DataFrame, order_col: str, weight_cols: list[str],
                  partitions: int | None = None) -> DataFrame:
    """Add ``<w>_before``: the sum of ``w`` over rows with a smaller
    ``order_col`` (values of ``order_col`` must be unique).

    Meant for histograms (one row per distinct value), whose size is the
    number of distinct values rather than the number of input rows.
    """
    ranged = materialize(df.repartitionByRange(_partitions(df, partitions), order_col)
                           .withColumn("_pt_pid", F.spark_partition_id()),
                         "ranged")
    inside = (Window.partitionBy("_pt_pid").orderBy(order_col)
                    .rowsBetween(Window.unboundedPreceding, -1))
    within = ranged.withColumns({
        f"_pt_in_{c}": F.coalesce(F.sum(c).over(inside), F.lit(0)) for c in weight_cols})
    totals = ranged.groupBy("_pt_pid").agg(*[F.sum(c).alias(f"_pt_tot_{c}") for c in weight_cols])
    earlier = Window.orderBy("_pt_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pt_pid", *[
        F.coalesce(F.sum(f"_pt_tot_{c}").over(earlier), F.lit(0)).alias(f"_pt_off_{c}")
        for c in weight_cols])
    joined = within.join(F.broadcast(offsets), "_pt_pid")
    return joined.select(
        *df.columns,
        *[(F.col(f"_pt_in_{c}") + F.col(f"_pt_off_{c}")).alias(f"{c}_before") for c in weight_cols])


def exact_median(df: DataFrame, col: str) -> float | None:
    """Exact median of the non-null values of ``col``, interpolated: the mean
    of the two middle values when the count is even.

    Values are first counted per distinct value (partial aggregation handles
    heavy values), then located by running counts, so no task holds all rows.
    """
    hist = (df.where(F.col(col).isNotNull())
              .groupBy(F.col(col).cast("double").alias("_v"))
              .agg(F.count(F.lit(1)).alias("_w")))
    placed = prefix_totals(hist, "_v", ["_w"])
    total = placed.agg(F.sum("_w")).first()[0]
    if not total:
        return None
    lo, hi = (total - 1) // 2, total // 2
    picks = (placed.where(((F.col("_w_before") <= lo) & (F.col("_w_before") + F.col("_w") > lo)) |
                          ((F.col("_w_before") <= hi) & (F.col("_w_before") + F.col("_w") > hi)))
                   .select("_v", "_w_before", "_w").collect())

    def value_at(k: int) -> float:
        for row in picks:
            if row["_w_before"] <= k < row["_w_before"] + row["_w"]:
                return row["_v"]
        raise AssertionError("rank outside the histogram")

    return (value_at(lo) + value_at(hi)) / 2.0
