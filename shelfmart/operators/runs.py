"""Runs of equal values over time, however many rows a key has.

A window over a key's rows puts all of them into one task, which fails for a title
that holds a third of all lines.  Here the rows are range-partitioned by key and time, so that a
long history spreads over tasks.  What a task can't see, the rows just outside its own, comes from a
table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.session import materialize


def _with_neighbours(rows: DataFrame, order: list[str], seen: Column) -> DataFrame:
    """Add ``_before`` and ``_after``: ``seen`` of the rows next to each one in the order of ``order``.

    ``rows`` has ``_part``, its range of the order."""
    inside = Window.partitionBy("_part").orderBy(*order)
    place = F.struct(*order)
    ends = rows.groupBy("_part").agg(F.min_by(seen, place).alias("_first"), F.max_by(seen, place).alias("_last"))
    parts = Window.orderBy("_part")  # one row per partition
    ends = ends.select("_part", F.lag("_last").over(parts).alias("_outer_before"), F.lead("_first").over(parts).alias("_outer_after"))
    return (rows.withColumns({"_before": F.lag(seen).over(inside), "_after": F.lead(seen).over(inside)})
                .join(F.broadcast(ends), "_part")
                .withColumns({"_before": F.coalesce("_before", "_outer_before"), "_after": F.coalesce("_after", "_outer_after")})
                .drop("_outer_before", "_outer_after"))


def _placed(rows: DataFrame, places: list[str], more: list[str], partitions: int | None) -> DataFrame:
    """The rows in ranges of ``places``, named by ``_part``."""
    count = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(rows.select(*places, *more).repartitionByRange(count, *places)
                           .withColumn("_part", F.spark_partition_id()), "runs-rows")


def _begins(key: str, value: str) -> Column:
    """Whether a row with its neighbours begins a run."""
    return (F.col("_before").isNull() | (F.col(f"_before.{key}") != F.col(key)) |
            ~F.col(f"_before.{value}").eqNullSafe(F.col(value)))


def run_starts(rows: DataFrame, key: str, order: list[str], value: str, partitions: int | None = None) -> DataFrame:
    """Each row's ``key`` and ``order`` columns with ``start``: the ``order`` columns of the first row of its run,
    see :func:`value_runs`."""
    places = [key, *order]
    near = _with_neighbours(_placed(rows, places, [value], partitions), places, F.struct(key, value))
    marked = materialize(near.select("_part", *places, F.when(_begins(key, value), F.struct(*order)).alias("_start")), "runs-starts")
    inside = Window.partitionBy("_part").orderBy(*places).rowsBetween(Window.unboundedPreceding, 0)
    last = marked.groupBy("_part").agg(F.max_by("_start", F.when(F.col("_start").isNotNull(), F.struct(*places))).alias("_start"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    carried = last.select("_part", F.last("_start", ignorenulls=True).over(earlier).alias("_carried"))
    return (marked.withColumn("_start", F.last("_start", ignorenulls=True).over(inside)).join(F.broadcast(carried), "_part")
                  .select(*places, F.coalesce("_start", "_carried").alias("start")))


def value_runs(rows: DataFrame, key: str, order: list[str], value: str, sums: list[str],
               partitions: int | None = None) -> DataFrame:
    """The longest runs of consecutive rows of a ``key`` with one ``value``.

    ``key`` and ``order`` together are unique.  Returns a row per run: ``key``, ``value``, the ``order`` columns of
    its first row, the ``sums`` over its rows, ``previous`` (a struct of the value and the sums of the key's run
    before, null for its first) and ``next_start`` (the ``order`` columns of the key's next run, null for its
    last).  Null values are equal to each other, and nulls come first in the order.
    """
    places = [key, *order]
    placed = _placed(rows, places, [value, *sums], partitions)
    # Running totals over all rows: those of a run are the difference of two.
    inside = Window.partitionBy("_part").orderBy(*places).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    totals = placed.groupBy("_part").agg(*[F.sum(s).alias(s) for s in sums])
    offsets = totals.select("_part", *[F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"_all_{s}") for s in sums])
    running = placed.join(F.broadcast(offsets), "_part").select(
        "_part", *places, value, *[(F.coalesce(F.sum(s).over(inside), F.lit(0)) + F.col(f"_all_{s}")).alias(f"_to_{s}") for s in sums])

    near = _with_neighbours(running, places, F.struct(key, value))
    starts = materialize(near.where(_begins(key, value)).drop("_before", "_after"), "runs-starts")
    total = totals.agg(*[F.coalesce(F.sum(s), F.lit(0)).alias(s) for s in sums]).first()
    seen = F.struct(*places, value, *[f"_to_{s}" for s in sums])
    runs = _with_neighbours(starts, places, seen)

    def span(upper: Column, lower: Column, name: str) -> Column:
        return (upper - lower).cast(totals.schema[name].dataType).alias(name)

    own = [span(F.coalesce(F.col(f"_after._to_{s}"), F.lit(total[s])), F.col(f"_to_{s}"), s) for s in sums]
    before = F.struct(F.col(f"_before.{value}").alias(value), *[span(F.col(f"_to_{s}"), F.col(f"_before._to_{s}"), s) for s in sums])
    return runs.select(*places, value, *own, F.when(F.col(f"_before.{key}") == F.col(key), before).alias("previous"),
                       F.when(F.col(f"_after.{key}") == F.col(key), F.struct(*[f"_after.{c}" for c in order])).alias("next_start"))
