"""Mix sources to target weights by fitting a budget with whole documents.

Each source has a budget of words.  Whole passes over the source use up most
of a budget above the source's size.  The rest is a subset-sum problem over
document lengths: documents are counted by exact length, every length gives its
even share, and a bounded knapsack closes the gap that rounding leaves.  Which
documents of a length are taken follows from a seed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.llm.text import word_count
from shelfmart.operators.ordering import sequence_numbers
from shelfmart.session import materialize


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """Budget of each source: ``source``, ``source_rank``, ``source_size``, ``target``.

    ``sizes`` has ``source`` and ``source_size``.  Sources take ``weights`` in
    turn, ordered by code point with null last, and share the sum of all sizes
    by weight.  A budget stops at ``max_repeats`` times its source's size, and the
    others share the excess by weight until none is above its limit.
    """
    ranked = sequence_numbers(sizes.withColumn("_last", F.col("source").isNull()),
                              ["_last", "source"], "source_rank", start=0).drop("_last")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = materialize(ranked.select(
        "source", "source_rank", "source_size",
        F.element_at(cycle, (F.col("source_rank") % len(weights) + 1).cast("int")).alias("weight"),
        (F.col("source_size") * F.lit(float(max_repeats))).alias("most")), "mix-sources")
    # A rising level of words per unit of weight; each turn caps more sources.
    level, capped = 0.0, -1
    while True:
        full = F.col("most") <= F.col("weight") * F.lit(level)
        total, used, open_weight, count = ranked.agg(
            F.sum("source_size"), F.sum(F.when(full, F.col("most"))),
            F.sum(F.when(~full, F.col("weight"))), F.count_if(full)).first()
        if count == capped or not open_weight:
            break
        level, capped = (total - (used or 0.0)) / open_weight, count
    return ranked.select("source", "source_rank", "source_size",
                         F.least("most", F.col("weight") * F.lit(level)).alias("target"))


def fit_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their lengths sum up
    to ``budget``, or as near below it as whole documents allow.

    ``lengths`` are distinct and positive; no length is taken more often than
    ``counts`` says.
    """
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    take = (counts * (budget / total)).astype(np.int64)
    left = budget - int((lengths * take).sum())
    for i in np.argsort(-lengths):  # longest first, down to less than a document
        more = min(int(counts[i] - take[i]), left // int(lengths[i]))
        take[i] += more
        left -= more * int(lengths[i])
    if not left:
        return take
    # Give back a few short documents, so that the knapsack has room to choose.
    for i in np.argsort(lengths):
        back = min(int(take[i]), 8)
        take[i] -= back
        left += back * int(lengths[i])
        if left >= 4 * int(lengths.min()) + 64:
            break
    # Bit s of a stage: the sum s can be reached with the lengths so far.
    # A length with n spare documents comes as bundles of 1, 2, 4, ... of them.
    mask, reached, stages = (1 << (left + 1)) - 1, 1, []
    for i in np.argsort(lengths):
        spare, bundle = min(int(counts[i] - take[i]), left // int(lengths[i])), 1
        while spare > 0 and not reached >> left & 1:
            n = min(bundle, spare)
            stages.append((i, n, reached))
            reached |= reached << (n * int(lengths[i])) & mask
            spare, bundle = spare - n, bundle * 2
        if reached >> left & 1:
            break
    at = reached.bit_length() - 1
    for i, n, before in reversed(stages):
        if not before >> at & 1:
            take[i] += n
            at -= n * int(lengths[i])
    return take


def mix_sources(docs: DataFrame, id_col: str, text_col: str, source_col: str,
                weights: tuple[float, ...] = (1, 2, 3), max_repeats: int = 3, seed: int = 0,
                draw_col: str | None = None) -> DataFrame:
    """How often each document goes into the mix.

    Returns one row per input row: ``id_col``, ``source``, ``size`` in words,
    ``source_size``, ``target`` (see :func:`source_targets`) and ``times``, from 0
    to ``max_repeats``.  Documents without words are never taken.  Reruns over the
    same rows with the same seed agree; rows that repeat an id in one source with
    one length can swap places.  The draw goes by ``draw_col``, or else by ``id_col``.
    """
    narrow = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                         F.xxhash64(F.lit(seed), F.col(draw_col or id_col)).alias("_draw"),
                         word_count(F.col(text_col)).alias("size"))
    narrow = materialize(narrow, "mix-sizes")
    lengths = materialize(narrow.groupBy("source", "size").agg(F.count(F.lit(1)).alias("count")), "mix-lengths")
    targets = materialize(source_targets(
        lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("count")).alias("source_size")),
        weights, max_repeats), "mix-targets")

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows[rows["size"] > 0].sort_values("size")
        if rows.empty:
            return pd.DataFrame({"source_rank": [], "size": [], "passes": [], "extra": []})
        total, target = int(rows["source_size"].iloc[0]), round(float(rows["target"].iloc[0]))
        passes = min(max_repeats, target // total)
        budget = target - passes * total if passes < max_repeats else 0
        return pd.DataFrame({
            "source_rank": rows["source_rank"], "size": rows["size"], "passes": passes,
            "extra": fit_lengths(rows["size"].to_numpy(), rows["count"].to_numpy(), budget)})

    same_source = narrow["source"].eqNullSafe(targets["source"])
    plan = (lengths.join(targets, lengths["source"].eqNullSafe(targets["source"]))
                   .select("source_rank", "source_size", "target", "size", "count")
                   .groupBy("source_rank").applyInPandas(fit, "source_rank long, size long, passes long, extra long"))
    plan = materialize(plan, "mix-plan")
    # Seeded order within each (source, length); the first `extra` get one more pass.
    ranked = narrow.join(targets, same_source).select(
        "id", targets["source"], "source_rank", "source_size", "target", "size", "_draw")
    numbered = materialize(sequence_numbers(ranked, ["source_rank", "size", "_draw", "id"], "_place"), "mix-order")
    firsts = numbered.groupBy("source_rank", "size").agg(F.min("_place").alias("_first"))
    plan = materialize(plan.join(firsts, ["source_rank", "size"]), "mix-places")
    extra = F.when(F.col("_place") - F.col("_first") < F.col("extra"), 1).otherwise(0)
    return (numbered.join(plan, ["source_rank", "size"], "left")
                    .select(F.col("id").alias(id_col), "source", "size", "source_size", "target",
                            F.coalesce(F.col("passes") + extra, F.lit(0)).cast("int").alias("times")))
