"""Stable shards by jump consistent hashing.

A row's shard follows from its key and the number of shards alone, so no
table of ring positions is kept and every writer agrees.  When one shard is
appended, a row either stays or moves into the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.operators.ordering import sequence_numbers


def jump_shard(key: Column, shards: int) -> Column:
    """Shard of ``key`` among ``shards``, from 0.

    The key visits an increasing chain of shards.  From shard ``b`` it jumps
    to ``floor((b + 1) / u)``, where ``u`` in (0, 1] is drawn from the key and
    ``b``; the last shard before the chain leaves the range is the answer.
    The chain doesn't depend on ``shards``, which is why growth moves rows only
    into new shards.  A null key counts as one more key value.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")

    def step(state: Column, _: Column) -> Column:
        at = state["next"]
        drawn = F.shiftrightunsigned(F.xxhash64(state["key"], at), 33) + F.lit(1)
        after = F.floor((at + F.lit(1)) * F.lit(float(1 << 31)) / drawn).cast("long")
        return (F.when(at >= F.lit(shards), state)
                 .otherwise(F.struct(state["key"].alias("key"), at.alias("shard"), after.alias("next"))))

    start = F.struct(F.xxhash64(key).alias("key"), F.lit(0).cast("long").alias("shard"),
                     F.lit(0).cast("long").alias("next"))
    chain = F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, step)
    return chain["shard"].cast("int")


def assign_shards(df: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard``, ``grown_shard`` (the shard with one more in use) and
    ``slot``, the row's place in its shard from 0 without gaps.

    Rows are placed in key order within a shard; rows with equal keys share a
    shard and get neighbouring slots, in no fixed order among themselves.  Keep
    ``df`` narrow: its rows are sorted and written once for the numbering.
    Columns of ``df`` named like an added one are replaced.
    """
    placed = (df.drop("shard", "grown_shard", "slot")
                .withColumn("shard", jump_shard(F.col(key), shards))
                .withColumn("grown_shard", jump_shard(F.col(key), shards + 1)))
    return sequence_numbers(placed, [key], "slot", group_cols=["shard"], start=0)


def write_shards(df: DataFrame, key: str, shards: int, path: str) -> None:
    """Write whole rows into one ``shard=<n>`` folder each below the new folder
    ``path``, without a shuffle: every task appends its own files."""
    (df.drop("shard").withColumn("shard", jump_shard(F.col(key), shards))
       .write.partitionBy("shard").parquet(path))
