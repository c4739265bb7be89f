"""One spelling for each member: customers, titles, categories and places as people type them."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfmart.functions.text import is_placeholder, strip_unicode_space
from shelfmart.session import materialize


@F.pandas_udf(StringType())
def composed(texts: pd.Series) -> pd.Series:
    """Canonical composition: a letter and its accent as one character where there is one."""
    return texts.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def member_key(text: Column | str) -> Column:
    """What all spellings of a member share: composed, without outer white space, in lower case.

    Composition runs in Python, so use it on distinct values."""
    return F.lower(strip_unicode_space(composed(text)))


def spellings(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Every distinct value of ``columns`` with its number of lines and the member's preferred spelling.

    The preferred one has the most lines; ties go to the first in code-point order.  Nulls and values
    that stand for a missing one are left out.  Each column is counted in a scan of its own, so that no
    line is multiplied."""
    counted = [lines.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("spelling")).agg(F.count(F.lit(1)).alias("lines"))
                    .select(F.lit(c).alias("column_name"), "spelling", "lines") for c in columns]
    keyed = materialize(reduce(DataFrame.union, counted).withColumn("member", member_key("spelling")), "spellings")
    keyed = keyed.where(~is_placeholder(F.col("member")))
    best = keyed.groupBy("column_name", "member").agg(
        F.min_by("spelling", F.struct(-F.col("lines"), "spelling")).alias("preferred"))
    return keyed.join(best, ["column_name", "member"]).select("column_name", "spelling", "preferred", "lines")


def respell(lines: DataFrame, found: DataFrame) -> DataFrame:
    """``lines`` with every value in ``found`` replaced by its preferred spelling.

    Only spellings that change are joined: few against the lines, so that a common value stays where it is."""
    columns = lines.columns
    for c in [row[0] for row in found.select("column_name").distinct().collect()]:
        changed = found.where((F.col("column_name") == c) & (F.col("spelling") != F.col("preferred"))) \
                       .select(F.col("spelling").alias(c), "preferred")
        lines = lines.join(changed, c, "left").withColumn(c, F.coalesce("preferred", c)).drop("preferred")
    return lines.select(*columns)


def nearest_texts(keys: DataFrame, key_col: str, known: DataFrame, known_col: str, most: int = 2) -> DataFrame:
    """For each key the known text within ``most`` edits of it, the nearest one, without comparing all pairs.

    A known text is cut into ``most + 1`` pieces.  So few edits leave one of them whole, at most ``most`` places
    away from where it was, and it is looked up in the key by text, length and place.  Only pairs that share
    a piece are compared.  Both texts count by their :func:`member_key`.  Returns ``key_col``,
    ``known_col`` and ``distance``, both null without a near text; ties go to the first in code-point order.
    """
    pieces = most + 1
    texts = materialize(known.select(F.col(known_col).alias("found")).distinct().withColumn("member", member_key("found")), "known-texts")
    asked = materialize(keys.select(F.col(key_col).alias("key")).distinct().withColumn("member", member_key("key")), "asked-texts")

    def bounds(size: Column, piece: Column) -> tuple[Column, Column]:
        """Start of a piece of a text of ``size`` characters, and its length."""
        first = F.floor(size * piece / pieces)
        return first, F.floor(size * (piece + 1) / pieces) - first

    number = F.explode(F.sequence(F.lit(0), F.lit(most))).alias("piece")
    start, length = bounds(F.col("size"), F.col("piece"))
    index = (texts.select("found", F.col("member").alias("known_member"), F.length("member").alias("size"), number)
                  .withColumn("part", F.substring("known_member", (start + 1).cast("int"), length.cast("int"))))
    own = F.length("member")
    probes = (asked.select("key", "member", F.explode(F.sequence(F.greatest(own - most, F.lit(0)), own + most)).alias("size"))
                   .select("*", number)
                   .select("*", F.explode(F.sequence(F.lit(-most), F.lit(most))).alias("shift"))
                   .withColumn("at", start + F.col("shift"))
                   .where((F.col("at") >= 0) & (F.col("at") + length <= own))
                   .withColumn("part", F.substring("member", (F.col("at") + 1).cast("int"), length.cast("int")))
                   .select("key", "member", "size", "piece", "part").distinct())
    distance = F.levenshtein("member", "known_member", most)
    near = (probes.join(index, ["size", "piece", "part"]).withColumn("distance", distance).where("distance >= 0")
                  .groupBy("key").agg(F.min(F.struct("distance", "found")).alias("best")))
    return asked.join(near, "key", "left").select(
        F.col("key").alias(key_col), F.col("best.found").alias(known_col), F.col("best.distance").alias("distance"))
