"""Similarity join on word shingles by a blocked sparse matrix product.

The incidence matrix has a row per document and a column per shingle.  Its
product with its transpose holds all overlaps, but most of it isn't needed: with
columns ordered from rare to frequent, similar rows meet in their first columns
often enough (see :func:`hidden_columns`).  The product runs over those, a block of
columns per task, and adds up overlaps per pair.  Pairs below the bound that
their sizes imply are dropped; the others' overlaps are counted in full.

Rows that are known to be connected aren't paired again.  First, each column
links its rows to one centre, which joins large groups with few pairs.  Only
rows of different groups are then multiplied pair by pair, and only if their
sketches leave room for the overlap (see :func:`set_sketch`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmart.llm.components import connected_components
from shelfmart.llm.shingles import mix, row_slices, shingle_sets
from shelfmart.llm.slots import passes, slot_filter
from shelfmart.session import materialize

# Columns are ranked by the count of their slot, in a table of fixed size.
SLOT_BITS = 20
_SLOTS_PER_ROW = 1 << 14

# One overlap in the first columns is asked for per so many shingles of a row.
SHINGLES_PER_HIT = 20

# A sketch has so many words of 64 bits.
SKETCH_WORDS = 8

# Rows compared with one copy of a centre's shingles.
ROWS_PER_CENTRE = 2048


def hits_needed(size: Column, other_size: Column) -> Column:
    """How often two sets of these sizes must meet in their first columns."""
    return F.greatest(F.lit(1), F.floor(F.least(size, other_size) / SHINGLES_PER_HIT))


def hidden_columns(size: Column, other_size: Column, percent: int) -> Column:
    """How many shared columns may lie behind the first ones of either set.

    Two sets at ``percent`` similarity share at least ``percent / (100 + percent)`` of
    the sum of their sizes.  All but :func:`hits_needed` of these can come last.  So a
    set's columns count for the pair if more than the hidden ones are left from there.
    """
    shared = F.ceil((size + other_size) * percent / F.lit(100 + percent) - F.lit(1e-6))
    return shared - hits_needed(size, other_size)


def prefix_size(size: int, percent: int) -> int:
    """How many of its rarest shingles a set of ``size`` shows in the product: enough for
    :func:`hidden_columns` of a partner of any size."""
    least = -(-size * percent // 100)
    return size - least + max(1, size // SHINGLES_PER_HIT)


def column_ranks(docs: DataFrame) -> bytes:
    """A byte for each slot of shingles: the logarithm of how often it occurs in
    the ``text`` of all ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in row_slices(batches):
            for shingles in _blocks(shingle_sets(batch.column(0))):
                counts += np.bincount(_slots(shingles), minlength=len(counts))
        if counts.any():
            rows = np.minimum(counts, np.iinfo(np.int32).max).astype("<i4").reshape(-1, _SLOTS_PER_ROW)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(rows)), pa.int32()), pa.array([r.tobytes() for r in rows], pa.binary())],
                names=["part", "counts"])

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_SLOTS_PER_ROW, np.int64)
        for batch in batches:
            for counts in batch.column("counts"):
                total += np.frombuffer(counts.as_py(), "<i4")
        ranks = np.log2(total + 1).astype(np.uint8).tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([ranks], pa.binary())],
                                         names=["part", "ranks"])

    counted = docs.select("text").mapInArrow(count, "part int, counts binary")
    ranks = counted.groupBy("part").applyInArrow(add, "part int, ranks binary").collect()
    found = {row.part: bytes(row.ranks) for row in ranks}
    return b"".join(found.get(i, bytes(_SLOTS_PER_ROW)) for i in range((1 << SLOT_BITS) // _SLOTS_PER_ROW))


def _blocks(sets: list[np.ndarray], size: int = 256) -> Iterator[np.ndarray]:
    for i in range(0, len(sets), size):
        yield np.concatenate(sets[i:i + size])


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _set_id(shingles: np.ndarray) -> int:
    """A 64-bit hash that equal sets share."""
    return int((mix(shingles ^ np.uint64(len(shingles)))).sum(dtype=np.uint64).view(np.int64)) if len(shingles) else 0


def set_sketch(shingles: np.ndarray) -> np.ndarray:
    """Per slot, whether the set has an odd number of shingles there.

    A shingle that one of two sets lacks changes one bit.  So two sketches never
    differ in more bits than their sets differ in shingles."""
    bits = 64 * SKETCH_WORDS
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def shingle_prefixes(docs: DataFrame, percent: int) -> DataFrame:
    """Per row of ``docs`` (``id``, ``text``): ``id``, ``size``, ``set_id`` and
    ``prefix``, its first columns.  Of equal sets in a task, one has a prefix."""
    ranks = docs.sparkSession.sparkContext.broadcast(column_ranks(docs))

    def first_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = np.frombuffer(ranks.value, np.uint8).astype(np.uint64) << np.uint64(56)
        seen = set()
        for batch in row_slices(batches):
            sizes, ids, prefixes = [], [], []
            for shingles in shingle_sets(batch.column(1)):
                size, own = len(shingles), _set_id(shingles)
                sizes.append(size)
                ids.append(own)
                if not size or own in seen:
                    prefixes.append(None)
                    continue
                seen.add(own)
                # A total order of all columns: by rank, then by hash.
                order = rank[_slots(shingles)] | (shingles >> np.uint64(8))
                count = min(size, prefix_size(size, percent))
                prefixes.append(np.sort(np.partition(order, count - 1)[:count]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                 pa.array(prefixes, pa.list_(pa.int64()))], names=["id", "size", "set_id", "prefix"])

    schema = T.StructType([
        T.StructField("id", docs.schema["id"].dataType), T.StructField("size", T.LongType()),
        T.StructField("set_id", T.LongType()), T.StructField("prefix", T.ArrayType(T.LongType()))])
    return docs.select("id", "text").mapInArrow(first_columns, schema)


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) of set ids whose sets reach the similarity.

    ``sets`` has ``set_id`` and ``shingles``.  A task streams the sets to compare past
    the set of ``a``; an ``a`` with many partners is dealt over several tasks.
    """
    # Only the sets of these pairs are shuffled.
    ids = pairs.select(F.explode(F.array("a", "b")).alias("set_id"))
    sets = sets.select("set_id", "shingles").where(passes(sets, F.xxhash64("set_id"), slot_filter(ids, "set_id")))
    counts = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / ROWS_PER_CENTRE).alias("parts"))
    dealt = pairs.join(counts, "a").select("a", "b", F.expr("pmod(hash(b), parts)").alias("part"))
    partners = dealt.join(sets, dealt["b"] == sets["set_id"]).select("a", "part", "b", "shingles")
    centres = (dealt.select("a", "part").distinct().join(sets, F.col("a") == sets["set_id"])
                    .select("a", "part", F.lit(None).cast("long").alias("b"), "shingles"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre = np.zeros(0, np.int64)
        for batch in batches:
            found = []
            for a, b, shingles in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
                own = shingles.values.to_numpy()
                if b is None:
                    centre = own
                    continue
                at = np.minimum(np.searchsorted(centre, own), len(centre) - 1)
                both = int((centre[at] == own).sum())
                if 100 * both >= percent * (len(centre) + len(own) - both):
                    found.append((a, b))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], names=["a", "b"])

    return (centres.union(partners).repartition("a", "part").sortWithinPartitions("a", "part", F.asc_nulls_first("b"))
                   .select("a", "b", "shingles").mapInArrow(compare, "a long, b long"))


def _full_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The sorted ``shingles`` and the ``sketch`` of the rows in ``wanted`` (``id``, ``set_id``)."""
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            sets = shingle_sets(batch.column(1))
            # Another row with the same id may hold another set.
            sets = [(own, s) for own, s in zip(batch.column(0).to_pylist(), sets, strict=True) if _set_id(s) == own]
            yield pa.RecordBatch.from_arrays(
                [pa.array([own for own, _ in sets], pa.int64()),
                 pa.array([np.sort(s.view(np.int64)) for _, s in sets], pa.list_(pa.int64())),
                 pa.array([set_sketch(s) for _, s in sets], pa.list_(pa.int64()))], names=["set_id", "shingles", "sketch"])

    # Most texts aren't wanted; the filter stops them before they are shuffled.
    some = docs.where(passes(docs, F.xxhash64("id"), slot_filter(wanted, "id")))
    return (some.join(wanted, "id").select("set_id", "text")
                .mapInArrow(shingle, "set_id long, shingles array<long>, sketch array<long>"))


def _shared_columns(rows: DataFrame) -> DataFrame:
    """The ``rows`` of columns that hold more than one set.  Equal sets count once."""
    column = Window.partitionBy("column").orderBy("set_id")
    whole = column.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (rows.select(*rows.columns, F.lag("set_id").over(column).alias("_before"),
                        F.first("set_id").over(whole).alias("_first"), F.last("set_id").over(whole).alias("_last"))
                .where("_first <> _last and not (set_id <=> _before)").select(rows.columns))


def _met_often(met: DataFrame, percent: int) -> DataFrame:
    """The pairs of ``met`` that share enough of the columns that count for their sizes.

    ``met`` has a row per pair and column, with ``set_id``, ``size`` and ``place`` of one set
    and ``other``, ``other_size`` and ``other_place``."""
    size, other_size = F.col("size"), F.col("other_size")
    hidden = hidden_columns(size, other_size, percent)
    counts = ((size * 100 >= other_size * percent) & (other_size * 100 >= size * percent)
              & (size - F.col("place") > hidden) & (other_size - F.col("other_place") > hidden))
    return (met.where(counts).groupBy("set_id", "size", "other", "other_size").agg(F.count(F.lit(1)).alias("hits"))
               .where(F.col("hits") >= hits_needed(size, other_size)))


def _pairs_with_centres(shared: DataFrame, percent: int) -> DataFrame:
    """Each set with the centre that it meets most.

    The centre of a column is the set with the fewest rarer shingles before it: the text
    that others were made from has little of its own."""
    star = (Window.partitionBy("column").orderBy(F.col("place") / F.col("size"), "set_id")
                  .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    met = shared.select("set_id", "size", "place", *[F.first(c).over(star).alias(name) for c, name in (
        ("set_id", "other"), ("size", "other_size"), ("place", "other_place"))]).where("set_id <> other")
    return (_met_often(met, percent).groupBy("set_id").agg(F.max_by("other", F.struct("hits", "other")).alias("a"))
                                    .select("a", F.col("set_id").alias("b")))


def _pairs_across_groups(shared: DataFrame, labels: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs of sets in different groups that may be similar."""
    labelled = shared.join(labels, shared["set_id"] == labels["node"], "left").select(
        *shared.columns, F.coalesce("label", "set_id").alias("label"))
    column = Window.partitionBy("column")
    several = labelled.select("*", F.min("label").over(column).alias("_least"), F.max("label").over(column).alias("_most"))
    several = several.where("_least <> _most").drop("_least", "_most")
    rows = materialize(several.join(sets.select("set_id", "sketch"), "set_id"), "open-columns")
    others = rows.select("column", F.col("set_id").alias("other"), F.col("size").alias("other_size"),
                         F.col("place").alias("other_place"), F.col("label").alias("other_label"),
                         F.col("sketch").alias("other_sketch"))
    differing = sum(F.bit_count(F.get("sketch", F.lit(i)).bitwiseXOR(F.get("other_sketch", F.lit(i))))
                    for i in range(SKETCH_WORDS))
    met = (rows.join(others, "column").where("label <> other_label and set_id < other")
               .where(differing * (100 + percent) <= (F.col("size") + F.col("other_size")) * (100 - percent)))
    return _met_often(met, percent).select(F.col("other").alias("a"), F.col("set_id").alias("b"))


def jaccard_groups(docs: DataFrame, id_col: str, text_col: str, percent: int = 80) -> DataFrame:
    """Groups of texts linked by a Jaccard similarity of ``percent`` or more.

    Texts are compared as sets of five-word shingles, see
    :func:`~shelfmart.llm.shingles.shingle_sets`.  Returns one row per input row:
    ``id_col``, ``n_shingles`` and ``component_id``, the smallest id that links reach.
    Null or empty texts are linked with nothing.  Null ids come last, and a text that
    only they have is linked with its equals alone.  Rows that repeat an id are linked
    by what each of them holds.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    prefixes = materialize(shingle_prefixes(docs, percent), "shingle-prefixes")
    rows = prefixes.where("prefix is not null").select("set_id", "size", F.posexplode("prefix").alias("place", "column"))
    shared = materialize(_shared_columns(rows), "shared-columns")
    # Sets that meet too few others can't reach the similarity with any.
    least = F.greatest(F.lit(1), F.floor(F.ceil(F.col("size") * percent / 100) / SHINGLES_PER_HIT))
    meeting = shared.groupBy("set_id", "size").count().where(F.col("count") >= least).select("set_id")
    wanted = materialize(prefixes.join(meeting, "set_id").groupBy("set_id").agg(F.min("id").alias("id")), "wanted-sets")
    sets = materialize(_full_sets(docs, wanted), "shingle-sets")

    near = materialize(_pairs_with_centres(shared, percent), "centre-pairs")
    links = materialize(similar_pairs(near, sets, percent), "centre-links")
    across = materialize(_pairs_across_groups(shared, connected_components(links), sets, percent), "group-pairs")
    links = links.union(materialize(similar_pairs(across, sets, percent), "group-links"))
    labels = connected_components(links)

    labelled = prefixes.select("id", "size", "set_id").join(labels, prefixes["set_id"] == labels["node"], "left")
    # Without a link the set stands for itself; empty texts stand alone.
    labelled = materialize(labelled.select("id", "size", F.coalesce("label", "set_id").alias("label")), "labelled")
    smallest = materialize(labelled.where("size > 0").groupBy("label").agg(F.min("id").alias("first_id")), "components")
    joined = labelled.where("size > 0").join(smallest, "label").select("id", "size", "first_id")
    empty = labelled.where("size = 0").select("id", "size", F.col("id").alias("first_id"))
    return joined.union(empty).select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
                                      F.col("first_id").alias("component_id"))
