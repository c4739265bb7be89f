"""Ranked search without an index: one scan of the texts counts the terms of all items.

The terms of the items form an Aho-Corasick automaton that every task has.  Each
term carries a guard at both ends, so it matches whole terms of a text only.  The automaton's
outputs lead to the items that hold the term.  A first scan counts in how many
documents each term occurs; a second one scores the documents and keeps the best.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.llm.shingles import row_slices
from shelfmart.session import new_run_dir

# Terms are runs of ASCII letters and digits and of all other characters beyond
# ASCII.  By UTF-8 byte: A-Z become a-z, and what separates terms becomes a space.
_GUARDED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

# Text bytes of the items that share a scan; an automaton takes some fifty times as much.
BLOCK_BYTES = 1 << 20

# Documents scored at once, and groups in which the tasks' best documents are merged first.
SCORED_ROWS = 256
MERGE_GROUPS = 64

# Stands for a missing id, so that it comes last.
_NO_ID = np.iinfo(np.int64).max


def guarded(text: str | None) -> str:
    """``text`` by bytes, in lower case, with a space on both sides of every term."""
    return f" {(text or '').encode().translate(_GUARDED).decode('latin-1')} "


class TermScan:
    """Counts the terms of some items in texts."""

    def __init__(self, items: list[list[str]]):
        self.terms = sorted({t for terms in items for t in terms})
        number = {t: i for i, t in enumerate(self.terms)}
        holders: list[list[int]] = [[] for _ in self.terms]
        self._automaton = ahocorasick.Automaton()
        for item, terms in enumerate(items):
            for term in set(terms):
                holders[number[term]].append(item)
        for term, i in number.items():
            self._automaton.add_word(f" {term} ", i)
        self._automaton.make_automaton()
        #: The items of each term, one term after the other, and where each term's begin.
        self.items = np.array([i for own in holders for i in own], np.int64)
        self.starts = np.cumsum([0, *map(len, holders)])

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The terms in a guarded text, and how often each occurs."""
        found = Counter(map(itemgetter(1), self._automaton.iter(text)))
        return np.fromiter(found.keys(), np.int64, len(found)), np.fromiter(found.values(), np.int64, len(found))


def _scan(items: list[list[str]]):
    """Statistics of the documents: how many hold each term (by number), at -1 how many have
    any term, and at -2 their terms altogether."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = TermScan(items)
        holding, documents, length = np.zeros(len(scan.terms), np.int64), 0, 0
        for batch in batches:
            for text in batch.column(1):
                text = guarded(text.as_py())
                terms = len(text.split())
                documents += terms > 0
                length += terms
                holding[scan.count(text)[0]] += 1
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array([-1, -2, *held], pa.int64()), pa.array([documents, length, *holding[held]], pa.int64())],
                                         ["term", "total"])

    return scan


def _score(items: list[list[str]], totals: dict[int, int], best: int):
    """Each task's ``best`` documents for every item."""
    documents, length = totals.get(-1, 0), totals.get(-2, 0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = TermScan(items)
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * totals.get(t, 0) + 1)))
                            for t in range(len(scan.terms))], np.int64)
        sizes = np.diff(scan.starts)
        kept = [np.zeros(0, np.int64)] * 3  # item, id, score
        least = np.ones(len(items), np.int64)  # what a document must reach

        for batch in row_slices(batches, SCORED_ROWS):
            ids = batch.column(0).fill_null(_NO_ID).to_numpy()
            scores = np.zeros((len(ids), len(items)), np.int64)
            for row, text in enumerate(batch.column(1)):
                text = guarded(text.as_py())
                terms, counts = scan.count(text)
                if not len(terms):
                    continue
                relative = 50 + 50 * len(text.split()) * documents // length
                worth = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * relative))
                # The holders of all terms found, one term after the other.
                own = sizes[terms]
                places = np.arange(own.sum()) + np.repeat(scan.starts[terms] - np.cumsum(own) + own, own)
                np.add.at(scores[row], scan.items[places], np.repeat(worth, own))
            rows, found = np.nonzero(scores >= least)
            kept = [np.concatenate(x) for x in zip(kept, (found, ids[rows], scores[rows, found]), strict=True)]
            order = np.lexsort((kept[1], -kept[2], kept[0]))
            kept = [x[order] for x in kept]
            starts = np.searchsorted(kept[0], np.arange(len(items) + 1))
            rank = np.arange(len(order)) - starts[kept[0]]
            full = np.flatnonzero(np.diff(starts) >= best)
            least[full] = kept[2][starts[full] + best - 1]
            kept = [x[rank < best] for x in kept]
        task = TaskContext.get().partitionId() % MERGE_GROUPS
        yield pa.RecordBatch.from_arrays([*map(pa.array, kept), pa.array([task] * len(kept[0]), pa.int64())],
                                         ["item", "doc", "score", "task"])

    return score


def _item_blocks(items: DataFrame) -> Iterator[list[tuple]]:
    """Some items at a time, with the distinct terms of all texts of each."""
    block, size = {}, 0
    for key, text in items.sort(items.columns[0]).toLocalIterator(prefetchPartitions=True):
        if key not in block and size > BLOCK_BYTES:
            yield list(block.items())
            block, size = {}, 0
        block.setdefault(key, set()).update(guarded(text).split())
        size += len(text or "")
    if block:
        yield list(block.items())


def scan_search(docs: DataFrame, id_col: str, text_col: str, items: DataFrame, item_col: str, item_text_col: str,
                best: int = 50) -> DataFrame:
    """The ``best`` documents for the terms of every item, by a scan of all texts.

    A term weighs more the fewer documents hold it: ``floor(1000 * ln((2N + 2) / (2df + 1)))``, with N documents
    that have terms.  A document scores each of an item's terms once, by how often it occurs there and how long
    the document is; all but the logarithm is integer arithmetic.

    Returns ``item_col``, ``rank`` from 1, ``id_col`` and ``score``.  Documents without any of the terms are left out;
    equal scores are ordered by id, null last.  Ids are integers below the largest long.  Null and empty texts
    have no terms.  Rows with equal ids are documents of their own; items with equal ids are one item.

    Items are a given set of queries.  They are read in blocks of some megabyte of text, and each block
    takes two scans of the documents.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col))
    keys = items.select(F.col(item_col).alias("key"), F.col(item_text_col).alias("text"))
    path = new_run_dir(spark, "scan-search")
    result = f"item {keys.schema['key'].dataType.simpleString()}, rank int, doc long, score long"
    spark.createDataFrame([], result).write.parquet(path)
    for block in _item_blocks(keys):
        terms = [sorted(own) for _, own in block]
        totals = dict(map(tuple, texts.mapInArrow(_scan(terms), "term long, total long")
                                      .groupBy("term").agg(F.sum("total")).collect()))
        found = texts.mapInArrow(_score(terms, totals, best), "item long, doc long, score long, task long")
        order = [F.desc("score"), F.asc("doc")]
        for groups in (["item", "task"], ["item"]):
            found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order))).where(F.col("rank") <= best)
        names = spark.createDataFrame([(i, key) for i, (key, _) in enumerate(block)],
                                      f"number long, key {keys.schema['key'].dataType.simpleString()}")
        (found.join(F.broadcast(names), found["item"] == names["number"])
              .select(F.col("key").alias("item"), "rank", F.when(F.col("doc") < _NO_ID, F.col("doc")).alias("doc"), "score")
              .write.mode("append").parquet(path))
    return spark.read.schema(result).parquet(path).toDF(item_col, "rank", id_col, "score")
