"""Passages that occur more than once, found by difference-cover anchors.

To compare every run of words with every other, all of them would have to travel.
Here only short runs do that begin at the places of a difference cover: residues modulo
a period, of which some two differ by any given number.  Wherever a long passage
begins in two texts, both copies have such a place at the same distance from their
beginnings, so they share an anchor there.  Only around shared anchors is the comparison
extended to whole windows.

Texts stay where they are, in packs of some megabytes.  Packs send the hashes of their
anchors to the owners of the hash ranges, and owners answer with those that repeat.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmart.llm.shingles import AS_WRITTEN, WHITE_SPACE, run_hashes, text_words
from shelfmart.session import materialize, new_run_dir

# Difference covers by period: every number is, modulo the period, the difference of two places.
COVERS = {7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18),
          57: (0, 1, 3, 13, 32, 36, 43, 52)}

# Text bytes of a pack, and of all packs for each owner of a range of hashes.
PACK_BYTES = 1 << 23
OWNER_BYTES = 1 << 24

_HASHES = "owner long, pack long, hashes binary"


def _write_packs(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Columns ``id``, ``text`` and ``pack``, stored so that a pack can be read as
    one group without a shuffle."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, held = TaskContext.get().partitionId() << 33, 0
        for batch in batches:
            sizes = pc.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            before = held + np.cumsum(sizes) - sizes
            held += int(sizes.sum())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(first + before // PACK_BYTES)], ["id", "text", "pack"])

    schema = T.StructType([*texts.schema.fields, T.StructField("pack", T.LongType())])
    name = f"text_packs_{uuid.uuid4().hex}"
    (texts.mapInArrow(number, schema).write
          .bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "pack")
          .option("path", new_run_dir(spark, "text-packs")).saveAsTable(name))
    return spark.table(name)


class _Words:
    """The hashed words of a pack's texts, one text after the other."""

    def __init__(self, texts: pa.ChunkedArray):
        words, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for chunk in texts.chunks:
            for some, bounds in text_words(chunk, WHITE_SPACE, AS_WRITTEN):
                words.append(some)
                sizes.append(np.diff(bounds))
        self.words, self.sizes = np.concatenate(words), np.concatenate(sizes)
        self.ends = np.cumsum(self.sizes)
        place = np.arange(len(self.words))
        self.place = place - np.repeat(self.ends - self.sizes, self.sizes)
        self.left = np.repeat(self.ends, self.sizes) - place

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the runs of ``size`` words, and which of them lie within one text."""
        hashes = run_hashes(self.words, size)
        return hashes, self.left[:len(hashes)] >= size


def _messages(hashes: np.ndarray, pack: int, owner_bits: int) -> pa.Table:
    """``hashes`` by owner, each at most twice: enough to tell that it repeats."""
    hashes = np.sort(hashes)
    third = np.zeros(len(hashes), bool)
    third[2:] = hashes[2:] == hashes[:-2]
    hashes = hashes[~third]
    owners, starts = np.unique(hashes >> np.uint64(64 - owner_bits), return_index=True)
    parts = [part.tobytes() for part in np.split(hashes, starts[1:])] if len(owners) else []
    return pa.table([pa.array(owners.astype(np.int64)), pa.array([pack] * len(owners), pa.int64()), pa.array(parts, pa.binary())],
                    ["owner", "pack", "hashes"])


def _repeated(messages: DataFrame) -> DataFrame:
    """The hashes of each message that any message, or the same one, holds again."""
    def answer(sent: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x.as_py(), np.uint64) for x in sent["hashes"]]
        values = np.concatenate(parts)
        order = np.argsort(values, kind="stable")
        equal = values[order][1:] == values[order][:-1]
        again = np.zeros(len(values), bool)
        again[order[1:][equal]] = True
        again[order[:-1][equal]] = True
        marks = np.split(again, np.cumsum([len(x) for x in parts])[:-1])
        found = [np.unique(part[mark]).tobytes() for part, mark in zip(parts, marks, strict=True)]
        answers = pa.table([sent["owner"], sent["pack"], pa.array(found, pa.binary())], ["owner", "pack", "hashes"])
        return answers.filter(pa.array([bool(x) for x in found], pa.bool_()))

    return materialize(messages.groupBy("owner").applyInArrow(answer, _HASHES), "repeated-hashes")


def _among(hashes: np.ndarray, answers: pa.Table) -> np.ndarray:
    """Which ``hashes`` are in the ``answers`` to a pack."""
    known = np.sort(np.frombuffer(b"".join(answers["hashes"].to_pylist()), np.uint64))
    if not len(known):
        return np.zeros(len(hashes), bool)
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes


def drop_repeats(docs: DataFrame, id_col: str, text_col: str, window: int = 35) -> DataFrame:
    """Remove every word that lies in a run of ``window`` words which also begins
    elsewhere, in another text or the same one.

    Words are separated by ASCII white space and compared as written.  All copies of a
    passage are removed, the first one too, and all runs are judged on the texts as given.
    Returns a row per input row: ``id_col``, ``n_words``, ``n_removed``, ``removed`` (the
    spans of removed words: ``start`` and ``end``, which isn't included) and ``kept_text``,
    the other words with single spaces.

    Null, empty and blank texts have no words and stay so.  Rows with equal ids are texts of
    their own, so a row that arrives twice repeats itself.  ``window`` is at least 11.  Runs are
    compared by 64-bit hashes: among 10^12 different ones, one in some 20 million is taken for another.
    """
    period = max((p for p in COVERS if p <= window * 2 // 3), default=None)
    if period is None:
        raise ValueError(f"a window needs 11 words at least, not {window}")
    anchor = window - period + 1
    in_cover = np.isin(np.arange(period), COVERS[period])

    packs = _write_packs(docs, id_col, text_col)
    size = packs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    owner_bits = max(4 * partitions, size // OWNER_BYTES).bit_length()

    def anchors(words: _Words) -> tuple[np.ndarray, np.ndarray]:
        hashes, whole = words.runs(anchor)
        return hashes, whole & in_cover[words.place[:len(hashes)] % period]

    def send_anchors(pack: pa.Table) -> pa.Table:
        hashes, chosen = anchors(_Words(pack["text"]))
        return _messages(hashes[chosen], pack["pack"][0].as_py(), owner_bits)

    def send_windows(pack: pa.Table, answers: pa.Table) -> pa.Table:
        words = _Words(pack["text"])
        hashes, chosen = anchors(words)
        chosen[chosen] = _among(hashes[chosen], answers)
        windows, whole = words.runs(window)
        # A window holds every anchor that begins in its first ``period`` places.
        before = np.concatenate(([0], np.cumsum(chosen)))
        near = before[period:period + len(windows)] > before[:len(windows)]
        return _messages(windows[whole & near], pack["pack"][0].as_py(), owner_bits)

    def remove(pack: pa.Table, answers: pa.Table) -> pa.Table:
        words = _Words(pack["text"])
        windows, whole = words.runs(window)
        whole[whole] = _among(windows[whole], answers)
        steps = np.zeros(len(words.words) + 1, np.int64)
        steps[:len(windows)] += whole
        steps[window:window + len(windows)] -= whole
        covered = np.cumsum(steps[:-1]) > 0
        removed, spans, kept = [], [], []
        for text, start, end in zip(pack["text"], words.ends - words.sizes, words.ends, strict=True):
            own, mark = (text.as_py() or "").encode().split(), covered[start:end]
            edges = np.flatnonzero(np.diff(np.concatenate(([False], mark, [False])).astype(np.int8)))
            removed.append(int(mark.sum()))
            spans.append([{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2], strict=True)])
            kept.append(b" ".join(compress(own, (~mark).tolist()) if len(edges) else own))
        return pa.table([pack["id"], pa.array(words.sizes), pa.array(removed, pa.int64()),
                         pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                         pa.array(kept, pa.binary()).cast(pa.string())],
                        ["id", "n_words", "n_removed", "removed", "kept_text"])

    by_pack = packs.groupBy("pack")
    shared = _repeated(by_pack.applyInArrow(send_anchors, _HASHES))
    shared = _repeated(by_pack.cogroup(shared.groupBy("pack")).applyInArrow(send_windows, _HASHES))
    result = T.StructType([packs.schema["id"]]).simpleString()[len("struct<id:"):-1]
    return (by_pack.cogroup(shared.groupBy("pack"))
                   .applyInArrow(remove, f"id {result}, n_words long, n_removed long, "
                                         "removed array<struct<start: long, end: long>>, kept_text string")
                   .withColumnRenamed("id", id_col))
