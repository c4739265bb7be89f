"""Exact duplicates by an exchange of Golomb-coded fingerprints.

Texts are large and mostly unique, so they shouldn't travel to be compared.
Each partition sends its texts' fingerprints, sorted and Golomb-coded, to the
owners of the fingerprint ranges.  Owners answer with a bitmap of the slots
that hold a repeated fingerprint.  Only texts in such slots are suspects; they
are shuffled and compared byte by byte.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.llm.slots import passes
from shelfmart.llm.text import single_spaced
from shelfmart.session import materialize

FINGERPRINT_BITS = 48

# Fingerprints that a partition gathers before it sends them.
SEND_ROWS = 1 << 20


def golomb_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Code ascending non-negative integers by their gaps.

    The divisor is the power of two near the mean gap.  Returns its exponent,
    the quotients in unary and the remainders in fixed width.
    """
    gaps = np.diff(values, prepend=np.int64(0))
    width = max(0, int(math.log2(max(1.0, float(gaps.mean()) * math.log(2)))))
    ends = np.cumsum((gaps >> width) + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1, np.uint8)
    unary[ends] = 1
    rest = (gaps[:, None] >> np.arange(width, dtype=np.int64)) & 1
    return width, np.packbits(unary).tobytes(), np.packbits(rest.astype(np.uint8)).tobytes()


def golomb_decode(count: int, width: int, unary: bytes, rest: bytes) -> np.ndarray:
    """The integers that :func:`golomb_encode` was given."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8)))
    quotients = np.diff(ends, prepend=-1) - 1
    bits = np.unpackbits(np.frombuffer(rest, np.uint8), count=count * width)
    low = bits.reshape(count, width).astype(np.int64) @ (np.int64(1) << np.arange(width, dtype=np.int64))
    return np.cumsum((quotients << width) + low)


def _fingerprint(text: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(text), 64 - FINGERPRINT_BITS)


def repeated_slots(fingerprints: DataFrame, bitmap_bits: int) -> np.ndarray:
    """Bitmap over the leading ``bitmap_bits`` bits of the fingerprints: a set
    bit says that its slot holds some fingerprint more than once.

    ``fingerprints`` has one column of non-negative longs.  The bitmap has the
    same size whatever the input.
    """
    parts = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    owner_bits = min(bitmap_bits - 3, max(1, math.ceil(math.log2(max(2, parts)))))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0

        def message() -> pa.RecordBatch:
            values = np.sort(np.concatenate(held))
            # Two of a kind tell the owner that it repeats; more of a common text would only fill its task.
            values = values[np.append([True, True], values[2:] != values[:-2])[:len(values)]]
            owners, starts = np.unique(values >> (FINGERPRINT_BITS - owner_bits), return_index=True)
            coded = []
            for owner, own in zip(owners, np.split(values, starts[1:]), strict=True):
                first = owner << (FINGERPRINT_BITS - owner_bits)
                coded.append((int(owner), len(own), *golomb_encode(own - first)))
            return pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*coded), (pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary()))],
                names=["owner", "count", "width", "unary", "rest"])

        for batch in batches:
            if batch.num_rows:
                held.append(batch.column(0).to_numpy(zero_copy_only=False))
                rows += batch.num_rows
            if rows >= SEND_ROWS:
                yield message()
                held, rows = [], 0
        if rows:
            yield message()

    slot_shift = FINGERPRINT_BITS - bitmap_bits

    def answer(key: tuple, messages: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(np.concatenate([
            golomb_decode(m.count_, m.width, m.unary, m.rest)
            for m in messages.rename(columns={"count": "count_"}).itertuples()]))
        again = values[1:][values[1:] == values[:-1]]
        if not len(again):
            return pd.DataFrame({"owner": [], "slots": []})
        bits = np.zeros(1 << (bitmap_bits - owner_bits), np.uint8)
        bits[again >> slot_shift] = 1
        return pd.DataFrame({"owner": [key[0]], "slots": [np.packbits(bits).tobytes()]})

    sent = fingerprints.mapInArrow(send, "owner int, count int, width int, unary binary, rest binary")
    answers = sent.groupBy("owner").applyInPandas(answer, "owner int, slots binary")
    bitmap = np.zeros(1 << (bitmap_bits - 3), np.uint8)
    size = len(bitmap) >> owner_bits
    for row in answers.toLocalIterator():
        bitmap[row.owner * size:(row.owner + 1) * size] = np.frombuffer(row.slots, np.uint8)
    return bitmap


def find_copies(docs: DataFrame, id_col: str, text_col: str, bitmap_bits: int = 26) -> DataFrame:
    """Group rows whose texts are equal but for the width of white space.

    Returns one row per input row: ``id_col``, ``keep_id`` (the smallest id of
    its group), ``group_size``, ``kept`` and ``text_sha256`` of the text with
    single spaces.  Null counts as empty text.  A null id comes after all
    others; a group of null ids keeps them.  Rows that repeat an id and its
    text are one document: they count in ``group_size`` and share ``kept``.

    ``bitmap_bits`` sizes the bitmap that every task gets, 8 MB by default.
    With more repeated fingerprints than slots, more texts than needed are
    compared; the result is the same.
    """
    texts = docs.select(F.col(id_col).alias("id"), single_spaced(F.col(text_col)).alias("text"))
    # A fingerprint is the front of the text's hash, so their slots are the same.
    repeated = repeated_slots(texts.select(_fingerprint(F.col("text"))), bitmap_bits)
    digested = texts.select("id", "text", F.sha2("text", 256).alias("sha"),
                            passes(texts, F.xxhash64("text"), repeated).alias("suspect"))
    marked = materialize(
        digested.select("id", "sha", "suspect", F.when(F.col("suspect"), F.col("text")).alias("text")),
        "copy-suspects")
    # Grouping by the text itself is the byte comparison; copies in one
    # partition are merged before they are shuffled.
    groups = materialize(
        marked.where("suspect").groupBy("sha", "text")
              .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .where("group_size > 1").drop("text"),
        "copy-groups")
    in_group = F.col("group_size").isNotNull()
    keep = F.when(in_group, F.col("keep_id")).otherwise(F.col("id"))
    # Suspects alone are joined; the digest stands for the compared text.
    suspects = marked.where("suspect").select("id", "sha").join(groups, "sha", "left")
    alone = marked.where(~F.col("suspect")).select(
        "sha", "id", F.lit(None).cast(groups.schema["keep_id"].dataType).alias("keep_id"),
        F.lit(None).cast("long").alias("group_size"))
    return suspects.select("sha", "id", "keep_id", "group_size").union(alone).select(
        F.col("id").alias(id_col), keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"), F.col("sha").alias("text_sha256"))
