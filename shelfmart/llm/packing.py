"""Pack token sequences by Karmarkar-Karp multiway differencing.

Documents longer than a sequence fill whole sequences; what is left of each
document is a piece.  Pieces are packed in blocks.  Differencing keeps partial
partitions of a block's windows and merges the two with the largest imbalance,
full windows of one against empty windows of the other, so that the windows come
out nearly equal.  If one exceeds the capacity, the block gets more windows.
"""

from __future__ import annotations

import heapq
import os
from array import array
from collections.abc import Iterator
from contextlib import suppress
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Words whose ids a task remembers (some 150 MB).  Beyond that it keeps the first ones:
# frequent words turn up early.
REMEMBERED_WORDS = 700_000
KEPT_WORDS = 300_000

# Marks that may follow a word and are always split from it.
_TAIL = ".,!?&$#%*:;"

# Accented Latin letters as a byte-level model spells their UTF-8 bytes.
_BYTE_LEVEL = ByteLevel(add_prefix_space=False, use_regex=False)
_LETTER_BYTES = {i: _BYTE_LEVEL.pre_tokenize_str(chr(i))[0][0] for i in range(0xA0, 0x100)}


class WordEncoder:
    """Token ids of whole texts, as little-endian unsigned 32-bit integers.

    For tokenizers that lower-case texts and never join them across a space or line
    feed.  Such texts can be encoded word by word, and a word's ids are remembered.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._known: dict[str, bytes] = {"": b""}

    def _learn(self, words: set[str]) -> None:
        parts = {}
        for word in words:
            body = word.rstrip(_TAIL)
            # Latin-1 letters stay single letters in any case.
            if body and body != word and body[-1] < "Ā" and body[-1].isalpha():
                parts[word] = (body, word[len(body):])
        new = []
        for word in {*(words - parts.keys()), *(x for pair in parts.values() for x in pair)}:
            if word in self._known:
                continue
            if word.isalpha() and (word.isascii() or max(word) < "Ā"):  # one word for the model, whatever the tokenizer splits by
                pieces = self._model.tokenize(word.lower().translate(_LETTER_BYTES))
                self._known[word] = array("I", [piece.id for piece in pieces]).tobytes()
            else:
                new.append(word)
        for word, coded in zip(new, self._tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self._known[word] = np.array(coded.ids, "<u4").tobytes()
        for word, (body, tail) in parts.items():
            self._known[word] = self._known[body] + self._known[tail]

    def encode(self, text: str) -> bytes:
        with suppress(UnicodeEncodeError):  # a wider text is lower-cased by the tokenizer, by its own rules
            text.encode("latin-1")
            lowered = text.lower()
            # In lower case a text may spell a special token that it doesn't hold.
            text = text if any(token in lowered for token in self._special) else lowered
        words = text.replace("\n", " ").split(" ")
        missing = {w for w in words if w not in self._known}
        if missing:
            if len(self._known) > REMEMBERED_WORDS:
                self._known = dict(islice(self._known.items(), KEPT_WORDS))
                missing = {w for w in words if w not in self._known}
            self._learn(missing)
        return b"".join(map(self._known.__getitem__, words))


def difference(sizes: np.ndarray, windows: int) -> np.ndarray:
    """Deal ``sizes`` over ``windows`` by largest differencing: the window of each."""
    def alone(i: int) -> np.ndarray:
        sums = np.zeros(windows, np.int64)
        sums[0] = sizes[i]
        return sums

    # A partial partition is (-imbalance, number, sums from large to small).
    heap = [(-int(size), i, alone(i)) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        _, a, one = heapq.heappop(heap)
        _, b, other = heapq.heappop(heap)
        sums = one + other[::-1]
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        merges.append((a, b, order))
        heapq.heappush(heap, (int(sums[-1] - sums[0]), len(sizes) + len(merges) - 1, sums))
    # Undo the merges from the last: where each part's sums ended up.
    places = {len(sizes) + len(merges) - 1: np.arange(windows)}
    for number in range(len(merges) - 1, -1, -1):
        a, b, order = merges[number]
        own = np.empty(windows, np.int64)
        own[order] = places.pop(len(sizes) + number)
        places[a], places[b] = own, own[::-1]
    return np.array([places[i][0] for i in range(len(sizes))], np.int64)


def pack_block(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Window of each size, with as few windows as differencing can keep within
    ``capacity``.  No size may exceed it."""
    if not len(sizes):
        return np.zeros(0, np.int64)
    windows = -(-int(sizes.sum()) // capacity)
    while True:
        window = difference(sizes, windows) if windows < len(sizes) else np.arange(len(sizes))
        over = np.bincount(window, sizes).max() / capacity
        if over <= 1:
            return window
        windows += max(1, int(windows * (over - 1) / 4))


def pack_documents(docs: DataFrame, id_col: str, text_col: str, tokenizer: str, end_id: int,
                   capacity: int = 4096, block: int = 1024) -> DataFrame:
    """Tokenize documents and place every token in one sequence.

    Returns a row per piece: ``id_col``, ``start`` (the document's tokens before
    it), ``length``, ``tokens`` (little-endian unsigned 32-bit ids), ``doc_tokens``
    (the document's tokens with ``end_id``), ``sequence_id`` and ``offset`` in that
    sequence.  Null text is empty: its document is ``end_id`` alone.  Rows with equal
    ids are packed as documents of their own.

    ``tokenizer`` is the path of a tokenizer file that every executor can read,
    see :class:`WordEncoder`.  Each task packs blocks of ``block`` pieces, so
    memory doesn't grow with the input and nothing is shuffled.
    """
    piece = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("tokens", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType())])
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer)
        sequence = TaskContext.get().partitionId() << 33
        full, pieces = [], []

        def rows(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*found), types, strict=True)], names=piece.names)

        def packed() -> list[tuple]:
            nonlocal sequence
            window = pack_block(np.array([len(p[2]) // 4 for p in pieces], np.int64), capacity)
            placed, offset, last = [], 0, -1
            for i in np.argsort(window, kind="stable"):
                key, start, tokens, total = pieces[i]
                sequence, offset = (sequence, offset) if window[i] == last else (sequence + 1, 0)
                last = window[i]
                placed.append((key, start, len(tokens) // 4, tokens, total, sequence, offset))
                offset += len(tokens) // 4
            return placed

        for batch in batches:
            types = [batch.schema.field(0).type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                tokens = encoder.encode(text.as_py() or "") + end
                total = len(tokens) // 4
                whole = total - total % capacity
                for start in range(0, whole, capacity):
                    sequence += 1
                    full.append((key, start, capacity, tokens[4 * start:4 * (start + capacity)], total, sequence, 0))
                if whole < total:
                    pieces.append((key, whole, tokens[4 * whole:], total))
                if len(pieces) >= block:
                    yield rows(packed())
                    pieces = []
                if len(full) >= block:
                    yield rows(full)
                    full = []
        if full:
            yield rows(full)
        if pieces:
            yield rows(packed())

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(pack, piece)
