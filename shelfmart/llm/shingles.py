"""Hashed word shingles of whole texts, a batch at a time."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

WORDS = 5
_ODD = np.uint64(0x9E3779B97F4A7C15)

# Bytes of the texts that are taken at once, rounded up to a whole text, and of the
# pieces in which their words are hashed, rounded up to a whole word.
CHUNK_BYTES = 1 << 20
PIECE_BYTES = 1 << 17


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finaliser)."""
    x = x + _ODD
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = np.arange(256)
_UPPER = (_CODES >= 65) & (_CODES <= 90)

# A number for each byte: A-Z as a-z, or each letter as it is.
LOWER_CASED = mix(np.where(_UPPER, _CODES + 32, _CODES).astype(np.uint64))
AS_WRITTEN = mix(_CODES.astype(np.uint64))

# Which bytes separate words: ASCII white space, or all ASCII but letters and digits.
WHITE_SPACE = (_CODES == 32) | ((_CODES >= 9) & (_CODES <= 13))
NOT_ALPHANUMERIC = ~(_UPPER | (_CODES >= 128) | ((_CODES >= 97) & (_CODES <= 122)) | ((_CODES >= 48) & (_CODES <= 57)))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2^64."""
    inverse = np.uint64(pow(int(_ODD), -1, 1 << 64))
    both = []
    for base in (_ODD, inverse):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


@cache
def _piece_powers() -> tuple[np.ndarray, np.ndarray]:
    """The powers for all pieces of the usual size: 4 MB, kept as long as the process."""
    return _powers(2 * PIECE_BYTES)


def _piece_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    up, down = _piece_powers() if len(data) <= 2 * PIECE_BYTES else _powers(len(data))
    sums = np.concatenate(([np.uint64(0)], np.cumsum(values[data] * up[:len(data)])))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def _word_hashes(data: np.ndarray, separators: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of every word of ``data``, a piece of it at a time."""
    inside = np.concatenate(([False], ~separators[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        begin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, begin + PIECE_BYTES, "right")))
        hashes[first:last] = _piece_hashes(data[begin:ends[last - 1]], starts[first:last] - begin,
                                           ends[first:last] - begin, values)
        first = last
    return hashes, starts


def row_slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """``batches`` in slices of at most ``rows``, whose shingles fit in little memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def text_words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE,
               values: np.ndarray = LOWER_CASED) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The hashed words of some texts at a time, with the bounds of each text's words.
    Null has none."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        sizes = np.diff(offsets[first:last + 1])
        # A space between texts keeps their words apart.
        starts = offsets[first:last] - offsets[first] + np.arange(len(sizes))
        apart = np.full(int(sizes.sum()) + len(sizes), 32, np.uint8)
        keep = np.ones(len(apart), bool)
        keep[starts + sizes] = False
        apart[keep] = data[offsets[first]:offsets[last]]
        words, places = _word_hashes(apart, separators, values)
        yield words, np.searchsorted(places, np.append(starts, len(apart)))
        first = last


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` consecutive ``words``."""
    def rolled(size: int) -> np.ndarray:
        if size == 1:
            return words
        half = size // 2
        part = rolled(half)
        joined = part[:-half] * np.uint64(pow(int(_ODD), half, 1 << 64)) + part[half:]
        return joined[:-1] * _ODD + words[size - 1:] if size % 2 else joined

    return mix(rolled(size)) if len(words) >= size else np.zeros(0, np.uint64)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct 64-bit hashes of each text's five-word shingles.

    A-Z are lower-cased; words are separated by ASCII white space.  A text with
    fewer words has one shingle of all of them; a text without words, or null,
    has none.
    """
    sets: list[np.ndarray] = []
    for words, bounds in text_words(texts):
        rolled = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
        for i in range(WORDS):
            rolled = rolled * _ODD + words[i:len(rolled) + i]
        rolled = mix(rolled)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if b - a >= WORDS:
                sets.append(np.unique(rolled[a:b - WORDS + 1]))
            elif b > a:
                short = np.array([b - a], np.uint64)
                for word in words[a:b]:
                    short = mix(short * _ODD + word)
                sets.append(short)
            else:
                sets.append(np.zeros(0, np.uint64))
    return sets
