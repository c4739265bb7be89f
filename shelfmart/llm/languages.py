"""Language identification that allows for several languages in one text.

A text is taken as a mixture: each of its letter trigrams was drawn from one of
its languages.  Expectation-maximisation finds the shares that explain the text
best.  A language stays in the set only if it raises the log-likelihood by more
than a penalty, so that a few loan words don't count as a second language.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.session import materialize

UNDETERMINED = "und"

# Trigrams are counted in slots of their hashes.
SLOT_BITS = 15

# Labelled rows that a language is learned from, on average.
ROWS_PER_LANGUAGE = 5000

# Most languages to tell apart; each takes a column of the profiles.
MAX_LANGUAGES = 1000

# Log-likelihood that another language must add, per logarithm of the trigrams.
PENALTY = 3.0

_SMOOTHING = 0.1
_MAX_TURNS = 30
_LEAST_CHANGE = 1e-3


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def trigram_slots(text: str | None) -> np.ndarray:
    """Slots of the letter trigrams of the whole text, in lower case.

    Everything between two words counts as one boundary.  Without a letter there
    are none.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), "<u4")
    points = np.where(_letters()[points], points, np.uint32(0))
    if not points.any():
        return np.zeros(0, np.int64)
    points = np.concatenate(([np.uint32(0)], points, [np.uint32(0)]))
    points = np.append(points[:-1][(points[:-1] > 0) | (points[1:] > 0)], np.uint32(0)).astype(np.uint64)
    code = (points[:-2] << np.uint64(42)) ^ (points[1:-1] << np.uint64(21)) ^ points[2:]
    return ((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


class LanguageProfiles:
    """Trigram likelihoods of each known language."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        smooth = counts + _SMOOTHING
        self.likelihood = smooth / smooth.sum(axis=0, keepdims=True) if languages else smooth

    def _shares(self, chances: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
        """Shares of the languages in the columns of ``chances``, and the log-likelihood."""
        shares = np.full(chances.shape[1], 1.0 / chances.shape[1])
        for _ in range(_MAX_TURNS):
            mixed = chances @ shares
            new = shares * ((counts / mixed) @ chances) / counts.sum()
            done = np.abs(new - shares).max() < _LEAST_CHANGE
            shares = new
            if done:
                break
        return shares, float(counts @ np.log(chances @ shares))

    def identify(self, text: str | None) -> list[tuple[str, float]]:
        """The languages of ``text`` with their shares, largest first; none if it has
        no letter."""
        slots = trigram_slots(text)
        if not len(slots) or not self.languages:
            return []
        counts = np.bincount(slots, minlength=1 << SLOT_BITS)
        used = np.flatnonzero(counts)
        counts, chances = counts[used].astype(float), self.likelihood[used]
        all_shares, _ = self._shares(chances, counts)
        single = counts @ np.log(chances)
        order = [int(single.argmax())]
        order += [i for i in np.argsort(-all_shares, kind="stable") if i != order[0]]
        best, shares, most = order[:1], np.ones(1), float(single.max())
        penalty = PENALTY * np.log(len(slots) + 1)
        for size in range(2, len(order) + 1):
            new, likely = self._shares(chances[:, order[:size]], counts)
            if likely - most <= penalty:
                break
            best, shares, most = order[:size], new, likely
        return sorted(((self.languages[i], min(1.0, float(s))) for i, s in zip(best, shares, strict=True)),
                      key=lambda x: (-x[1], x[0]))


def learn_profiles(rows: DataFrame, text_col: str, lang_col: str, key_col: str,
                   rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageProfiles:
    """Learn each language from its rows in ``rows``.

    Rows without text or language are passed over.  Of a language with more than
    ``rows_per_language`` rows, about as many are used, drawn by a hash of
    ``key_col``.  What comes back to Spark's driver is a count per language and slot.
    More than ``MAX_LANGUAGES`` languages are an error.
    """
    rows = rows.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"),
                       F.pmod(F.xxhash64(key_col), F.lit(1 << 30)).alias("draw")).dropna(subset=["text", "lang"])
    totals = materialize(rows.groupBy("lang").agg(F.count(F.lit(1)).alias("total")), "language-rows")
    if totals.count() > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} values")
    # A few numbers per language go to the texts, which stay where they are.
    drawn = rows.join(F.broadcast(totals), "lang").where(F.col("draw") * F.col("total") < F.lit(float(rows_per_language << 30)))

    def count(batches):
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found.setdefault(lang, np.zeros(1 << SLOT_BITS, np.int64))
                found[lang] += np.bincount(trigram_slots(text), minlength=1 << SLOT_BITS)
        for lang, counts in found.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(counts[used], pa.int64())],
                names=["lang", "slot", "n"])

    counted = (drawn.select("text", "lang").mapInArrow(count, "lang string, slot int, n long")
                    .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow().to_pandas())
    languages = sorted(counted["lang"].unique())
    counts = np.zeros((1 << SLOT_BITS, len(languages)))
    counts[counted["slot"], np.searchsorted(languages, counted["lang"]) if languages else []] = counted["n"]
    return LanguageProfiles(languages, counts)


def language_mix(docs: DataFrame, text_col: str, profiles: LanguageProfiles) -> Column:
    """A column with the languages of ``text_col``: ``lang_pred`` with the largest share,
    its ``score`` from 0 to 1, and all ``languages`` with their ``shares``.

    Null text and text without a letter are ``und`` with score 0, as is any text
    if no language is known.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    @F.pandas_udf("lang_pred string, score double, languages array<string>, shares array<double>")
    def identify(texts: pd.Series) -> pd.DataFrame:
        found = [shared.value.identify(text) for text in texts]
        return pd.DataFrame({
            "lang_pred": [x[0][0] if x else UNDETERMINED for x in found],
            "score": [x[0][1] if x else 0.0 for x in found],
            "languages": [[lang for lang, _ in x] for x in found],
            "shares": [[share for _, share in x] for x in found]})

    return identify(F.col(text_col))
