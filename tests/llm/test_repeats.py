import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from shelfmart.llm.repeats import COVERS, drop_repeats
from shelfmart.llm.shingles import run_hashes
from tests.llm.rows import no_documents, odd_documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, window):
    """Every run of every text in one counter."""
    texts = [(key, WORD.findall(text or "")) for key, text in rows]
    seen = Counter(tuple(words[i:i + window]) for _, words in texts for i in range(len(words) - window + 1))
    found = []
    for key, words in texts:
        gone = set()
        for i in range(len(words) - window + 1):
            if seen[tuple(words[i:i + window])] > 1:
                gone.update(range(i, i + window))
        found.append((key, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(found, key=str)


def kept(found):
    return sorted(((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in found.collect()), key=str)


@pytest.mark.parametrize("period", COVERS)
def test_a_cover_has_two_places_at_every_distance(period):
    places = COVERS[period]
    assert {(a - b) % period for a in places for b in places} == set(range(period))


def test_run_hashes_tell_runs_apart():
    words = np.array([7, 8, 9, 7, 8, 9, 8, 7], np.uint64)
    for size in range(1, 9):
        runs = [tuple(words[i:i + size]) for i in range(9 - size)]
        hashes = run_hashes(words, size)
        assert len(hashes) == len(runs) and len(set(hashes.tolist())) == len(set(runs))
    assert not len(run_hashes(words, 9))


@pytest.mark.parametrize("window", [11, 35, 60])
def test_odd_documents_match_a_count_of_all_runs(spark, window):
    docs = odd_documents(spark).repartition(5)
    wanted = expected(docs.select("doc_id", "text").collect(), window)
    found = drop_repeats(docs, "doc_id", "text", window)
    assert kept(found) == wanted
    assert any(r[2] for r in wanted)


def test_passages_at_any_distance_from_the_start(spark):
    """A passage of 35 words begins at every place modulo the period, in one text and in two."""
    import random
    rng = random.Random(3)
    passage = [f"p{i}" for i in range(35)]
    rows = [(i, " ".join([f"a{i}.{k}" for k in range(i)] + passage + [f"z{i}"])) for i in range(23)]
    rows.append((50, " ".join(passage[:34] + ["other"])))
    rows.append((51, " ".join([*(q := [f"q{i}" for i in range(40)]), "x", *q])))
    rows.append((52, prose(rng, 500)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = kept(drop_repeats(docs, "doc_id", "text"))
    assert found == expected(rows, 35)
    assert {r[0]: r[2] for r in found} == {i: 35 for i in range(23)} | {50: 0, 51: 80, 52: 0}


def test_spans_cover_the_removed_words(spark):
    for row in drop_repeats(odd_documents(spark), "doc_id", "text").collect():
        assert sum(s.end - s.start for s in row.removed) == row.n_removed
        assert all(a.end < b.start for a, b in pairwise(row.removed))


def test_empty_table_repeated_rows_and_short_windows(spark):
    assert drop_repeats(no_documents(spark), "doc_id", "text").count() == 0
    text = " ".join(map(str, range(40)))
    rows = spark.createDataFrame([(None, text), (None, text), (1, "A " + text.replace("39", "x")), (2, None)], "doc_id long, text string")
    assert kept(drop_repeats(rows, "doc_id", "text")) == [(1, 41, 39, "A x"), (2, 0, 0, ""), (None, 40, 40, ""), (None, 40, 40, "")]
    with pytest.raises(ValueError):
        drop_repeats(rows, "doc_id", "text", window=10)
