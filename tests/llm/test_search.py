import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfmart.llm import search as engine
from tests.llm.rows import no_documents, odd_documents


def words(text):
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected_scores(docs: dict, queries: dict) -> dict:
    """BM25 of every document for every query, without an index."""
    docs = {i: Counter(words(t)) for i, t in docs.items() if words(t)}
    frequency = Counter(w for d in docs.values() for w in d)
    mean = sum(d.total() for d in docs.values()) / len(docs)
    idf = {w: math.log(1 + (len(docs) - n + 0.5) / (n + 0.5)) for w, n in frequency.items()}
    scores = {}
    for query, text in queries.items():
        weight = {w: n * idf[w] for w, n in Counter(words(text)).items()}
        scores[query] = {i: sum(weight[w] * d[w] * 2.2 / (d[w] + 1.2 * (0.25 + 0.75 * d.total() / mean)) for w in weight if w in d)
                         for i, d in docs.items() if any(w in d for w in weight)}
    return scores


@pytest.mark.parametrize(("shard_docs", "common_terms"), [(16, 8), (1 << 14, 1 << 10)])
def test_search_matches_scoring_every_document(spark, monkeypatch, shard_docs, common_terms):
    monkeypatch.setattr(engine, "SHARD_DOCS", shard_docs)
    monkeypatch.setattr(engine, "COMMON_TERMS", common_terms)
    monkeypatch.setattr(engine, "QUERY_BLOCK", 900)
    monkeypatch.setattr(engine, "QUERY_ROWS", 4)
    monkeypatch.setattr(engine, "BLOCK_DOCS", 4)
    monkeypatch.setattr(engine, "FIRST_BLOCKS", 1)
    docs = odd_documents(spark)
    queries = docs.where("doc_id % 4 = 0")
    texts = {r.doc_id: r.text for r in docs.collect()}
    scores = expected_scores(texts, {r.doc_id: r.text for r in queries.collect() if words(r.text)})
    found = defaultdict(list)
    for r in sorted(engine.search(docs.repartition(2), queries, "doc_id", "text", 5).collect()):
        found[r.query_id].append((r["rank"], r.doc_id, r.score))
    assert found.keys() == scores.keys()
    for query, rows in found.items():
        best = sorted(scores[query].values(), reverse=True)[:5]
        assert [r[0] for r in rows] == list(range(1, len(best) + 1))
        assert [r[2] for r in rows] == pytest.approx(best)
        assert all(scores[query][doc] == pytest.approx(score) for _, doc, score in rows)


def test_nothing_to_search(spark):
    docs, none = odd_documents(spark), no_documents(spark)
    assert engine.search(none, docs, "doc_id", "text").count() == 0
    assert engine.search(docs, none, "doc_id", "text").count() == 0


def test_blocks_that_cannot_hold_a_best_document_are_skipped(spark, monkeypatch):
    monkeypatch.setattr(engine, "BLOCK_DOCS", 10)
    rows = [(i, " ".join(["der" if i % 2 else "the"] * 3 + [f"w{i % 2}x{i % (7 + j)}" for j in range(9)])) for i in range(600)]
    docs = spark.createDataFrame(rows, "id long, text string").coalesce(1)
    index = engine.build_index(docs)
    asked = engine.query_terms(docs.where("id < 40"), index).sort("query_id", "term").toPandas()
    starts = np.append(np.flatnonzero(np.diff(asked.query_id, prepend=-1)), len(asked))
    shard = engine.ShardSearcher([index.first()[name] for name in engine._INDEX], 12.0)
    best = shard.search(starts, asked.term.to_numpy().view(np.uint64), asked.weight.to_numpy(), 5, [(np.zeros(0, np.int64), np.zeros(0))] * 40)
    assert shard.scored_blocks <= 0.55 * shard.all_blocks, "texts of the other language are never scored"
    scores = expected_scores(dict(rows), {i: text for i, text in rows[:40]})
    for query, (_, found) in enumerate(best):
        assert list(found) == pytest.approx(sorted(scores[query].values(), reverse=True)[:5])
