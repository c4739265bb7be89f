import math
import re
from collections import Counter

from shelfmart.llm import term_scan
from shelfmart.llm.term_scan import TermScan, guarded, scan_search
from tests.llm.rows import no_documents, odd_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def expected(docs, items, best):
    """Score every document for every item."""
    counted = [(key, Counter(terms(text))) for key, text in docs]
    counted = [(key, c, sum(c.values())) for key, c in counted if c]
    total, length = len(counted), sum(n for *_, n in counted)
    held = Counter(t for _, c, _ in counted for t in c)
    weight = {t: math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1))) for t, df in held.items()}
    wanted = {}
    for key, text in items:
        wanted.setdefault(key, set()).update(terms(text))
    found = []
    for item, own in wanted.items():
        scores = []
        for key, c, n in counted:
            m = 50 + 50 * n * total // length
            scores.append((-sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in own if t in c), key is None, key))
        found += [(item, rank + 1, key, -score) for rank, (score, _, key) in enumerate(sorted(scores)[:best]) if score]
    return sorted(found, key=str)


ITEMS = [(1, "w1 W2 w3, w4"), (2, None), (3, ""), (4, "one"), (5, "nowhere-at-all"), (6, "é W7 w7 two"), (6, "w8"), (None, "w9 changed1 e")]


def test_best_documents_match_scoring_all(spark):
    docs = odd_documents(spark).repartition(4)
    items = spark.createDataFrame(ITEMS, "item long, text string")
    rows = docs.select("doc_id", "text").collect()
    for best in (3, 1000):
        found = scan_search(docs, "doc_id", "text", items, "item", "text", best)
        assert found.columns == ["item", "rank", "doc_id", "score"]
        assert sorted(map(tuple, found.collect()), key=str) == expected(rows, ITEMS, best)


def test_items_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(term_scan, "BLOCK_BYTES", 5)
    docs, items = odd_documents(spark), spark.createDataFrame(ITEMS, "item long, text string")
    found = scan_search(docs, "doc_id", "text", items, "item", "text", 5)
    assert sorted(map(tuple, found.collect()), key=str) == expected(docs.select("doc_id", "text").collect(), ITEMS, 5)


def test_ties_and_missing_ids(spark):
    docs = spark.createDataFrame([(3, "a b"), (None, "a b"), (1, "A-b"), (3, "a b"), (2, None), (5, "c")], "id int, text string")
    items = spark.createDataFrame([("x", "a")], "item string, text string")
    found = scan_search(docs, "id", "text", items, "item", "text")
    assert [r.id for r in found.sort("rank").collect()] == [1, 3, 3, None]


def test_no_documents_and_no_items(spark):
    items = spark.createDataFrame(ITEMS, "item long, text string")
    assert scan_search(no_documents(spark), "doc_id", "text", items, "item", "text").count() == 0
    assert scan_search(odd_documents(spark), "doc_id", "text", items.limit(0), "item", "text").count() == 0


def test_only_whole_terms_count():
    accented = guarded("é").strip()
    scan = TermScan([["he", "hers", accented], ["he"]])
    found, counts = scan.count(guarded("He she HERS he,he (é) éé"))
    assert {scan.terms[t]: int(n) for t, n in zip(found, counts)} == {"he": 3, "hers": 1, accented: 1}
