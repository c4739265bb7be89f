import re

import pyarrow as pa
from pyspark.sql import functions as F

from shelfmart.llm.components import connected_components
from shelfmart.llm.jaccard import jaccard_groups
from shelfmart.llm.shingles import shingle_sets
from tests.llm.rows import no_documents, odd_documents


def shingles(text: str | None) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())
    words = [bytes(c + 32 if 65 <= c <= 90 else c for c in w) for w in words]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected_groups(rows) -> list[tuple]:
    sets = {r.doc_id: shingles(r.text) for r in rows}
    first = {i: i for i in sets}

    def root(i):
        while first[i] != i:
            i = first[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((root(a), root(b)))
                first[y] = x
    return sorted((i, len(sets[i]), root(i)) for i in ids)


def test_hashed_sets_have_the_size_of_the_word_sets(spark):
    texts = [r.text for r in odd_documents(spark).collect()]
    for part in (pa.array(texts, pa.string()), pa.array([None, *texts], pa.large_string())[1:]):
        assert [len(s) for s in shingle_sets(part)] == [len(shingles(t)) for t in texts]
    a, b = shingle_sets(pa.array(["x A b c d e", "a B\tc  D e y"]))
    assert len(set(a.tolist()) & set(b.tolist())) == 1


def test_groups_match_all_pairs(spark):
    for seed in (1, 2):
        docs = odd_documents(spark, seed)
        found = jaccard_groups(docs.repartition(4), "doc_id", "text")
        assert sorted(map(tuple, found.collect())) == expected_groups(docs.collect())


def test_chain_of_edits_is_one_group(spark):
    """Each text changes the one before; the ends have little in common."""
    words = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(60):
        words[i * 3] = f"edit{i}"
        rows.append((i + 7, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.component_id for r in jaccard_groups(docs, "doc_id", "text").collect()} == {7}


def test_stored_documents_match_all_pairs(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert sorted(map(tuple, jaccard_groups(docs, "doc_id", "text").collect())) == expected_groups(docs.collect())


def test_no_documents(spark):
    assert jaccard_groups(no_documents(spark), "doc_id", "text").count() == 0


def test_components_of_chains_and_rings(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, 101), (101, 102), (102, 100), (7, 7)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.label for r in rows if 10 <= r.node <= 40} == {10}
    assert {r.label for r in rows if r.node >= 100} == {100}
    assert len(rows) == 31 + 3 + 1
    assert connected_components(spark.createDataFrame([], "a long, b long").select(F.col("a"), F.col("b"))).count() == 0
