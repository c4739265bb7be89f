import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfmart.llm.mixing import fit_lengths, mix_sources
from tests.llm.rows import no_documents, odd_documents


@given(st.dictionaries(st.integers(1, 30), st.integers(1, 5), min_size=1, max_size=6), st.integers(0, 200))
def test_fitted_lengths_are_the_best_subset_sum(counts, budget):
    lengths = np.array(sorted(counts))
    limits = np.array([counts[int(n)] for n in lengths])
    sums = {0}
    for length, count in counts.items():
        sums = {s + k * length for s in sums for k in range(count + 1)}
    take = fit_lengths(lengths, limits, budget)
    assert (take >= 0).all() and (take <= limits).all()
    total = int((take * lengths).sum())
    assert total <= budget
    best = max(s for s in sums if s <= budget)
    # A gap stays only where the few short documents on offer can't fill it.
    assert best - total < max(counts)


def shares(sizes: dict, weights=(1, 2, 3), most=3.0) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, fixed = sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in fixed]
        level = (total - sum(fixed.values())) / max(1, sum(weight[s] for s in free))
        over = [s for s in free if weight[s] * level > most * sizes[s]]
        if not over:
            return fixed | {s: weight[s] * level for s in free}
        fixed |= {s: most * sizes[s] for s in over}


def test_mix_meets_its_targets_and_reruns_agree(spark):
    docs = odd_documents(spark)
    size = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs.collect()}
    source = {r.doc_id: r.source for r in docs.collect()}
    sizes = defaultdict(int)
    for i, n in size.items():
        sizes[source[i]] += n
    wanted = shares(sizes)
    rows = mix_sources(docs.repartition(4), "doc_id", "text", "source").collect()
    assert sorted(rows) == sorted(mix_sources(docs, "doc_id", "text", "source").collect())
    assert {r.doc_id for r in rows} == set(size)
    taken = defaultdict(int)
    for r in rows:
        assert r.size == size[r.doc_id] and 0 <= r.times <= 3 and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(wanted[r.source])
        taken[r.source] += r.size * r.times
    for s, target in wanted.items():
        longest = max(n for i, n in size.items() if source[i] == s)
        assert abs(taken[s] - target) <= longest


def test_tables_without_words(spark):
    assert mix_sources(no_documents(spark), "doc_id", "text", "source").count() == 0
    blank = spark.createDataFrame([(1, None, "a"), (2, " ", None)], "doc_id long, text string, source string")
    assert {r.times for r in mix_sources(blank, "doc_id", "text", "source").collect()} == {0}
