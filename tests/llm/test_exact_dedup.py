import hashlib
import re
from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from shelfmart.llm.exact_dedup import find_copies, golomb_decode, golomb_encode
from tests.llm.rows import no_documents, odd_documents


@given(st.lists(st.integers(0, (1 << 47) - 1), min_size=1, max_size=60))
def test_golomb_code_round_trip(values):
    values = np.sort(np.array(values + values[:3], np.int64))
    assert (golomb_decode(len(values), *golomb_encode(values)) == values).all()


def expected_copies(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")].append(r.doc_id)
    return {(i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for i in ids}


def test_copies_match_a_plain_grouping(spark):
    docs = odd_documents(spark).repartition(5)
    wanted = expected_copies(docs.collect())
    # Three slots for all fingerprints: nearly every text is a suspect.
    for bits in (26, 6):
        found = find_copies(docs, "doc_id", "text", bitmap_bits=bits)
        assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
        assert sorted(map(tuple, found.collect())) == sorted(wanted)


def test_empty_table_and_null_ids(spark):
    assert find_copies(no_documents(spark), "doc_id", "text").count() == 0
    rows = spark.createDataFrame([(None, "a b"), (4, "a  b"), (None, "c"), (4, "a b")], "doc_id long, text string")
    found = sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in find_copies(rows, "doc_id", "text").collect()), key=str)
    assert found == [(4, 4, 3, True), (4, 4, 3, True), (None, 4, 3, False), (None, None, 1, True)]
