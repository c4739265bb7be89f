import os
from collections import defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfmart.llm import packing
from shelfmart.llm.packing import WordEncoder, difference, pack_block, pack_documents
from tests.llm.rows import no_documents, odd_documents


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@given(st.lists(st.integers(1, 100), min_size=1, max_size=50))
def test_blocks_keep_the_capacity(sizes):
    window = pack_block(np.array(sizes), 100)
    sums = np.bincount(window, sizes)
    assert sums.max() <= 100 and sums.min() > 0


def test_differencing_balances_windows():
    sizes = np.random.default_rng(3).integers(1, 1000, 400)
    sums = np.bincount(difference(sizes, 20), sizes, 20)
    assert sums.sum() == sizes.sum() and sums.max() - sums.min() <= 0.01 * sums.mean()


@cache
def both_encoders():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return Tokenizer.from_file(path), WordEncoder(path)


@settings(deadline=None)
@given(st.lists(st.text(st.sampled_from("aZéßİΣς'sd1 \n\t\x85\xa0\x1c.,!?&|<>́가"), max_size=30), max_size=4))
def test_word_by_word_encoding_is_the_tokenizers_own(texts):
    own, encoder = both_encoders()
    for text in [*texts, "<|endoftext|>, a<|endoftext|>.", "A <|ENDOFTEXT|> Ñ", "ª µ ÿ Ñandú ÷É é."]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == own.encode(text, add_special_tokens=False).ids


def test_a_full_memory_changes_no_ids(monkeypatch, tokenizer):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 6)
    monkeypatch.setattr(packing, "KEPT_WORDS", 3)
    own, encoder = Tokenizer.from_file(tokenizer), WordEncoder(tokenizer)
    for text in ["one two three.", "four five, one", "six seven eight nine", "one two! ten", "three. four"]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == own.encode(text, add_special_tokens=False).ids


def test_every_token_lies_in_one_sequence(spark, tokenizer):
    docs = odd_documents(spark)
    own = Tokenizer.from_file(tokenizer)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs.repartition(3), "doc_id", "text", tokenizer, 2, capacity=512, block=50).collect():
        assert r.length == len(r.tokens) / 4 > 0
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc in docs.collect():
        ids = own.encode(doc.text or "", add_special_tokens=False).ids + [2]
        found = sorted(pieces.pop(doc.doc_id), key=lambda r: r.start)
        assert [r.start for r in found] == np.cumsum([0] + [r.length for r in found[:-1]]).tolist()
        assert np.frombuffer(b"".join(r.tokens for r in found), "<u4").tolist() == ids
        assert {r.doc_tokens for r in found} == {len(ids)}
    assert not pieces
    for parts in sequences.values():
        parts.sort()
        assert [p[0] for p in parts] == np.cumsum([0] + [p[1] for p in parts[:-1]]).tolist()
        assert sum(p[1] for p in parts) <= 512
    filled = sum(p[1] for parts in sequences.values() for p in parts)
    assert filled / (512 * len(sequences)) > 0.9


def test_no_documents_make_no_pieces(spark, tokenizer):
    assert pack_documents(no_documents(spark), "doc_id", "text", tokenizer, 2).count() == 0
