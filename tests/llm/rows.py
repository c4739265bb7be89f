"""Small made-up documents with the oddities that corpora bring."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep_id string, size string"


def prose(rng: random.Random, words: int) -> str:
    """Made-up prose over a small vocabulary, with varied white space."""
    return "".join("w" + str(rng.randrange(400)) + rng.choice("     \n\t") for _ in range(words)).strip()


def odd_documents(spark, seed: int = 1):
    """Copies, near copies, nulls, empty, blank and long texts, and columns whose
    names clash with those that operators add."""
    rng = random.Random(seed)
    texts = [None, "", " \t\n ", "one", "One", "two words", "a b c d e", "A  b\tc d E", "é\x0b\x85\xa0é", None, ""]
    base = [prose(rng, rng.choice((3, 30, 60, 120, 300))) for _ in range(40)]
    for text in base:
        texts.append(text)
        words = text.split(" ")
        for _ in range(rng.choice((0, 0, 1, 4))):
            changed = list(words)
            changed[rng.randrange(len(changed))] = "changed" + str(rng.randrange(3))
            texts.append(" ".join(changed))
        if rng.random() < 0.3:
            texts += [text, text.upper(), text.replace(" ", "  ")]
    texts.append(prose(rng, 30_000))
    rng.shuffle(texts)
    rows = [(i * 3, t, rng.choice(("en", None)), rng.choice(("a", "b", "é", "Z", None)), None, "x", "y")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
