from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shelfmart.llm.manifest import Node, climb, follow, merkle_proofs, record_hash, sibling_hashes
from tests.llm.rows import no_documents, odd_documents

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def record(row):
    return digest(*["-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in FIELDS])


def tree(hashes):
    """Root, and each leaf's path, by walking up from every leaf."""
    paths, level, at = [[] for _ in hashes], list(hashes), list(range(len(hashes)))
    while len(level) > 1:
        for path, i in zip(paths, at):
            path.append((level[i - 1], "") if i % 2 else ("", level[i + 1] if i + 1 < len(level) else ""))
        at = [i // 2 for i in at]
        level = [digest(*level[i:i + 2]) for i in range(0, len(level), 2)]
    return level[0], paths


def expected(rows, group):
    groups = {}
    for row in rows:
        groups.setdefault(row[group], []).append((row["doc_id"] is not None, row["doc_id"], record(row)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf for *_, leaf in sorted(groups[g])]) for g in names}
    root, above = tree([trees[g][0] for g in names])
    return sorted(((key, leaf, trees[g][0], root, path + up) for g, up in zip(names, above)
                   for (_, key, leaf), path in zip(sorted(groups[g]), trees[g][1])), key=str)


def proofs(found):
    return sorted(((r.row.doc_id, r.row.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in found.collect()), key=str)


@pytest.mark.parametrize("levels", [3, 10])
@pytest.mark.parametrize("group", ["lang", "source"])
def test_proofs_match_walking_up_from_every_leaf(spark, levels, group):
    docs = odd_documents(spark).repartition(4)
    leaves = docs.withColumn("leaf", record_hash(*FIELDS))
    found = merkle_proofs(leaves, "doc_id", group, "leaf", levels)
    assert proofs(found) == expected(docs.collect(), group)


def test_a_changed_row_leads_to_another_root(spark):
    docs = odd_documents(spark)
    leaves = docs.select("doc_id", "lang", record_hash(*FIELDS).alias("leaf"),
                         F.when(F.col("doc_id") % 2 == 0, F.lit("0" * 64)).alias("changed"))
    found = merkle_proofs(leaves, "doc_id", "lang", "leaf").select(
        "row.doc_id", "root", follow(F.col("row.leaf"), F.col("path")).alias("own"),
        follow(F.coalesce("row.changed", "row.leaf"), F.col("path")).alias("changed")).collect()
    assert all(r.own == r.root and (r.changed == r.root) == (r.doc_id % 2 == 1) for r in found)


def test_single_rows_repeated_rows_and_no_rows(spark):
    assert merkle_proofs(no_documents(spark).withColumn("leaf", F.lit("x")), "doc_id", "lang", "leaf").count() == 0
    one = spark.createDataFrame([(1, None, "aa")], "doc_id long, lang string, leaf string")
    found = merkle_proofs(one, "doc_id", "lang", "leaf").first()
    assert (found.subroot, found.root, found.path) == ("aa", "aa", [])
    same = merkle_proofs(one.union(one).union(one), "doc_id", "lang", "leaf").collect()
    assert len(same) == 3 and {r.root for r in same} == {digest(digest("aa", "aa"), digest("aa"))}


def test_a_sibling_is_what_remains_of_the_parents_interval():
    leaves = [Node(i, i + 1, str(i)) for i in range(5)]
    levels = climb(leaves)
    assert [len(level) for level in levels] == [5, 3, 2, 1]
    assert [(n.lo, n.hi) for n in levels[1]] == [(0, 2), (2, 4), (4, 5)]
    assert sibling_hashes(leaves, levels[1]) == [("", "1"), ("0", ""), ("", "3"), ("2", ""), ("", "")]
