from collections import defaultdict

from pyspark.sql import functions as F

from shelfmart.llm.sharding import assign_shards, jump_shard, write_shards
from tests.llm.rows import no_documents, odd_documents


def test_growth_moves_rows_only_into_the_new_shard(spark):
    keys = spark.range(20_000).select("id", *[jump_shard(F.col("id"), n).alias(str(n)) for n in (1, 2, 7, 8)])
    rows = keys.collect()
    assert {r["1"] for r in rows} == {0}
    moved = [r for r in rows if r["7"] != r["8"]]
    assert {r["8"] for r in moved} == {7}
    assert abs(len(moved) - 20_000 / 8) < 250
    for n in ("2", "7", "8"):
        sizes = defaultdict(int)
        for r in rows:
            sizes[r[n]] += 1
        assert len(sizes) == int(n)
        assert max(sizes.values()) < 1.15 * 20_000 / int(n)


def test_slots_have_no_gaps_and_null_keys_have_a_shard(spark):
    docs = odd_documents(spark).select(F.when(F.col("doc_id") % 2 == 0, F.col("doc_id")).alias("doc_id"), "size")
    placed = defaultdict(list)
    rows = assign_shards(docs, "doc_id", 5).collect()
    assert len(rows) == docs.count()
    for r in rows:
        placed[r.shard].append(r.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in placed.values())
    assert len({r.shard for r in rows if r.doc_id is None}) == 1
    assert assign_shards(no_documents(spark), "doc_id", 5).count() == 0


def test_written_shards_hold_all_rows(spark, tmp_path):
    docs = odd_documents(spark)
    write_shards(docs, "doc_id", 4, str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert back.select(docs.columns).exceptAll(docs).isEmpty() and back.count() == docs.count()
    assert back.where(F.col("shard") != jump_shard(F.col("doc_id"), 4)).isEmpty()
