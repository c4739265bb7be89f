from pyspark.sql import functions as F

from shelfmart.llm.slots import passes, slot_filter


def test_filter_passes_its_keys_and_few_others(spark):
    keys, other = spark.range(5000).withColumnRenamed("id", "k"), spark.range(5000, 105_000).withColumnRenamed("id", "k")
    for bits, most in ((20, 1000), (26, 50), (4, 100_000)):
        marks = slot_filter(keys, "k", bits)
        assert len(marks) == 1 << (bits - 3)
        assert keys.where(passes(keys, F.xxhash64("k"), marks)).count() == 5000
        assert other.where(passes(other, F.xxhash64("k"), marks)).count() <= most
    assert not slot_filter(keys.where("false"), "k").any()
