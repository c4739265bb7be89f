"""What the jobs set in a session that others have made."""

import pyarrow as pa

from shelfmart.session import BATCH_BYTES, work_root


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    spark.conf.unset(BATCH_BYTES[0])
    work_root(spark)
    texts = spark.range(0, 5000, 1, 1).selectExpr("repeat('x', 4000) AS text")
    found = [row.size for row in texts.mapInArrow(sizes, "size long").collect()]
    assert sum(found) > 20_000_000 and max(found) < 5_000_000


def test_a_bound_that_the_user_set_stays(spark):
    before = spark.conf.get(BATCH_BYTES[0])
    spark.conf.set(BATCH_BYTES[0], "1m")
    work_root(spark)
    assert spark.conf.get(BATCH_BYTES[0]) == "1m"
    spark.conf.set(BATCH_BYTES[0], before)
