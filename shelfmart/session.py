"""Session settings and the shared work folder used for durable intermediates."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Python workers get rows in batches of about so many bytes.  Spark and the worker each hold
# a batch, partly more than once, for every running task.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"

# Settings the jobs rely on: ANSI semantics, UTC session time, adaptive
# execution with runtime broadcast and skew splitting, and no speculation so
# a lookup request is not duplicated by a speculative copy of its task.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.speculation": "false",
    "spark.ui.enabled": "false",
    BATCH_BYTES[0]: BATCH_BYTES[1],
}


def build_session(app_name: str = "shelfmart", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage.  Only a local-mode
    session without the setting gets a fresh private folder, which is then
    registered as the checkpoint folder too.  A session that doesn't bound the
    batches of its Python workers gets :data:`BATCH_BYTES`.
    """
    if spark.conf.get(BATCH_BYTES[0], None) is None:
        spark.conf.set(*BATCH_BYTES)
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc = spark.sparkContext
        root = sc.getCheckpointDir() if sc.getCheckpointDir() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="shelfmart-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder path unique to this call, below the shared work folder."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str):
    """Write ``df`` as a Parquet table below the shared work folder and read
    it back: the lineage is cut and the rows are computed exactly once."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
