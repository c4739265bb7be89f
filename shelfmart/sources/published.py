"""Named outputs that a rerun replaces for their readers.

Each write goes to a new folder below the named path and is then entered in the
log ``_published`` there.  Readers follow the last entry.  No earlier file is removed,
and a write that stops half-way is never seen.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_ENTRY = "published string, path string"


def new_version(path: str) -> str:
    """A new folder below ``path``."""
    return f"{path}/v-{uuid.uuid4().hex[:12]}"


def publish(spark: SparkSession, path: str, version: str) -> None:
    """Make ``version`` what readers of ``path`` get."""
    stamp = dt.datetime.now().strftime("%Y%m%d%H%M%S%f")
    (spark.createDataFrame([(stamp, version)], _ENTRY).coalesce(1)
          .write.mode("append").json(f"{path}/_published"))


def latest_version(spark: SparkSession, path: str) -> str:
    """The folder that was last published at ``path``."""
    return spark.read.schema(_ENTRY).json(f"{path}/_published").orderBy(F.desc("published")).first()["path"]
