"""Tables that grow load by load.

A load writes its part of every table to a folder of its own and is then entered in the log
``_loads``.  Readers see the parts of entered loads only.  So a load counts as a whole or not at
all: one that stops half-way leaves a folder that nobody reads, and a restart skips what is entered.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfmart.sources.legacy_cache import path_exists

_ENTRY = "number long, name string, path string"


class LoadLog:
    """The finished loads below ``root``, for one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        found = spark.read.schema(_ENTRY).json(f"{root}/_loads").collect() if path_exists(spark, f"{root}/_loads") else []
        self._paths = {row["name"]: row["path"] for row in sorted(found)}

    def __contains__(self, name: str) -> bool:
        return name in self._paths

    def __len__(self) -> int:
        return len(self._paths)

    def new_folder(self) -> str:
        return f"{self.root}/load-{uuid.uuid4().hex[:12]}"

    def finish(self, name: str, path: str) -> None:
        """Show what the load ``name`` wrote to ``path`` to all readers."""
        entry = self.spark.createDataFrame([(len(self), name, path)], _ENTRY)
        entry.coalesce(1).write.mode("append").json(f"{self.root}/_loads")
        self._paths[name] = path

    def table(self, name: str, also: str | None = None) -> DataFrame | None:
        """All finished parts of the table ``name``, and that of the unfinished load at
        ``also``; None if there is none."""
        paths = [f"{path}/{name}" for path in [*self._paths.values(), *([also] if also else [])]]
        return self.spark.read.parquet(*paths) if paths else None

    def last(self, name: str) -> DataFrame | None:
        """The part that the last load wrote."""
        paths = list(self._paths.values())
        return self.spark.read.parquet(f"{paths[-1]}/{name}") if paths else None
