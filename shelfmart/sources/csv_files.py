"""Header CSV that survives a round trip.

Spark's CSV defaults trim values, use a backslash escape and read an empty
string back as null.  These options keep every value: quotes are doubled,
white space is kept, quoted newlines are read with ``multiLine``, an empty
string is written as ``""`` and a null as an empty field.  On reading, the
null marker is set to a NUL character so that only the unquoted empty field
becomes null (a text consisting of exactly one NUL character cannot be told
from null).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}
_READ_NULL = "\u0000"

# A file with quoted newlines is read by one task, so its rows are limited.
FILE_ROWS = 200_000


def write_csv(df: DataFrame, path: str, skip_empty: bool = False) -> bool:
    """Write ``df`` as header CSV files, compressed by gzip, into the new folder ``path``.

    Jobs give every run its own folder, so a rerun replaces what readers see
    without deleting an earlier run's files; an existing folder is an error.
    With ``skip_empty`` an empty frame writes nothing; the return value says
    whether files were written.  The emptiness test reads at most one row.
    """
    if skip_empty and df.isEmpty():
        return False
    df.write.options(**_COMMON).option("compression", "gzip").option("maxRecordsPerFile", FILE_ROWS).csv(path)
    return True


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read header CSV written by :func:`write_csv` with a declared schema."""
    return (spark.read.schema(schema).options(**_COMMON)
            .option("multiLine", "true")
            .option("nullValue", _READ_NULL)
            .option("mode", "FAILFAST")
            .csv(path))


def read_raw_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a header CSV exported by another system, raw header names kept.

    The schema's field names must equal the file's headers; values are typed
    on read and quoted newlines are supported.
    """
    return (spark.read.schema(schema).options(**_COMMON)
            .option("multiLine", "true")
            .option("nullValue", _READ_NULL)
            .option("enforceSchema", "false")
            .csv(path))


def first_existing(spark: SparkSession, paths: list[str]) -> str | None:
    """The first of ``paths`` that exists, or None (for inputs that may sit
    in one of several known places)."""
    from shelfmart.sources.legacy_cache import path_exists
    for p in paths:
        if path_exists(spark, p):
            return p
    return None
