"""From raw documents to packed training sequences.

Each stage works on all rows that the one before kept, and is written before the
next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.llm import queries
from shelfmart.llm.exact_dedup import find_copies
from shelfmart.llm.jaccard import jaccard_groups
from shelfmart.llm.languages import UNDETERMINED, language_mix
from shelfmart.llm.mixing import mix_sources
from shelfmart.llm.packing import pack_documents
from shelfmart.session import materialize


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row in ``_row``, written so that every reader sees the same."""
    return materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")


def _keyed(rows: DataFrame) -> DataFrame:
    """The numbered ``rows`` with a unique ``_key``, in the order of their ids, null last."""
    return rows.select("text", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row").alias("_key"))


def _only(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """The numbered ``rows`` whose ``_key`` is in ``kept``."""
    return rows.join(kept.select("_key._row"), "_row", "left_semi").drop("_row")


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text in any language.

    Without labelled documents to learn from, those without a letter."""
    profiles = queries.document_language_profiles(docs)
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_mix(docs, "text", profiles)
    return docs.where(found["lang_pred"] != UNDETERMINED)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of the documents with equal texts."""
    rows = _numbered(docs)
    return _only(rows, find_copies(_keyed(rows), "_key", "text").where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of similar ones."""
    rows = _numbered(docs)
    return _only(rows, jaccard_groups(_keyed(rows), "_key", "text").where("_key = component_id"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of the words."""
    rows = _numbered(docs)
    times = (mix_sources(rows, "_row", "text", "source", draw_col="doc_id").where("times > 0")
             .select("_row", F.col("times").alias("_times")))
    return (rows.join(times, "_row")
                .select(*docs.columns, F.explode(F.sequence(F.lit(1), "_times")).alias("_turn")).drop("_turn"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents into sequences of at most 4096 tokens."""
    return pack_documents(docs, "doc_id", "text", queries.tokenizer_path(), queries.END_OF_DOCUMENT)


STAGES = [
    ("languages", keep_languages),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("sequences", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir``."""
    docs = queries.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
