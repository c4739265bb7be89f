"""The corpus operators over the ``documents`` and ``pages`` tables."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.llm.boilerplate import drop_site_boilerplate, host, html_lines
from shelfmart.llm.exact_dedup import find_copies
from shelfmart.llm.jaccard import jaccard_groups
from shelfmart.llm.languages import language_mix, learn_profiles
from shelfmart.llm.licences import scan_licences
from shelfmart.llm.manifest import follow, merkle_proofs, record_hash
from shelfmart.llm.mixing import mix_sources
from shelfmart.llm.packing import pack_documents
from shelfmart.llm.repeats import drop_repeats
from shelfmart.llm.search import search
from shelfmart.llm.sharding import assign_shards
from shelfmart.llm.term_scan import scan_search
from shelfmart.llm.warc import mark_revisits, normalise_archives, read_archives, write_archives
from shelfmart.session import new_run_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SHARDS = 24

# One in so many documents is kept out of training, and one in so many is a query.
HELD_OUT = 5
QUERY_EVERY = 20


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, and its shard once one more is in use."""
    text = F.coalesce("text", F.lit(""))
    docs = documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(docs, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in sequences of at most 4096."""
    pieces = pack_documents(documents(spark, data_dir), "doc_id", "text", tokenizer_path(), END_OF_DOCUMENT)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of all sources takes from each document."""
    mixed = mix_sources(documents(spark, data_dir), "doc_id", "text", "source")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"),
                        "source", "times")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that links of 80% shingle similarity connect."""
    return jaccard_groups(documents(spark, data_dir), "doc_id", "text")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with equal texts, and which one of them stays."""
    return find_copies(documents(spark, data_dir), "doc_id", "text")


def related_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents most like every twentieth document, by BM25."""
    docs = documents(spark, data_dir)
    return search(docs, docs.where(F.col("doc_id") % QUERY_EVERY == 0), "doc_id", "text")


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's text lines, apart from those that its site repeats."""
    rows = pages(spark, data_dir).select("page_id", host(F.col("url")).alias("host"), html_lines(F.col("html")).alias("lines"))
    return drop_site_boilerplate(rows, "page_id", "host", "lines")


def held_out(doc_id: str = "doc_id"):
    return F.crc32(F.col(doc_id).cast("string")) % HELD_OUT == 0


def document_language_profiles(docs: DataFrame):
    """Language profiles from the labelled documents that aren't held out."""
    return learn_profiles(docs.where(~held_out()), "text", "lang", "doc_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The languages of every document, learned from the labels of four in five."""
    docs = documents(spark, data_dir)
    found = language_mix(docs, "text", document_language_profiles(docs))
    return docs.select("doc_id", held_out().alias("held_out"), found.alias("found")).select("doc_id", "held_out", "found.*")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document contains or names."""
    return scan_licences(documents(spark, data_dir), "doc_id", "text")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web archives, made seekable and read back."""
    received, seekable = new_run_dir(spark, "warc-received"), new_run_dir(spark, "warc")
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    archives = write_archives(mark_revisits(pages(spark, data_dir), "page_id", "url", "html"), received, now)
    records = read_archives(normalise_archives(archives, received, seekable), seekable)
    return records.select(F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast("long").alias("refers_to"), F.col("uri").alias("url"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 35 words that occur more than once."""
    return drop_repeats(documents(spark, data_dir), "doc_id", "text").select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


# One in so many documents is checked with a changed value.
CHANGED_EVERY = 7


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A proof for every document that it belongs to the dataset, and its check against a
    copy in which some documents have changed."""
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = F.crc32(F.col("doc_id").cast("string")) % CHANGED_EVERY == 0
    count = F.when(changed, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    leaves = documents(spark, data_dir).select(
        "doc_id", "lang", record_hash(*fields).alias("leaf"),
        record_hash(*[count if c == "n_chars" else c for c in fields]).alias("copy"))
    proofs = merkle_proofs(leaves, "doc_id", "lang", "leaf")
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    return proofs.select(
        "row.doc_id", "row.leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        follow(F.col("row.copy"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that share most with each benchmark item."""
    return scan_search(documents(spark, data_dir), "doc_id", "text", benchmark(spark, data_dir), "item_id", "text")
