"""Lookup jobs: title search (with retries) and volume search (with a cache).

The recorded replies of both services drive the jobs here; a live service
plugs in through :class:`shelfmart.operators.transports.LiveTransport`.
Every distinct key is requested once, replies are stored before use, and
the results are joined back to all sales lines.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmart.operators import enrichment as enr
from shelfmart.operators.transports import RecordedTitleSearch, RecordedVolumeSearch
from shelfmart.plans import common
from shelfmart.session import materialize, new_run_dir
from shelfmart.sources import tables
from shelfmart.sources.csv_files import write_csv
from shelfmart.sources.legacy_cache import path_exists

TITLE_COLUMNS = list(enr.TITLE_COLUMN_TYPES)
VOLUME_COLUMNS = list(enr.VOLUME_COLUMN_TYPES)
CACHE_COLUMNS = ["cache_key", "rating", "ratings_count", "page_count", "categories", "description"]

# Expected rows in SQL (DuckDB): the lookup keys of the staging titles.
LOOKUP_KEYS_SQL = r"""
WITH k AS (
  SELECT regexp_replace(title, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS lookup_key
  FROM staging_oltp)
SELECT lookup_key, count(*) AS lines FROM k
WHERE lookup_key IS NOT NULL AND lookup_key <> '' AND lower(lookup_key) <> 'nan'
GROUP BY lookup_key"""

# Replayed title lookups: the attempt chain of every key, in SQL.
FETCH_TITLES_SQL = LOOKUP_KEYS_SQL.replace("SELECT lookup_key, count(*) AS lines FROM k", """,
keys AS (SELECT DISTINCT lookup_key FROM k""").replace("GROUP BY lookup_key", "") + """),
r AS (SELECT query_title, attempt, arg_min(status, reply_id) AS status, arg_min(body, reply_id) AS body
      FROM ol_replies GROUP BY query_title, attempt),
chain AS (
  SELECT keys.lookup_key, r1.status s1, r1.body b1, r2.status s2, r2.body b2, r3.status s3, r3.body b3
  FROM keys
  LEFT JOIN r r1 ON r1.query_title = keys.lookup_key AND r1.attempt = 1
  LEFT JOIN r r2 ON r2.query_title = keys.lookup_key AND r2.attempt = 2
  LEFT JOIN r r3 ON r3.query_title = keys.lookup_key AND r3.attempt = 3),
last AS (
  SELECT lookup_key,
         CASE WHEN s1 = 'ok' THEN 1 WHEN s2 = 'ok' THEN 2 ELSE 3 END AS attempts,
         CASE WHEN s1 = 'ok' THEN b1 WHEN s2 = 'ok' THEN b2 WHEN s3 = 'ok' THEN b3 END AS body,
         (s1 = 'ok' OR s2 = 'ok' OR s3 = 'ok') AS ok
  FROM chain)
SELECT lookup_key, attempts,
       CASE WHEN coalesce(ok, false) AND json_valid(body)
                 AND coalesce(json_array_length(json_extract(body, '$.docs')), 0) > 0 THEN 'hit'
            WHEN coalesce(ok, false) THEN 'miss' ELSE 'failed' END AS outcome,
       CASE WHEN coalesce(ok, false) THEN body END AS body
FROM last"""


def _stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.staging(spark, data_dir)


def title_lookup_run(spark: SparkSession, data_dir: str) -> str:
    """Fetch every lookup key of the staging titles once (replayed replies)
    and store the fetch outcome and the per-key lookup columns."""
    def build():
        run = new_run_dir(spark, "title-lookup")
        keys = enr.lookup_keys(_stage(spark, data_dir))
        transport = RecordedTitleSearch(tables.title_replies(spark, data_dir))
        fetched = enr.fetch_titles(keys, transport, f"{run}/replies")
        fetched.write.parquet(f"{run}/fetched")
        results = enr.title_results(spark.read.parquet(f"{run}/fetched"))
        results.write.parquet(f"{run}/results")
        return run

    return common.remember(spark, data_dir, "title-lookup", build)


def title_lookup_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per lookup key with the fifteen lookup columns."""
    return spark.read.parquet(f"{title_lookup_run(spark, data_dir)}/results")


def lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return enr.lookup_keys(_stage(spark, data_dir))


def sample_lookup_keys(spark: SparkSession, data_dir: str, n: int | None = 50,
                       seed: int = 42) -> DataFrame:
    return enr.sample_keys(enr.lookup_keys(_stage(spark, data_dir)), n, seed)


def fetch_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{title_lookup_run(spark, data_dir)}/fetched")


def parse_open_library(spark: SparkSession, data_dir: str) -> DataFrame:
    return enr.parse_title_replies(tables.title_replies(spark, data_dir))


def open_library_run(spark: SparkSession, data_dir: str) -> str:
    """Enrich every staging line and write the 28-column set as header CSV
    (for the loader) and as Parquet (for later jobs)."""
    def build():
        run = new_run_dir(spark, "title-enriched")
        enriched = enr.attach_title_results(_stage(spark, data_dir),
                                            title_lookup_results(spark, data_dir))
        enriched.write.parquet(f"{run}/parquet")
        write_csv(spark.read.parquet(f"{run}/parquet"), f"{run}/csv")
        return run

    return common.remember(spark, data_dir, "title-enriched", build)


def open_library_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staging line with the fifteen lookup columns of its title."""
    run = open_library_run(spark, data_dir)
    return spark.read.parquet(f"{run}/parquet").select("id", "title", *TITLE_COLUMNS)


def enriched_book_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The book dimension loaded with the title-lookup results."""
    books = common.enriched_books(spark, data_dir)
    return books.select("book_id", "title", "api_found", "api_author", "api_first_publish_year",
                        "api_isbn", "api_publisher", "api_number_of_pages")


def enrichment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    run = open_library_run(spark, data_dir)
    return enr.enrichment_summary(spark.read.parquet(f"{run}/parquet"))


def cache_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = enr.lookup_keys(_stage(spark, data_dir))
    return enr.cache_misses(keys, tables.volume_cache(spark, data_dir),
                            title_lookup_results(spark, data_dir))


def answer_titles(keys: DataFrame, transport, store: str) -> DataFrame:
    """The fifteen lookup columns of every key, asking only for keys that ``store`` lacks.

    ``store`` names a table of answers that outlives the run.  Definite answers, hits and
    misses, are added to it; a failed lookup gets no-hit values now and is asked for again next time.
    """
    spark = keys.sparkSession
    run = new_run_dir(spark, "title-answers")
    answer = T.StructType([T.StructField("lookup_key", T.StringType()), T.StructField("attempts", T.IntegerType()),
                           T.StructField("outcome", T.StringType()), T.StructField("body", T.StringType())])
    if not path_exists(spark, f"{store}/_SUCCESS"):
        spark.createDataFrame([], answer).write.mode("append").parquet(store)
    stored = spark.read.schema(answer).parquet(store)
    missing = materialize(keys.select("lookup_key").join(stored, "lookup_key", "left_anti"), "title-misses")
    if missing.isEmpty():
        return title_answers(keys, stored)
    enr.fetch_titles(missing, transport, f"{run}/replies").write.parquet(f"{run}/fetched")
    fetched = spark.read.schema(answer).parquet(f"{run}/fetched")
    fetched.where("outcome <> 'failed'").write.mode("append").parquet(store)
    return title_answers(keys, spark.read.schema(answer).parquet(store).union(fetched.where("outcome = 'failed'")))


def title_answers(keys: DataFrame, answers: DataFrame) -> DataFrame:
    """The lookup columns of the ``answers`` to ``keys``, written once."""
    return materialize(enr.title_results(answers.join(keys.select("lookup_key"), "lookup_key", "left_semi")), "title-results")


def answer_volumes(keys: DataFrame, titles: DataFrame, transport, cache: str, run: str, batch_keys: int = 50_000) -> None:
    """Ask for every key that the volume cache at ``cache`` lacks, and add the definite answers to it.

    Missing titles are written once, divided into batches of about ``batch_keys``.  Each
    batch reads its own titles only and appends its answers before the next one starts, so
    that a run after a stop asks for the rest.  Replies and outcomes go below ``run``.
    """
    spark = keys.sparkSession
    misses = materialize(enr.cache_misses(keys, spark.read.parquet(cache), titles), "volume-misses")
    batches = max(1, math.ceil(misses.count() / batch_keys))
    (misses.withColumn("batch", F.pmod(F.xxhash64("lookup_key"), F.lit(batches)).cast("int"))
           .write.partitionBy("batch").parquet(f"{run}/misses"))
    with_batch = T.StructType([*misses.schema.fields, T.StructField("batch", T.IntegerType())])
    stored_misses = spark.read.schema(with_batch).parquet(f"{run}/misses")
    for b in range(batches):
        part = stored_misses.where(F.col("batch") == b).drop("batch")
        cascade = enr.fetch_cascade(part, transport, f"{run}/replies/batch={b}")
        cascade.write.parquet(f"{run}/cascade/batch={b}")
        stored = spark.read.parquet(f"{run}/cascade/batch={b}")
        enr.new_cache_entries(stored).write.mode("append").parquet(cache)


def open_volume_cache(spark: SparkSession, data_dir: str, cache: str) -> None:
    """Start the cache at ``cache`` with the earlier lookups in ``data_dir``, unless it exists."""
    if not path_exists(spark, f"{cache}/_SUCCESS"):
        tables.volume_cache(spark, data_dir).write.mode("append").parquet(cache)


def volume_lookup_run(spark: SparkSession, data_dir: str, batch_keys: int = 50_000,
                      cache_path: str | None = None) -> tuple[str, str]:
    """Bring the volume cache up to date for all staging titles.

    ``cache_path`` names a cache that outlives the run; by default the run has its own.
    A new cache starts with the earlier lookups in ``data_dir``, or empty if there are
    none.  Returns the run's folder and the cache's.
    """
    def build():
        run = new_run_dir(spark, "volume-lookup")
        cache = cache_path or f"{run}/cache"
        open_volume_cache(spark, data_dir, cache)
        answer_volumes(enr.lookup_keys(_stage(spark, data_dir)), title_lookup_results(spark, data_dir),
                       RecordedVolumeSearch(tables.volume_replies(spark, data_dir), keep=True), cache, run, batch_keys)
        return run, cache

    return common.remember(spark, data_dir, "volume-lookup", build, batch_keys=batch_keys, cache_path=cache_path)


def fetch_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{volume_lookup_run(spark, data_dir)[0]}/cascade").drop("batch")


def parse_google(spark: SparkSession, data_dir: str) -> DataFrame:
    return enr.parse_volume_replies(tables.volume_replies(spark, data_dir))


def update_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(volume_lookup_run(spark, data_dir)[1]).select(*CACHE_COLUMNS)


def google_books_run(spark: SparkSession, data_dir: str) -> str:
    def build():
        run = new_run_dir(spark, "volume-enriched")
        cache = spark.read.parquet(volume_lookup_run(spark, data_dir)[1])
        enriched = enr.attach_volume_results(_stage(spark, data_dir), cache)
        # Every line repeats its title's description, which zstd packs far better than the default.
        enriched.write.option("compression", "zstd").parquet(f"{run}/parquet")
        write_csv(spark.read.parquet(f"{run}/parquet"), f"{run}/csv")
        return run

    return common.remember(spark, data_dir, "volume-enriched", build)


def google_books_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    run = google_books_run(spark, data_dir)
    return spark.read.parquet(f"{run}/parquet").select("id", "title", *VOLUME_COLUMNS)


def google_enriched_book_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The book dimension, written with the volume-lookup values of each title."""
    books = common.warehouse(spark, data_dir).table("dim_book").select("book_id", "title")
    cache = spark.read.parquet(volume_lookup_run(spark, data_dir)[1])
    return materialize(enr.attach_volume_results(books, cache), "volume-books").select(
        "book_id", "title", "google_rating", "google_page_count", "google_categories")


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    run = google_books_run(spark, data_dir)
    return enr.enrichment_coverage(spark.read.parquet(f"{run}/parquet"))

# Expected rows in SQL (DuckDB): the lookup-run summary over all staging lines.
ENRICHMENT_SUMMARY_SQL = r"""
WITH fetched AS (""" + FETCH_TITLES_SQL + r"""),
lines AS (
  SELECT regexp_replace(title, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS k
  FROM staging_oltp),
c AS (SELECT count(*) AS total_rows, count_if(f.outcome = 'hit') AS found_rows
      FROM lines LEFT JOIN fetched f ON f.lookup_key = lines.k)
SELECT total_rows, 28 AS total_columns, found_rows,
       CASE WHEN total_rows = 0 THEN 0.0
            ELSE ((2 * found_rows * 10000 + total_rows) // (2 * total_rows)) / 100.0 END
         AS found_percent
FROM c"""
