"""Title and volume lookups as Spark jobs over a table of distinct keys.

Keys are the stripped titles; each distinct key is requested once however
many sales lines hold it, and results are joined back to the lines.  Reply
bodies are parsed with ``from_json`` into column expressions, never in
Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.text import null_if_unknown, title_key
from shelfmart.schemas import TITLE_SEARCH_BODY, VOLUME_SEARCH_BODY

# Lookup-column values for a title the service did not find.
TITLE_NO_HIT = {
    "api_found": False, "api_title": "Unknown", "api_author": "Unknown Author",
    "api_authors_all": "Unknown Author", "api_first_publish_year": 2020, "api_isbn": "0",
    "api_isbn_all": "0", "api_publisher": "Unknown Publisher",
    "api_publishers_all": "Unknown Publisher", "api_language": "en",
    "api_number_of_pages": 200, "api_subject": "General", "api_edition_count": 1,
    "api_has_fulltext": False, "api_search_url": "https://openlibrary.org/",
}
TITLE_COLUMN_TYPES = {
    "api_found": "boolean", "api_title": "string", "api_author": "string",
    "api_authors_all": "string", "api_first_publish_year": "int", "api_isbn": "string",
    "api_isbn_all": "string", "api_publisher": "string", "api_publishers_all": "string",
    "api_language": "string", "api_number_of_pages": "int", "api_subject": "string",
    "api_edition_count": "int", "api_has_fulltext": "boolean", "api_search_url": "string",
}
# Volume-lookup values for a title without a usable answer.
VOLUME_NO_HIT = {"google_rating": 0.0, "google_ratings_count": 0, "google_page_count": 0,
                 "google_categories": "Unknown", "google_description": ""}
VOLUME_COLUMN_TYPES = {"google_rating": "double", "google_ratings_count": "int",
                       "google_page_count": "int", "google_categories": "string",
                       "google_description": "string"}
OPEN_LIBRARY_SITE = "https://openlibrary.org"


def lookup_keys(lines: DataFrame, title_col: str = "title") -> DataFrame:
    """Distinct lookup keys with the number of lines holding each.  The count
    is a partial aggregation, so a best-selling title costs no more than any
    other key."""
    return (lines.select(title_key(title_col).alias("lookup_key"))
                 .where(F.col("lookup_key").isNotNull())
                 .groupBy("lookup_key").agg(F.count(F.lit(1)).alias("lines")))


def sample_keys(keys: DataFrame, n: int | None, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, count)`` distinct keys, or all keys when ``n`` is
    unset or 0.  The draw orders keys by a seeded hash, so it does not depend
    on partitioning; ``orderBy().limit()`` runs as a distributed top-k."""
    if not n:
        return keys.select("lookup_key")
    order = F.xxhash64(F.lit(seed), F.col("lookup_key"))
    return keys.select("lookup_key").orderBy(order, "lookup_key").limit(n)


def _present(arr: Column) -> Column:
    return F.coalesce(F.size(arr) > 0, F.lit(False))


def _joined(arr: Column, n: int | None = None) -> Column:
    picked = F.slice(arr, 1, n) if n else arr
    return F.array_join(picked, ", ")


def docs_found(body: Column) -> Column:
    """True when a title-search body holds at least one document."""
    return _present(F.from_json(body, TITLE_SEARCH_BODY)["docs"])


def title_columns(body: Column, found: Column | None = None) -> dict[str, Column]:
    """The fifteen lookup columns from a title-search reply body.

    The first document is the hit.  An absent, null or empty-list field takes
    the hit default; no hit (no documents, or a body that is not JSON) takes
    :data:`TITLE_NO_HIT`.  ``found`` can force a no-hit (for failed lookups).
    """
    parsed = F.from_json(body, TITLE_SEARCH_BODY)
    hit = _present(parsed["docs"])
    if found is not None:
        hit = hit & F.coalesce(found, F.lit(False))
    doc = F.get(parsed["docs"], 0)

    def first(field: str, default) -> Column:
        return F.coalesce(F.get(doc[field], 0), F.lit(default))

    def listed(field: str, n: int | None, default: str) -> Column:
        return F.when(_present(doc[field]), _joined(doc[field], n)).otherwise(F.lit(default))

    key = doc["key"]
    hit_values = {
        "api_found": F.lit(True),
        "api_title": F.coalesce(doc["title"], F.lit("Unknown")),
        "api_author": first("author_name", "Unknown Author"),
        "api_authors_all": listed("author_name", None, "Unknown"),
        "api_first_publish_year": F.coalesce(doc["first_publish_year"], F.lit(2020)),
        "api_isbn": first("isbn", "0"),
        "api_isbn_all": listed("isbn", 3, "0"),
        "api_publisher": first("publisher", "Unknown"),
        "api_publishers_all": listed("publisher", 3, "Unknown"),
        "api_language": first("language", "en"),
        "api_number_of_pages": F.coalesce(doc["number_of_pages_median"], F.lit(200)),
        "api_subject": listed("subject", 5, "General"),
        "api_edition_count": F.coalesce(doc["edition_count"], F.lit(1)),
        "api_has_fulltext": F.coalesce(doc["has_fulltext"], F.lit(False)),
        "api_search_url": F.when(F.coalesce(key != "", F.lit(False)),
                                 F.concat(F.lit(OPEN_LIBRARY_SITE), key))
                           .otherwise(F.lit(OPEN_LIBRARY_SITE + "/")),
    }
    return {c: F.when(hit, v).otherwise(F.lit(TITLE_NO_HIT[c])).cast(TITLE_COLUMN_TYPES[c])
            for c, v in hit_values.items()}


def title_no_hit_columns() -> dict[str, Column]:
    return {c: F.lit(v).cast(TITLE_COLUMN_TYPES[c]) for c, v in TITLE_NO_HIT.items()}


def parse_title_replies(replies: DataFrame) -> DataFrame:
    """Lookup columns of every ``ok`` title-search reply."""
    ok = replies.where(F.col("status") == "ok")
    return ok.select("reply_id", *[c.alias(n) for n, c in title_columns(F.col("body")).items()])


def fetch_titles(keys: DataFrame, transport, store_dir: str, max_attempts: int = 3) -> DataFrame:
    """Look up each key with up to ``max_attempts`` attempts.

    An ``ok`` reply ends a key's lookup; ``timeout`` and ``error`` lead to the
    next attempt (the transport sees the previous status, so a live one can
    wait after a timeout).  Every round of replies is written to ``store_dir`` before
    it is read, so later stages (and retried tasks) reuse the stored replies
    instead of asking again.  Returns one row per key: ``attempts``,
    ``outcome`` (``hit``, ``miss`` or ``failed``) and the final ``ok`` body.
    """
    spark = keys.sparkSession
    pending = keys.select("lookup_key")
    rounds = []
    for attempt in range(1, max_attempts + 1):
        asked = transport.request(pending.withColumn("attempt", F.lit(attempt)),
                                  "lookup_key", "attempt").drop("previous_status")
        path = f"{store_dir}/round-{attempt}"
        asked.select("lookup_key", "attempt", "status", "http_status", "body") \
            .write.parquet(path)
        stored = spark.read.parquet(path)
        rounds.append(stored)
        pending = stored.where(F.col("status") != "ok") \
            .select("lookup_key", F.col("status").alias("previous_status"))
        if pending.isEmpty():
            break
    replies = rounds[0]
    for r in rounds[1:]:
        replies = replies.unionByName(r)
    last = (replies.groupBy("lookup_key")
                   .agg(F.max_by(F.struct("attempt", "status", "body"), "attempt").alias("_l"))
                   .select("lookup_key", "_l.attempt", "_l.status", "_l.body"))
    ok = F.col("status") == "ok"
    return last.select(
        "lookup_key",
        F.col("attempt").cast("int").alias("attempts"),
        F.when(ok & docs_found(F.col("body")), "hit").when(ok, "miss").otherwise("failed")
         .alias("outcome"),
        F.when(ok, F.col("body")).alias("body"))


def title_results(fetched: DataFrame) -> DataFrame:
    """Per key, the lookup columns of a ``hit`` and no-hit values otherwise."""
    cols = title_columns(F.col("body"), F.col("outcome") == "hit")
    return fetched.select("lookup_key", *[c.alias(n) for n, c in cols.items()])


def attach_title_results(lines: DataFrame, results: DataFrame,
                         title_col: str = "title") -> DataFrame:
    """Every line with the lookup columns of its stripped title; lines whose
    key is a placeholder or was not looked up get no-hit values.  The row
    count never changes: ``results`` has one row per key."""
    if title_col not in lines.columns:
        return lines
    # Lookup columns already on the input keep their names; new ones that
    # clash get the suffix ``_api_dup``.
    names = {c: (f"{c}_api_dup" if c in lines.columns else c) for c in TITLE_NO_HIT}
    keyed = lines.withColumn("_key", title_key(title_col))
    r = results.select(F.col("lookup_key").alias("_key"),
                       *[F.col(c).alias(n) for c, n in names.items()])
    found = names["api_found"]
    joined = keyed.join(r, "_key", "left").withColumn("_matched", F.col(found).isNotNull())
    defaults = title_no_hit_columns()
    return joined.withColumns({names[c]: F.when(F.col("_matched"), F.col(names[c])).otherwise(d)
                               for c, d in defaults.items()}).drop("_key", "_matched")


def cache_misses(keys: DataFrame, cache: DataFrame, titles: DataFrame) -> DataFrame:
    """Keys without a cache entry (exact, case-sensitive), with the ISBN and
    author to search by, taken from the title lookup results."""
    missing = keys.select("lookup_key").join(
        cache.select(F.col("cache_key").alias("lookup_key")), "lookup_key", "left_anti")
    isbn = null_if_unknown(F.regexp_replace(F.col("api_isbn"), "-", ""), ("0", "nan", "unknown"))
    author = null_if_unknown(F.col("api_author"), ("nan", "unknown", "unknown author"))
    return (missing.join(titles.select("lookup_key", "api_isbn", "api_author"), "lookup_key", "left")
                   .select("lookup_key", isbn.alias("isbn"), author.alias("author")))


def items_found(body: Column) -> Column:
    return _present(F.from_json(body, VOLUME_SEARCH_BODY)["items"])


def fetch_cascade(misses: DataFrame, transport, store_dir: str) -> DataFrame:
    """Search each miss by ISBN, then by title (and author) when the ISBN
    step was skipped, failed or found nothing.  One request per step; each
    step's replies are written before use.  Returns ``requests``,
    ``outcome`` (``hit``, ``miss`` or ``error``) and the hit ``body``."""
    spark = misses.sparkSession
    by_isbn = misses.where(F.col("isbn").isNotNull()) \
        .select("lookup_key", F.concat(F.lit("isbn:"), F.col("isbn")).alias("query"))
    path1 = f"{store_dir}/step-1"
    transport.request(by_isbn, "query").select("lookup_key", "query", "status", "body") \
        .write.parquet(path1)
    step1 = spark.read.parquet(path1).withColumn(
        "_hit", (F.col("status") == "ok") & items_found(F.col("body")))
    done = step1.where("_hit").select("lookup_key")
    title_query = F.concat(F.lit("intitle:"), F.col("lookup_key"),
                           F.when(F.col("author").isNotNull(),
                                  F.concat(F.lit("+inauthor:"), F.col("author"))).otherwise(F.lit("")))
    by_title = misses.join(done, "lookup_key", "left_anti") \
        .select("lookup_key", title_query.alias("query"))
    path2 = f"{store_dir}/step-2"
    transport.request(by_title, "query").select("lookup_key", "query", "status", "body") \
        .write.parquet(path2)
    step2 = spark.read.parquet(path2).withColumn(
        "_hit", (F.col("status") == "ok") & items_found(F.col("body")))
    s1 = step1.select("lookup_key", F.col("status").alias("s1"), F.col("_hit").alias("h1"),
                      F.col("body").alias("b1"))
    s2 = step2.select("lookup_key", F.col("status").alias("s2"), F.col("_hit").alias("h2"),
                      F.col("body").alias("b2"))
    # Merged, as broadcasts would send the bodies of every batch of keys through Spark's driver.
    both = misses.select("lookup_key").join(s1.hint("merge"), "lookup_key", "left").join(s2.hint("merge"), "lookup_key", "left")
    sent1, sent2 = F.col("s1").isNotNull(), F.col("s2").isNotNull()
    all_ok = (~sent1 | (F.col("s1") == "ok")) & (~sent2 | (F.col("s2") == "ok"))
    hit1, hit2 = F.coalesce("h1", F.lit(False)), F.coalesce("h2", F.lit(False))
    return both.select(
        "lookup_key",
        (sent1.cast("int") + sent2.cast("int")).alias("requests"),
        F.when(hit1 | hit2, "hit").when(all_ok, "miss").otherwise("error").alias("outcome"),
        F.when(hit1, F.col("b1")).when(hit2, F.col("b2")).alias("body"))


def volume_columns(body: Column) -> dict[str, Column]:
    """The five volume columns from a volume-search body: the first item's
    rating, ratings count, pages, categories and description."""
    parsed = F.from_json(body, VOLUME_SEARCH_BODY)
    hit = _present(parsed["items"])
    info = F.get(parsed["items"], 0)["volumeInfo"]
    cats = info["categories"]
    values = {
        "google_rating": F.coalesce(info["averageRating"], F.lit(0.0)),
        "google_ratings_count": F.coalesce(info["ratingsCount"], F.lit(0)),
        "google_page_count": F.coalesce(info["pageCount"], F.lit(0)),
        "google_categories": F.when(cats.isNull(), F.lit("Unknown")).otherwise(_joined(cats)),
        "google_description": F.coalesce(info["description"], F.lit("")),
    }
    return {"found": hit, **{c: F.when(hit, v).otherwise(F.lit(VOLUME_NO_HIT[c]))
                             .cast(VOLUME_COLUMN_TYPES[c]) for c, v in values.items()}}


def parse_volume_replies(replies: DataFrame) -> DataFrame:
    ok = replies.where(F.col("status") == "ok")
    return ok.select("reply_id", *[c.alias(n) for n, c in volume_columns(F.col("body")).items()])


def new_cache_entries(cascade: DataFrame, cached_at: Column | None = None) -> DataFrame:
    """Cache rows for definite answers: parsed values of a hit, defaults of a
    miss.  Errors are left out so a later run asks again."""
    cols = volume_columns(F.col("body"))
    definite = cascade.where(F.col("outcome").isin("hit", "miss"))
    return definite.select(
        F.col("lookup_key").alias("cache_key"),
        cols["google_rating"].alias("rating"),
        cols["google_ratings_count"].alias("ratings_count"),
        cols["google_page_count"].alias("page_count"),
        cols["google_categories"].alias("categories"),
        cols["google_description"].alias("description"),
        (cached_at if cached_at is not None else F.localtimestamp()).alias("cached_at"))


def attach_volume_results(lines: DataFrame, cache: DataFrame, title_col: str = "title") -> DataFrame:
    """Every line with the cached volume values of its stripped title (nulls
    as stored); keys without an entry and placeholder titles get defaults."""
    keyed = lines.withColumn("_key", title_key(title_col))
    c = cache.select(F.col("cache_key").alias("_key"), F.lit(True).alias("_matched"),
                     F.col("rating").alias("google_rating"),
                     F.col("ratings_count").alias("google_ratings_count"),
                     F.col("page_count").alias("google_page_count"),
                     F.col("categories").alias("google_categories"),
                     F.col("description").alias("google_description"))
    joined = keyed.join(c, "_key", "left")
    return joined.withColumns({
        k: F.when(F.col("_matched"), F.col(k)).otherwise(F.lit(v).cast(VOLUME_COLUMN_TYPES[k]))
        for k, v in VOLUME_NO_HIT.items()}).drop("_key", "_matched")


def percent(part: Column, whole: Column, places: int) -> Column:
    """``part / whole * 100`` rounded half up in decimals; null when whole is 0."""
    exact = F.try_divide(part.cast("decimal(38,0)") * F.lit(100), whole.cast("decimal(38,0)"))
    return F.round(exact, places).cast("double")


def enrichment_summary(enriched: DataFrame) -> DataFrame:
    """Rows, columns, found rows and found percent of a title-lookup output."""
    n_cols = len(enriched.columns)
    agg = enriched.agg(F.count(F.lit(1)).alias("total_rows"),
                       F.count_if(F.col("api_found")).alias("found_rows"))
    return agg.select("total_rows", F.lit(n_cols).alias("total_columns"), "found_rows",
                      F.coalesce(percent(F.col("found_rows"), F.col("total_rows"), 2),
                                 F.lit(0.0)).alias("found_percent"))


def enrichment_coverage(enriched: DataFrame) -> DataFrame:
    """Sales rows with a rating, a page count and a description."""
    agg = enriched.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("google_rating") > 0).alias("rated_rows"),
        F.count_if(F.col("google_page_count") > 0).alias("paged_rows"),
        F.count_if(F.coalesce(F.col("google_description") != "", F.lit(False))).alias("described_rows"))
    total = F.col("total_rows")
    return agg.select("total_rows", "rated_rows",
                      percent(F.col("rated_rows"), total, 1).alias("rated_percent"),
                      "paged_rows", percent(F.col("paged_rows"), total, 1).alias("paged_percent"),
                      "described_rows")


def enrich_titles(lines: DataFrame, transport, store_dir: str, title_col: str = "title",
                  sample_size: int | None = None, seed: int = 42,
                  max_attempts: int = 3) -> DataFrame:
    """The whole title lookup in one call: distinct keys (optionally a
    seeded sample of ``sample_size`` keys for a trial run), fetched once each,
    results joined back to every line with no-hit values for the rest."""
    if title_col not in lines.columns:
        return lines
    keys = sample_keys(lookup_keys(lines, title_col), sample_size, seed)
    fetched = fetch_titles(keys, transport, store_dir, max_attempts)
    return attach_title_results(lines, title_results(fetched), title_col)
