"""Declared schemas of the raw inputs and of the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

STAGING = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("purchase_date", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("item_price", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("profit", T.DoubleType()),
    T.StructField("category", T.StringType()),
    T.StructField("ship_city", T.StringType()),
    T.StructField("ship_state", T.StringType()),
    T.StructField("processed", T.BooleanType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

# The ten fields of a flat sales line, as exported by the shop system.
SALES_FIELDS = ["purchase_date", "customer_id", "title", "quantity", "item_price",
                "total_amount", "profit", "category", "ship_city", "ship_state"]

TITLE_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("query_title", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

VOLUME_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("query", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

VOLUME_CACHE = T.StructType([
    T.StructField("cache_key", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("ratings_count", T.IntegerType()),
    T.StructField("page_count", T.IntegerType()),
    T.StructField("categories", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("cached_at", T.TimestampNTZType()),
])

PROFIT_RANGES = T.StructType([
    T.StructField("profit_range_id", T.LongType()),
    T.StructField("range_name", T.StringType()),
    T.StructField("min_profit", T.DecimalType(10, 2)),
    T.StructField("max_profit", T.DecimalType(10, 2)),
    T.StructField("description", T.StringType()),
])

INPUT_TABLES = {
    "staging_oltp": STAGING,
    "ol_replies": TITLE_REPLIES,
    "gb_replies": VOLUME_REPLIES,
    "gb_cache": VOLUME_CACHE,
    "profit_ranges": PROFIT_RANGES,
}

# Title-search reply body: only the fields the lookup columns use.
TITLE_SEARCH_BODY = T.StructType([
    T.StructField("numFound", T.LongType()),
    T.StructField("docs", T.ArrayType(T.StructType([
        T.StructField("title", T.StringType()),
        T.StructField("author_name", T.ArrayType(T.StringType())),
        T.StructField("first_publish_year", T.IntegerType()),
        T.StructField("isbn", T.ArrayType(T.StringType())),
        T.StructField("publisher", T.ArrayType(T.StringType())),
        T.StructField("language", T.ArrayType(T.StringType())),
        T.StructField("number_of_pages_median", T.IntegerType()),
        T.StructField("subject", T.ArrayType(T.StringType())),
        T.StructField("edition_count", T.IntegerType()),
        T.StructField("has_fulltext", T.BooleanType()),
        T.StructField("key", T.StringType()),
    ]))),
])

# Volume-search reply body: the first item's rating, pages and description.
VOLUME_SEARCH_BODY = T.StructType([
    T.StructField("totalItems", T.LongType()),
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("volumeInfo", T.StructType([
            T.StructField("averageRating", T.DoubleType()),
            T.StructField("ratingsCount", T.IntegerType()),
            T.StructField("pageCount", T.IntegerType()),
            T.StructField("categories", T.ArrayType(T.StringType())),
            T.StructField("description", T.StringType()),
        ])),
    ]))),
])
