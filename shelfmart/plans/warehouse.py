"""Warehouse loads: full refresh into a new folder, and incremental appends.

Layout of one warehouse version ``<root>/v-<id>/``::

    staged/accepted=true|false   typed lines with rule violations (reasons)
    quarantine                   (id, rule) per broken rule
    dim_date dim_category dim_location dim_book dim_customer dim_profit_range
    fact_sales/purchase_year=... the fact, partitioned by purchase year
    load_log                     staging ids already taken by a load
    load_checks                  the verification row of the load

A full refresh writes a new version folder and only then records it in the
append-only log ``<root>/_published``, so a stopped run leaves the previous
warehouse intact and no earlier files are ever removed.  Dimensions are
written before the fact.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.operators import dimensions as dims
from shelfmart.operators.facts import fact_sales
from shelfmart.operators.quality import fact_problems
from shelfmart.operators.reports import verify_load
from shelfmart.operators.staging import (CALENDAR_END, CALENDAR_START, accepted_lines,
                                         pending_lines, reject_rows, stage_sales)
from shelfmart.sources.published import latest_version, new_version, publish

DIMENSIONS = ["dim_date", "dim_category", "dim_location", "dim_book", "dim_customer",
              "dim_profit_range"]


@dataclass
class Warehouse:
    """Paths of one warehouse version."""

    spark: SparkSession
    path: str
    calendar_start: dt.date = CALENDAR_START
    calendar_end: dt.date = CALENDAR_END
    as_of: dt.datetime | None = None

    def stamp(self) -> dt.datetime:
        return self.as_of or dt.datetime.now().replace(microsecond=0)

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.table_path(name))

    def customers(self) -> DataFrame:
        """The customer dimension with lifetime totals over all loads."""
        return dims.with_lifetime_totals(self.table("dim_customer"), self.table("fact_sales"))

    def accepted(self) -> DataFrame:
        return self.staged(True).drop("reasons")

    def staged(self, accepted: bool) -> DataFrame:
        """Typed lines of this version, accepted or rejected (partition pruned)."""
        return (self.spark.read.parquet(self.table_path("staged"))
                .where(_is_accepted() == accepted).drop("accepted"))


def _is_accepted():
    return F.col("accepted").cast("string") == F.lit("true")


def _write(df: DataFrame, path: str, mode: str = "errorifexists",
           partition_by: str | None = None):
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)


def write_staged(staging: DataFrame, wh: Warehouse) -> None:
    """Type and check every line once; write accepted and rejected lines
    side by side (partitioned by ``accepted``) and the quarantine table."""
    staged = stage_sales(staging, wh.calendar_start, wh.calendar_end)
    _write(staged.withColumn("accepted", F.size("reasons") == 0), wh.table_path("staged"),
           partition_by="accepted")
    _write(reject_rows(wh.staged(False)), wh.table_path("quarantine"))


def run_together(steps: list) -> None:
    """Run independent write steps as concurrent Spark jobs.

    Each step is a small job on its own; submitted together they share the
    cluster's cores instead of leaving them idle one job at a time."""
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        for f in [pool.submit(step) for step in steps]:
            f.result()


def write_dimensions(wh: Warehouse, ranges: DataFrame, lookups: DataFrame | None = None) -> None:
    """Write the six dimensions from the accepted lines, each with its audit
    columns."""
    lines = wh.accepted()
    as_of = wh.stamp()

    def put(name: str, df: DataFrame):
        updated = name in dims.AUDITED_WITH_UPDATE
        return lambda: _write(dims.with_audit_columns(df, as_of, updated), wh.table_path(name))

    run_together([
        put("dim_date", dims.dim_date(wh.spark, wh.calendar_start, wh.calendar_end)),
        put("dim_category", dims.dim_category(lines)),
        put("dim_location", dims.dim_location(lines)),
        put("dim_book", dims.dim_book(lines, lookups)),
        put("dim_customer", dims.dim_customer(lines)),
        put("dim_profit_range", ranges.select("profit_range_id", "range_name", "min_profit",
                                              "max_profit", "description")),
    ])


def write_enriched_books(wh: Warehouse, lookups: DataFrame, path: str) -> DataFrame:
    """Write the book dimension of ``wh``'s accepted lines filled from the
    title lookups.  Book ids depend only on the raw titles, so they equal the
    ids in ``wh``'s own book dimension and its fact."""
    _write(dims.with_audit_columns(dims.dim_book(wh.accepted(), lookups), wh.stamp(), True), path)
    return wh.spark.read.parquet(path)


def write_fact(wh: Warehouse, lines: DataFrame, mode: str = "errorifexists") -> None:
    """Resolve keys of ``lines`` against the written dimensions and write the
    fact partitioned by purchase year."""
    fact = fact_sales(lines, wh.table("dim_book"), wh.table("dim_customer"),
                      wh.table("dim_category"), wh.table("dim_location"),
                      wh.table("dim_profit_range"), wh.calendar_start)
    stamped = dims.with_audit_columns(fact, wh.stamp())
    _write(stamped.withColumn("purchase_year", F.year("purchase_date")),
           wh.table_path("fact_sales"), mode=mode, partition_by="purchase_year")


def fact(wh: Warehouse) -> DataFrame:
    """The fact without its partition column."""
    return wh.table("fact_sales").drop("purchase_year", "created_at")


def check_load(wh: Warehouse) -> DataFrame:
    """Run the load verification, store it, and fail on a broken load."""
    checks = verify_load(fact(wh), wh.table("dim_book"), wh.table("dim_customer"),
                         wh.table("dim_location"), wh.table("dim_date"))
    _write(checks, wh.table_path("load_checks"))
    stored = wh.table("load_checks").first()
    accepted = wh.accepted().count()
    if stored["sales_count"] != accepted or stored["null_total_count"]:
        raise RuntimeError(f"load check failed: {stored.asDict()} for {accepted} accepted lines")
    return wh.table("load_checks")


def check_fact(wh: Warehouse) -> None:
    """Stop with an error if the loaded fact has broken measures, repeated lines or dangling keys."""
    targets = {"book_id": "dim_book", "customer_id": "dim_customer", "category_id": "dim_category",
               "location_id": "dim_location", "date_id": "dim_date"}
    problems = fact_problems(fact(wh), {key: wh.table(name) for key, name in targets.items()}).collect()
    if problems:
        raise RuntimeError("the loaded fact has " + ", ".join(
            f"{p['problem']} {p['column_name']} ({p['rows']} rows)" for p in problems))


def full_refresh(spark: SparkSession, staging: DataFrame, ranges: DataFrame, root: str,
                 lookups: DataFrame | None = None,
                 calendar_start: dt.date = CALENDAR_START,
                 calendar_end: dt.date = CALENDAR_END,
                 check: Callable[[Warehouse], None] | None = None) -> Warehouse:
    """Build a complete warehouse version below ``root`` and publish it.

    ``lookups`` (title-keyed ``api_*`` columns) enriches the book dimension.  ``check`` sees the
    version before it is published and keeps it back by raising an error.
    """
    wh = Warehouse(spark, new_version(root), calendar_start, calendar_end,
                   dt.datetime.now().replace(microsecond=0))
    write_staged(staging, wh)
    write_dimensions(wh, ranges, lookups)
    taken = spark.read.parquet(wh.table_path("staged")).select(F.col("id").alias("source_id"))
    run_together([lambda: write_fact(wh, wh.accepted()),
                  lambda: _write(taken, wh.table_path("load_log"))])
    check_load(wh)
    if check:
        check(wh)
    publish(spark, root, wh.path)
    return wh


def current(spark: SparkSession, root: str) -> Warehouse:
    """The most recently published warehouse version below ``root``."""
    return Warehouse(spark, latest_version(spark, root))


def append_pending(wh: Warehouse, staging: DataFrame) -> DataFrame:
    """Append staged lines that are not processed and not yet taken.

    Steps, each safe to repeat after a stop: (1) pending lines are those
    with ``processed`` not true whose id is not in the load log or the fact;
    (2) their typed rows are written to a batch folder; (3) new members of
    each dimension are appended with ids after the current maximum;
    (4) fact rows are appended; (5) broken rules that the quarantine lacks are
    appended to it; (6) the ids are appended to the load log.
    A rerun finds nothing pending, or only what a stop left, and so never
    doubles rows.  Returns the typed pending rows of this batch.
    """
    spark = wh.spark
    taken = (wh.table("load_log").select("source_id")
             .unionByName(fact(wh).select("source_id")))
    pending = pending_lines(staging, taken)
    batch = f"{wh.path}/batches/b-{uuid.uuid4().hex[:12]}"
    staged = stage_sales(pending, wh.calendar_start, wh.calendar_end) \
        .withColumn("accepted", F.size("reasons") == 0)
    _write(staged, batch, partition_by="accepted")
    batch_rows = spark.read.schema(staged.schema).parquet(batch)
    lines = accepted_lines(batch_rows.where(_is_accepted()).drop("accepted"))
    rejected = batch_rows.where(~_is_accepted()).drop("accepted")

    def append_members(table: str, keys: DataFrame, key_cols: list[str], id_col: str, extra):
        existing = wh.table(table)
        assigned = dims.assign_new_ids(keys, existing.select(*key_cols, id_col), key_cols, id_col)
        fresh = assigned.where(F.col("is_new")).drop("is_new")
        _write(dims.align_to(extra(fresh), existing.schema, wh.stamp()), wh.table_path(table),
               mode="append")

    firsts = dims.first_category_per_title(lines)

    def book_rows(d):
        return d.join(firsts, "title").select(
            "book_id", "title", dims.strip_unicode_space("title").alias("title_clean"), "category")

    def customer_rows(d):
        return d.select("customer_id", "customer_code", F.lit("Unknown").alias("customer_name"),
                        F.lit("Individual").alias("customer_type"))

    run_together([
        lambda: append_members(
            "dim_category", lines.select(F.col("category").alias("category_name")),
            ["category_name"], "category_id",
            lambda d: d.select("category_id", "category_name",
                               F.lit(None).cast("string").alias("category_description"))),
        lambda: append_members(
            "dim_location", lines.select(F.col("ship_city").alias("city"),
                                         F.col("ship_state").alias("state")),
            ["city", "state"], "location_id",
            lambda d: d.select("location_id", "city", "state", F.lit("India").alias("country"),
                               F.lit("Unknown").alias("region"))),
        lambda: append_members("dim_book", lines.select("title"), ["title"], "book_id", book_rows),
        lambda: append_members("dim_customer", lines.select("customer_code"), ["customer_code"],
                               "customer_id", customer_rows),
    ])
    write_fact(wh, lines, mode="append")
    known = wh.table("quarantine")
    _write(reject_rows(rejected).join(known, known.columns, "left_anti"), wh.table_path("quarantine"),
           mode="append")
    _write(batch_rows.select(F.col("id").alias("source_id")), wh.table_path("load_log"),
           mode="append")
    return batch_rows
