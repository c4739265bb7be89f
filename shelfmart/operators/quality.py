"""Data-quality checks and column profiles, each a single aggregate pass."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmart.operators.enrichment import percent


def type_name(dtype: T.DataType) -> str:
    """Lower-case Spark type name; timestamps without zone read 'timestamp'."""
    name = dtype.simpleString()
    return "timestamp" if name == "timestamp_ntz" else name


def _missing(df: DataFrame, c: str) -> Column:
    col = F.col(f"`{c}`")
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column: nulls, and NaN for floating-point columns."""
    agg = df.agg(*[F.count_if(_missing(df, c)).alias(c) for c in df.columns])
    return agg.unpivot([], df.columns, "column_name", "null_count")


def profile_nulls(df: DataFrame) -> DataFrame:
    """Per column in table order: type, non-null, null and null percent."""
    n = F.count(F.lit(1))
    aggs = [n.alias("_rows")] + [F.count_if(_missing(df, c)).alias(f"_m{i}")
                                 for i, c in enumerate(df.columns)]
    row = df.agg(*aggs)
    items = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                 F.lit(type_name(df.schema[c].dataType)).alias("data_type"),
                 (F.col("_rows") - F.col(f"_m{i}")).alias("non_null_count"),
                 F.col(f"_m{i}").alias("null_count"))
        for i, c in enumerate(df.columns)])
    out = row.select("_rows", F.explode(items).alias("p")).select("_rows", "p.*")
    return out.select("position", "column_name", "data_type", "non_null_count", "null_count",
                      F.coalesce(percent(F.col("null_count"), F.col("_rows"), 2), F.lit(0.0))
                      .alias("null_percent"))


def _profile(df: DataFrame, distinct) -> DataFrame:
    aggs = []
    for i, c in enumerate(df.columns):
        aggs += [F.count(F.col(f"`{c}`")).alias(f"_n{i}"), distinct(F.col(f"`{c}`")).alias(f"_d{i}")]
    row = df.agg(*aggs)
    items = F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.lit(type_name(df.schema[c].dataType)).alias("data_type"),
                 F.col(f"_n{i}").alias("non_null_count"),
                 F.col(f"_d{i}").alias("distinct_count"))
        for i, c in enumerate(df.columns)])
    return row.select(F.explode(items).alias("p")).select("p.*")


def profile_distinct(df: DataFrame) -> DataFrame:
    """Exact distinct non-null values per column, with type and non-null count.

    Each column is read and grouped on its own, so a frequent value shuffles as one row per
    task, and no row is repeated for every column."""
    def column(c: str) -> DataFrame:
        values = df.groupBy(F.col(f"`{c}`").alias("value")).agg(F.count(F.col(f"`{c}`")).alias("n"))
        return values.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("non_null_count"), F.count("value").alias("distinct_count")).select(
            F.lit(c).alias("column_name"), F.lit(type_name(df.schema[c].dataType)).alias("data_type"),
            "non_null_count", "distinct_count")

    return reduce(DataFrame.unionAll, [column(c) for c in df.columns])


def profile_distinct_approx(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ distinct estimates per column: fixed memory per column,
    merged across partitions, for tables too large for exact counts."""
    prof = _profile(df, lambda c: F.approx_count_distinct(c, rsd))
    return prof.select("column_name", F.col("distinct_count").alias("approx_distinct"))


def duplicate_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """Non-null values of ``key`` occurring more than once, with counts."""
    return (df.where(F.col(key).isNotNull())
              .groupBy(F.col(key).cast("string").alias("key_value"))
              .agg(F.count(F.lit(1)).alias("occurrences"))
              .where(F.col("occurrences") > 1)
              .select(F.lit(table).alias("table_name"), F.lit(key).alias("key_column"),
                      "key_value", "occurrences"))


def check_unique(checks: list[tuple[DataFrame, str, str]]) -> DataFrame:
    """Union of :func:`duplicate_keys` over (frame, table name, key) triples."""
    parts = [duplicate_keys(df, table, key) for df, table, key in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_references(fact: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose non-null foreign key has no dimension row.

    ``targets`` maps each foreign-key column to its dimension, which carries
    a column of the same name.  Each check is an anti join; dimensions small
    enough are broadcast by the planner."""
    parts = []
    for key, dim in targets.items():
        parts.append(fact.where(F.col(key).isNotNull())
                         .select("source_id", F.col(key).alias("_k"))
                         .join(dim.select(F.col(key).alias("_k")), "_k", "left_anti")
                         .select("source_id", F.lit(key).alias("key_column"),
                                 F.col("_k").cast("long").alias("key_value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fact_problems(fact: DataFrame, targets: dict[str, DataFrame],
                  measures: tuple[str, ...] = ("quantity", "item_price", "total_amount", "profit")) -> DataFrame:
    """What keeps a loaded fact from being published: ``problem``, ``column_name`` and ``rows``.

    Measures that are null or negative, staging ids that occur twice, and foreign keys that are
    null or point at no row of their dimension in ``targets``.  A sound fact has no row here.
    """
    counts = fact.agg(*[F.count_if(F.col(c).isNull()).alias(f"null {c}") for c in (*measures, *targets)],
                      *[F.count_if(F.col(c) < 0).alias(f"negative {c}") for c in measures])
    values = counts.unpivot([], counts.columns, "name", "rows").select(
        F.split_part("name", F.lit(" "), F.lit(1)).alias("problem"),
        F.split_part("name", F.lit(" "), F.lit(2)).alias("column_name"), "rows")
    repeated = duplicate_keys(fact, "fact_sales", "source_id").agg(
        F.lit("repeated").alias("problem"), F.lit("source_id").alias("column_name"), F.count(F.lit(1)).alias("rows"))
    dangling = check_references(fact, targets).groupBy(F.lit("unknown").alias("problem"), F.col("key_column").alias("column_name")) \
                                              .agg(F.count(F.lit(1)).alias("rows"))
    return values.union(repeated).union(dangling).where("rows > 0")
