"""Read the shop's flat sales export, whose headers use the shop's names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmart.sources.csv_files import read_raw_csv

# Shop header -> warehouse column, with the column's type.
RAW_HEADERS = {
    "source_id": ("source_id", T.LongType()),
    "Purchase-date": ("purchase_date", T.StringType()),
    "Customer ID": ("customer_id", T.StringType()),
    "Title": ("title", T.StringType()),
    "Quantity": ("quantity", T.IntegerType()),
    "Item Price": ("item_price", T.DoubleType()),
    "Total_Amount": ("total_amount", T.DoubleType()),
    "Profit (INR)": ("profit", T.DoubleType()),
    "Category_OLTP": ("category", T.StringType()),
    "Ship-City": ("ship_city", T.StringType()),
    "Ship-State": ("ship_state", T.StringType()),
}
REQUIRED = {"source_id", "purchase_date", "customer_id", "title", "quantity", "item_price",
            "total_amount", "profit"}


def conform_columns(df: DataFrame, mapping: dict[str, tuple[str, T.DataType]] = RAW_HEADERS,
                    required: set[str] = REQUIRED) -> DataFrame:
    """Rename raw columns to warehouse names in mapping order; an absent
    optional column becomes a typed null, an absent required one raises."""
    present = {mapping[c][0]: c for c in df.columns if c in mapping}
    missing = required - set(present)
    if missing:
        raise ValueError(f"required columns missing: {sorted(missing)}")
    cols = []
    for raw, (name, dtype) in mapping.items():
        cols.append(F.col(f"`{raw}`").cast(dtype).alias(name) if name in present
                    else F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def read_sales_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the export's header CSV (quoted newlines allowed) with types
    declared for the headers it has, then conform the names."""
    header = spark.read.option("header", "true").option("multiLine", "true").csv(path).columns
    unknown = [h for h in header if h not in RAW_HEADERS]
    if unknown:
        raise ValueError(f"unknown columns in export: {unknown}")
    schema = T.StructType([T.StructField(h, RAW_HEADERS[h][1]) for h in header])
    return conform_columns(read_raw_csv(spark, path, schema))
