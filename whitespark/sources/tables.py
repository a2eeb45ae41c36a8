"""Named Parquet tables of one data folder.

A data folder holds one ``<name>.parquet`` per table.  Readers select the
columns a job declares, so the scan reads only those columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REVIEW_COLUMNS = (
    "author_id", "rating", "is_recommended", "review_text", "review_title", "skin_tone",
    "skin_type", "product_id", "product_name", "brand_name", "price_usd", "submission_time",
)

REVIEW_SCHEMA = T.StructType([
    T.StructField("author_id", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("is_recommended", T.StringType()),
    T.StructField("review_text", T.StringType()),
    T.StructField("review_title", T.StringType()),
    T.StructField("skin_tone", T.StringType()),
    T.StructField("skin_type", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("brand_name", T.StringType()),
    T.StructField("price_usd", T.DoubleType()),
    T.StructField("submission_time", T.StringType()),
])

SNAPSHOT_FILE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Read table ``name`` of the folder ``root``, optionally only ``columns``."""
    df = spark.read.parquet(table_path(root, name))
    if columns:
        df = df.select(*columns)
    return df


def review_feed(spark: SparkSession, root: str) -> DataFrame:
    """The raw review rows, one per line of the export."""
    return read_table(spark, root, "review_feed", REVIEW_COLUMNS)


def snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    """Stored snapshot files (file_name, url, content, arrived_at), typed as declared."""
    df = read_table(spark, root, "snapshot_files", SNAPSHOT_FILE_SCHEMA.fieldNames())
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SNAPSHOT_FILE_SCHEMA.fields])
