"""Loading the review export into the raw review table.

The export is a set of header CSV files whose text fields may hold commas,
quotes and line breaks.  Such files cannot be split safely, so they are read
once with ``multiLine`` parsing and an explicit schema and stored as Parquet;
every later job reads the Parquet table.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from whitespark.config import DEFAULT, AnalysisConfig
from whitespark.sources.tables import REVIEW_COLUMNS, REVIEW_SCHEMA


# Fields may hold commas, doubled quotes and line breaks.
_CSV = {"multiLine": True, "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def _headers(spark: SparkSession, paths: str | list[str]) -> list[Row]:
    """The distinct first lines of some files, each with the paths of its files, found in one job."""
    lines = spark.read.option("pathGlobFilter", "[!._]*").text(paths).select(
        F.col("value"), F.monotonically_increasing_id().alias("at"), F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("start")).where("start = 0")
    first = lines.groupBy("path").agg(F.min_by("value", "at").alias("header"))
    return first.groupBy("header").agg(F.sort_array(F.collect_list("path")).alias("paths")).orderBy("paths").collect()


def read_reviews_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read review CSV files (a path, glob or list) with the fixed schema.

    Columns are found by the names in each file's header, which takes one line: their order
    does not matter, further columns are ignored, and a column that a file lacks is NULL.
    Every field is read as text first and typed afterwards, so a malformed number
    becomes NULL instead of failing the load.  Files with equal headers are read together,
    however many there are.
    """
    text_schema = T.StructType([T.StructField(c, T.StringType()) for c in REVIEW_COLUMNS])
    raw = spark.createDataFrame([], text_schema)
    for row in _headers(spark, paths):
        header = next(csv.reader([row["header"]]), [])
        named = {name.strip().lower(): at for at, name in reversed([*enumerate(header)])}
        own = spark.read.schema(T.StructType([T.StructField(f"c{at}", T.StringType()) for at in range(len(header))]))
        own = own.options(header=True, enforceSchema=True, **_CSV).csv([unquote(path) for path in row["paths"]])
        raw = raw.unionAll(own.select(*[F.col(f"c{named[c]}").alias(c) if c in named else F.lit(None).cast("string").alias(c) for c in REVIEW_COLUMNS]))
    typed = []
    for field in REVIEW_SCHEMA.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            typed.append(c.alias(field.name))
        elif isinstance(field.dataType, T.IntegerType):
            typed.append(c.try_cast("decimal(38,6)").try_cast("int").alias(field.name))
        else:
            typed.append(c.try_cast(field.dataType).alias(field.name))
    return raw.select(*typed)


def _empty_to_null(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def conform_raw(df: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """Conform raw review rows.

    Empty strings become NULL, ``review_text`` keeps its first
    ``max_text_chars`` characters and ``review_title`` and ``product_name``
    their first ``max_title_chars`` / ``max_name_chars``.  Everything else,
    ``is_recommended`` included, passes unchanged.  One row out per row in.
    """
    limits = {
        "review_text": config.max_text_chars,
        "review_title": config.max_title_chars,
        "product_name": config.max_name_chars,
    }
    out = []
    for field in REVIEW_SCHEMA.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            c = _empty_to_null(c)
            if field.name in limits:
                c = F.substring(c, 1, limits[field.name])
        out.append(c.cast(field.dataType).alias(field.name))
    return df.select(*out)


def load_raw(df: DataFrame, target: str) -> DataFrame:
    """Replace the raw review table at ``target`` in full and read it back.

    Overwriting the whole table makes a rerun leave the same rows."""
    df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.parquet(target)


def ingest_reviews(spark: SparkSession, csv_paths: str | list[str], target: str,
                   config: AnalysisConfig = DEFAULT) -> DataFrame:
    """Read the export, conform it and replace the raw review table."""
    return load_raw(conform_raw(read_reviews_csv(spark, csv_paths), config), target)


def load_exports(spark: SparkSession, exports: dict[str, str], target: str, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """Replace the raw review table from several exports, whose headers may differ.

    ``exports`` maps the name of each to its path; the name stands in the column ``export``."""
    parts = [conform_raw(read_reviews_csv(spark, path), config).select(F.lit(name).alias("export"), *REVIEW_COLUMNS)
             for name, path in exports.items()]
    return load_raw(reduce(DataFrame.unionByName, parts), target)


def write_reviews_csv(df: DataFrame, path: str, columns: Sequence[str] = REVIEW_COLUMNS) -> None:
    """Write review rows as header CSV files, one for each partition, that ``read_reviews_csv``
    reads back unchanged: every field quoted, quotes escaped by doubling, NULL and empty
    both written as an empty field."""
    (
        df.select(*columns)
        .write.mode("overwrite")
        .option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
