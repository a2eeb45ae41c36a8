"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from whitespark.session import fresh_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table into the shared work folder and read it back.

    Later steps start from the files, so a lost executor costs no recomputation
    of what came before, and all of them see the same rows in the same order.
    """
    spark = df.sparkSession
    path = fresh_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_columns_last(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns; an input column of the same name (in any case) gives way."""
    taken = {c.lower() for c in columns}
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in taken]
    return df.select(*kept, *[c.alias(name) for name, c in columns.items()])


def text_crc32(text: Column) -> Column:
    """Unsigned CRC-32 of the UTF-8 bytes of a text; null counts as empty."""
    return F.crc32(F.coalesce(text, F.lit("")).cast("binary"))


def read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet").select(*(columns or ("doc_id", "text")))


def annotated(docs: DataFrame, name: str, kind: str, annotate: Callable[[pa.Array], pa.Array], rows: int = 1024,
              source: str = "text") -> DataFrame:
    """Add the column ``name`` of type ``kind``, computed from batches of the column ``source``.

    All other columns pass through; one that is called like the new column gives way.
    """
    docs = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != name.lower()])
    schema = T.StructType([*docs.schema.fields, T.StructField(name, T._parse_datatype_string(kind))])
    read = [c.lower() for c in docs.columns].index(source)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), rows):
                some = batch.slice(at, rows)
                yield pa.RecordBatch.from_arrays([*some.columns, annotate(some.column(read))], schema.names)

    return docs.mapInArrow(add, schema)


def in_tiles(rows: DataFrame, keys: list[str], member: Column, size: int) -> DataFrame:
    """Rows dealt out so that any two of a group meet, with about ``size`` rows of either side together.

    Adds ``low``, ``high`` and ``side``.  A small group has one tile, ``low`` = ``high``.  A
    larger one is cut into tiles by a hash of ``member``; rows of ``side`` 0 and 1 of each
    pair of tiles are to be compared with each other.
    """
    large = rows.groupBy(*keys).agg(F.ceil(F.count("*") / size).alias("tiles")).where("tiles > 1")
    dealt = rows.join(large, keys, "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    dealt = dealt.withColumn("tile", F.pmod(F.xxhash64(member), F.col("tiles"))).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    low = F.least("tile", "other")
    return dealt.select(*rows.columns, low.alias("low"), F.greatest("tile", "other").alias("high"), (F.col("tile") > low).cast("int").alias("side"))


def lists(values: list, row: np.ndarray, rows: int, kind: pa.DataType) -> pa.Array:
    """One list for each of ``rows`` rows, from values sorted by their row."""
    ends = np.cumsum(np.bincount(row, minlength=rows)) if len(row) else np.zeros(rows, np.int64)
    return pa.ListArray.from_arrays(pa.array([0, *ends.tolist()], pa.int32()), pa.array(values, kind))
