"""Contiguous shards of nearly equal byte size.

Rows are put into one global order and stored.  Every stored partition knows the
bytes before each of its rows; adding the totals of the partitions before it
gives global prefix sums, which are cut at equal distances.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from whitespark.llm.common import read_documents, stored, text_crc32, with_columns_last


def _running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, rows, before = TaskContext.get().partitionId(), 0, 0
    for batch in batches:
        size = batch.column(1).to_numpy(zero_copy_only=False)
        ends = before + np.cumsum(size)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(len(size), part)), pa.array(rows + np.arange(len(size))), pa.array(ends - size)],
            ["row", "size", "part", "place", "before"])
        if len(size):
            rows, before = rows + len(size), int(ends[-1])


def shard_by_size(rows: DataFrame, n_shards: int, size: Column, order: list[str]) -> DataFrame:
    """All columns of ``rows`` plus ``size``, ``shard`` (from 0) and ``slot`` (place in the shard, from 0).

    Rows keep the order of the columns ``order``, nulls first; equal keys stand in any
    order.  A row belongs to the shard in which its first byte falls, so a shard
    differs from an equal share by less than one row at either end.  A null or
    negative size counts as 0.  An empty table gives an empty result; a row larger
    than a whole share leaves the shards that it covers empty.
    """
    sized = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"),
                        F.greatest(F.coalesce(size.cast("long"), F.lit(0)), F.lit(0)).alias("size"))
    keys = [F.col(f"row.`{c}`") for c in order]
    ordered = sized.repartitionByRange(*keys).sortWithinPartitions(*keys)
    schema = T.StructType([*sized.schema.fields, *[T.StructField(c, T.LongType()) for c in ("part", "place", "before")]])
    placed = stored(ordered.mapInArrow(_running, schema), "shard-order")

    # One row for each partition: bounded by the layout of the job, not by the data.
    totals = placed.groupBy("part").agg(F.max("place").alias("rows"), F.max(F.col("before") + F.col("size")).alias("bytes")).orderBy("part").collect()
    bases, n, total = [], 0, 0
    for t in totals:
        bases.append((t["part"], n, total))
        n, total = n + t["rows"] + 1, total + t["bytes"]
    bases = rows.sparkSession.createDataFrame(bases, "part long, rows_before long, bytes_before long")

    shard = F.least(((F.col("bytes_before") + F.col("before")).cast("decimal(38,0)") * n_shards / max(total, 1)).cast("int"), F.lit(n_shards - 1))
    placed = placed.join(F.broadcast(bases), "part").select("row", "size", shard.alias("shard"), (F.col("rows_before") + F.col("place")).alias("place"))
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))  # one row for each shard
    placed = placed.join(F.broadcast(firsts), "shard")
    return with_columns_last(placed.select("row.*", F.struct("size", "shard", (F.col("place") - F.col("first")).alias("slot")).alias("__placed")),
                             size=F.col("__placed.size"), shard=F.col("__placed.shard"), slot=F.col("__placed.slot")).drop("__placed")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight byte-balanced shards of the documents, in the order of their ids."""
    docs = read_documents(spark, data_dir)
    sharded = shard_by_size(docs, 8, F.coalesce(F.octet_length("text"), F.lit(0)) + 1, ["doc_id"])
    return sharded.select("doc_id", "size", text_crc32(F.col("text")).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))
