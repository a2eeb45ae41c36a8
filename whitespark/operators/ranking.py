"""Row numbers over whole tables, without a single task that sees every row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from whitespark.session import stored


def numbered(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add the place of each row in ``order``, from 1, as the column ``name``.

    The rows are sorted by ranges and stored with their partition and place in it; only the
    sizes of the partitions are then summed up in one task."""
    # The id holds the partition in its upper bits and the place in the lower 33.
    placed = stored(df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()), "numbered").withColumn(
        "_part", F.shiftright("_id", 33))
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")
    starts = sizes.select("_part", before.alias("_before"))
    place = F.col("_before") + F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return placed.join(F.broadcast(starts), "_part").withColumn(name, place).drop("_part", "_id", "_before")
