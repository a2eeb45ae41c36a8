"""Tables that are built and published together.

A build writes its tables into a folder of its own; once all of them are there, one
record in the log of published builds makes them the current ones.  Readers so see
either all old tables or all new ones, and a build that fails changes nothing for them.
Builds take turns between two folders: what was opened before a build can still be read
after it, and the next build but one replaces it.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

FOLDERS = 2
_LOG = "build long, folder string, name string, row_count long"


def _published(spark: SparkSession, root: str) -> list[Row]:
    """The tables of the latest published build, in the order they were built; none before the first."""
    try:
        log = spark.read.schema("position int, " + _LOG).json(os.path.join(root, "published"))
    except AnalysisException:  # there is no log yet
        return []
    latest = log.agg(F.max("build")).first()[0]
    return log.where(F.col("build") == latest).orderBy("position").collect() if latest is not None else []


class Build:
    """A new build of tables under ``root``, invisible to readers until it is published."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        before = _published(spark, root)
        self.spark, self.root = spark, root
        self.number = before[0]["build"] + 1 if before else 1
        self.folder = f"build-{self.number % FOLDERS}"
        self.tables: dict[str, DataFrame] = {}
        self.row_counts: dict[str, int] = {}
        self.null_counts: dict[tuple[str, str], int] = {}

    def store(self, name: str, df: DataFrame, not_null: Sequence[str] = ()) -> DataFrame:
        """Write a table and read it back.

        Its rows, and the NULLs in the columns ``not_null``, are counted while it is written."""
        counts = Observation(name)
        nulls = [F.count_if(F.col(c).isNull()).alias(f"null_{i}") for i, c in enumerate(not_null)]
        path = os.path.join(self.root, self.folder, name)
        df.observe(counts, F.count(F.lit(1)).alias("rows"), *nulls).write.mode("overwrite").parquet(path)
        found = counts.get
        self.row_counts[name] = found.get("rows") or 0
        self.null_counts |= {(name, c): found.get(f"null_{i}") or 0 for i, c in enumerate(not_null)}
        self.tables[name] = self.spark.read.schema(df.schema).parquet(path)
        return self.tables[name]

    def publish(self) -> dict[str, DataFrame]:
        """Make the stored tables the current ones and register them by name in this session."""
        log = [(at, self.number, self.folder, name, self.row_counts[name]) for at, name in enumerate(self.tables)]
        rows = self.spark.createDataFrame(log, "position int, " + _LOG)
        rows.coalesce(1).write.mode("append").json(os.path.join(self.root, "published"))
        for name, table in self.tables.items():
            table.createOrReplaceTempView(name)
        return self.tables

    def counted(self, name_column: str) -> DataFrame:
        """One row per table: its name and number of rows."""
        return self.spark.createDataFrame([*self.row_counts.items()], f"{name_column} string, row_count bigint")


def open_published(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The current tables under ``root``, registered by name in this session."""
    found = _published(spark, root)
    if not found:
        raise FileNotFoundError(f"no tables have been published under {root}")
    tables = {row["name"]: spark.read.parquet(os.path.join(root, row["folder"], row["name"])) for row in found}
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return tables
