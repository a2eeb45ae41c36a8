"""Incremental ingest of snapshot files into the catalog line table.

New snapshot records land as Parquet files in a landing folder (one row per
snapshot file: file name, address, content and arrival time).  A file-source
stream picks up files it has not seen, in arrival order, keeps those with a
qualifying name and enough content, splits them into numbered lines and
appends the lines to a Parquet table.

The work is stateless per file, and progress lives in the checkpoint: the
file source records which files each batch read and the file sink commits
each batch's output atomically in its metadata log, so a job stopped at any
point and restarted neither loses nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from whitespark.config import DEFAULT, AnalysisConfig
from whitespark.sources.snapshots import accepted_files, read_snapshots, snapshot_lines
from whitespark.sources.tables import SNAPSHOT_FILE_SCHEMA


def snapshot_line_stream(spark: SparkSession, landing_dir: str, config: AnalysisConfig = DEFAULT,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of catalog lines from files arriving in ``landing_dir``."""
    reader = spark.readStream.schema(SNAPSHOT_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.parquet(landing_dir)
    return snapshot_lines(read_snapshots(accepted_files(files, config)))


def start_snapshot_line_ingest(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                               config: AnalysisConfig = DEFAULT, max_files_per_trigger: int | None = None,
                               available_now: bool = True) -> StreamingQuery:
    """Start appending lines of newly arrived files to the table at ``table_dir``.

    With ``available_now`` the query processes everything that has arrived
    (in batches of ``max_files_per_trigger`` files) and stops, which suits a
    scheduled run; otherwise it keeps running."""
    writer = (
        snapshot_line_stream(spark, landing_dir, config, max_files_per_trigger)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(table_dir)


def run_snapshot_line_ingest(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                             config: AnalysisConfig = DEFAULT, max_files_per_trigger: int | None = None) -> None:
    """Process every file that has arrived since the last run, then return."""
    query = start_snapshot_line_ingest(spark, landing_dir, table_dir, checkpoint_dir, config, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_line_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The committed rows of the line table (uncommitted batch output is ignored)."""
    return spark.read.parquet(table_dir)
