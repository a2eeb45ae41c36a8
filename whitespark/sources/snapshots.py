"""Stored markdown snapshots: naming rule, reading and splitting into lines.

A snapshot file is named ``<slug>-<yyyy-mm-dd>.md``; the slug and the date
come from the name.  Files that do not follow the rule are quarantined
rather than guessed at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from whitespark.config import DEFAULT, AnalysisConfig

# slug: lower-case ASCII letters, digits and hyphens, not starting or ending
# with a hyphen; then the date with two-digit month and day, then ".md".
SNAPSHOT_NAME = r"^([a-z0-9](?:[a-z0-9-]*[a-z0-9])?)-([0-9]{4}-[0-9]{2}-[0-9]{2})\.md\z"


def name_slug(file_name: Column) -> Column:
    return F.when(file_name.rlike(SNAPSHOT_NAME), F.regexp_extract(file_name, SNAPSHOT_NAME, 1))


def name_date(file_name: Column) -> Column:
    """The snapshot date in a qualifying name; NULL for other names and
    impossible dates (month 13, February 30)."""
    return F.when(
        file_name.rlike(SNAPSHOT_NAME),
        F.try_to_date(F.regexp_extract(file_name, SNAPSHOT_NAME, 2), "yyyy-MM-dd"),
    )


def qualifies(file_name: Column) -> Column:
    return F.coalesce(name_date(file_name).isNotNull(), F.lit(False))


def read_snapshots(files: DataFrame) -> DataFrame:
    """Qualifying snapshot files as rows: slug, date, url, content as stored and
    its length in characters.  Arrival time plays no part."""
    fn = F.col("file_name")
    return files.where(qualifies(fn)).select(
        name_slug(fn).alias("slug"),
        name_date(fn).alias("snapshot_date"),
        "url",
        "content",
        F.length("content").alias("n_chars"),
    )


def snapshot_files_from_dir(spark: SparkSession, directory: str, listing: DataFrame) -> DataFrame:
    """Snapshot files of a folder as (file_name, url, content, arrived_at).

    ``listing`` gives the name, address and arrival time of each file (file_name, url,
    arrived_at), one row per file.  Contents are taken as they are: byte-order marks and
    carriage returns stay.  A listed file without content, or that is not there, has empty
    content, so a later check can report it.  Files that are not listed are left out, and
    names must not begin with a dot or an underscore, which mark unfinished files."""
    raw = spark.read.format("binaryFile").load(directory)
    contents = raw.select(F.element_at(F.split("path", "/"), -1).alias("file_name"), F.col("content").cast("string").alias("content"))
    return listing.join(contents, "file_name", "left").select(
        "file_name", "url", F.coalesce("content", F.lit("")).alias("content"), "arrived_at")


def snapshot_lines(snapshots: DataFrame) -> DataFrame:
    """One row per newline-separated piece of each snapshot, numbered from 1.

    Pieces keep carriage returns; blank pieces count; a trailing newline gives
    a final empty piece and empty content one empty piece."""
    return snapshots.select(
        "slug", "snapshot_date", "url",
        F.posexplode(F.split(F.col("content"), "\n", -1)).alias("_pos", "content"),
    ).select("slug", "snapshot_date", "url", (F.col("_pos") + 1).cast("int").alias("line_number"), "content")


def accepted_files(files: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """Files the line ingest accepts: a qualifying name and enough content."""
    return files.where(qualifies(F.col("file_name")) & (F.length("content") >= config.min_page_chars))


def snapshot_quarantine(files: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """Files the line ingest rejects, with the reason: ``bad_name`` first,
    else ``too_short``."""
    fn = F.col("file_name")
    reason = (
        F.when(~qualifies(fn), F.lit("bad_name"))
        .when(F.coalesce(F.length("content"), F.lit(0)) < config.min_page_chars, F.lit("too_short"))
    )
    return files.select("file_name", "arrived_at", reason.alias("reason")).where(F.col("reason").isNotNull())
