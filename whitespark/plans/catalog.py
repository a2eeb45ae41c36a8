"""Catalog jobs over fetched pages, stored snapshots and catalog lines.

``data_dir`` holds ``page_fetches``, ``snapshot_files`` and ``catalog_lines``
(and the review tables for the jobs that set demand against the catalog).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whitespark.config import DEFAULT, AnalysisConfig
from whitespark.operators import catalog, staging
from whitespark.operators.evidence import theme_labels
from whitespark.plans.model import ReviewModel
from whitespark.session import named_dir
from whitespark.sources import pages, snapshots
from whitespark.sources.published import Build, open_published
from whitespark.sources.tables import read_table, snapshot_files


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot_files(spark, data_dir)


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.read_snapshots(_files(spark, data_dir))


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stg_catalog(read_table(spark, data_dir, "catalog_lines", ["line_number", "source", "url", "content"]))


def html_to_markdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct fetched page converted to markdown."""
    fetches = read_table(spark, data_dir, "page_fetches", ["fetch_id", "slug", "url", "fetched_at", "status", "html"])
    return fetches.dropDuplicates(["fetch_id"]).select(
        "fetch_id", "slug", "url", "fetched_at", "status", pages.html_to_markdown(F.col("html")).alias("markdown"))


def snapshot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched pages turned into stored dated snapshots, read back from storage.

    The store keeps its place: a rerun replaces the snapshots of the days and sources that it
    fetched, and all others stay."""
    fetches = read_table(spark, data_dir, "page_fetches", ["fetch_id", "slug", "url", "fetched_at", "html"])
    root = named_dir(spark, "snapshots", data_dir)
    pages.write_snapshots(pages.snapshot_pages(fetches, DEFAULT), root)
    return pages.read_stored_snapshots(spark, root)


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored snapshot files with slug and date taken from the file name."""
    return _snapshots(spark, data_dir)


def snapshot_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots split into numbered lines, stored as the raw catalog line table ``snapshot_lines``.

    ``open_catalog_lines`` finds the table in any later session."""
    build = Build(spark, named_dir(spark, "catalog-lines", data_dir))
    build.store("snapshot_lines", snapshots.snapshot_lines(_snapshots(spark, data_dir)))
    return build.publish()["snapshot_lines"]


def open_catalog_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw catalog line table that ``snapshot_lines`` stored last for ``data_dir``."""
    return open_published(spark, named_dir(spark, "catalog-lines", data_dir))["snapshot_lines"]


def refresh_catalog(files: DataFrame, root: str, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """Rebuild the catalog tables under ``root`` from snapshot files (file_name, url, content, arrived_at).

    Snapshots, rejected files, error pages, lines, listings, their price history, the price
    ladder and the source index become visible together, and by name; returns their row
    counts.  Files with odd names or without content are rejected, not fatal."""
    build = Build(files.sparkSession, root)
    snaps = build.store("read_snapshots", snapshots.read_snapshots(files))
    build.store("snapshot_quarantine", snapshots.snapshot_quarantine(files, config))
    build.store("error_snapshots", catalog.error_snapshots(snaps, config))
    lines = build.store("snapshot_lines", snapshots.snapshot_lines(snaps))
    listings = build.store("extract_listings", catalog.extract_listings(lines))
    build.store("listing_price_history", catalog.listing_price_history(listings))
    build.store("price_ladder", catalog.price_ladder(listings))
    build.store("source_index", catalog.source_index(snaps))
    build.publish()
    return build.counted("table_name")


def stg_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank catalog lines with their length."""
    return _catalog(spark, data_dir)


def snapshot_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot files the line ingest rejects, with the reason."""
    return snapshots.snapshot_quarantine(_files(spark, data_dir), DEFAULT)


def source_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: site, snapshot count, first and latest date, latest length."""
    return catalog.source_index(_snapshots(spark, data_dir))


def error_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots that pass the length gate but are error pages."""
    return catalog.error_snapshots(_snapshots(spark, data_dir), DEFAULT)


def extract_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product listing cards found in the snapshots."""
    return catalog.extract_listings(snapshots.snapshot_lines(_snapshots(spark, data_dir)))


def price_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry price, top price and counts per category from each source's latest listings."""
    return catalog.price_ladder(extract_listings(spark, data_dir))


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing price changes across each source's snapshots."""
    return catalog.listing_price_history(extract_listings(spark, data_dir))


def snapshot_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines added, removed and kept since each source's previous snapshot."""
    snaps = _snapshots(spark, data_dir)
    return catalog.snapshot_line_changes(snaps, snapshots.snapshot_lines(snaps))


def catalog_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Focal theme demand against catalog mentions; unmentioned themes are gaps."""
    m = ReviewModel(spark, data_dir)
    return catalog.catalog_gaps(m.whitespace_summary, _catalog(spark, data_dir), m.rules, theme_labels(m.rule_terms))


def index_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the index from all theme terms to catalog lines, sorted by term; searches share it."""
    terms = ReviewModel(spark, data_dir).rules.terms_of("theme")
    build = Build(spark, named_dir(spark, "catalog-index", data_dir))
    index = catalog.line_index(_catalog(spark, data_dir), terms)
    build.store("catalog_index", index.repartitionByRange("term", "line_id").sortWithinPartitions("term"))
    return build.publish()["catalog_index"]


def search_evidence(spark: SparkSession, data_dir: str, theme: str = "SPF & Sun Protection", index: DataFrame | None = None) -> DataFrame:
    """Catalog lines best matching the terms of a theme, for citing.

    ``index`` is what ``index_catalog`` returned; without it the catalog is indexed first."""
    terms = ReviewModel(spark, data_dir).rules.terms_of("theme", theme)
    return catalog.search_index(index_catalog(spark, data_dir) if index is None else index, terms, 10)


def snapshot_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly median listing price per category over all sources."""
    return catalog.snapshot_price_index(extract_listings(spark, data_dir))
