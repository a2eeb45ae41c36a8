"""Building and storing the review warehouse and the dashboard datasets.

The fact table is written once and read back, so the four marts and every
dashboard dataset are computed from the stored fact rather than by
re-running deduplication and labelling; the write also cuts the lineage,
so a lost executor re-reads stored files instead of replaying the whole
chain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whitespark.operators import insights, quality
from whitespark.operators.staging import stg_catalog, with_set_aside_reason
from whitespark.plans.model import ReviewModel
from whitespark.session import fresh_work_dir, named_dir, stored
from whitespark.sources.published import Build, open_published
from whitespark.sources.tables import read_table

VIEWS = ("stg_reviews", "stg_products")
STAR = ("dim_products", "dim_brands", "fct_reviews")
MARTS = ("whitespace_summary", "product_performance", "sentiment_over_time", "competitor_benchmarks")

DASHBOARD = (
    "brand_kpis", "rating_distribution", "sentiment_breakdown", "desire_one_in_n", "whitespace_summary",
    "sentiment_over_time", "competitor_benchmarks", "peer_set", "peer_rankings", "peer_rating_delta",
    "desire_evidence", "browse_theme", "headline_themes", "theme_quotes", "opportunity_brief",
)


def _build(model: ReviewModel, build: Build, names: Sequence[str]) -> None:
    """Store layers of the model in turn; each is computed from the stored ones before it."""
    for name in names:
        table = build.store(name, getattr(model, name), quality.NOT_NULL.get(name, ()))
        model.use(name, table)
        if name == "dim_products":
            model.use("stg_products", table.withColumnRenamed("brand", "brand_name").drop("division"))
        if name == "fct_reviews":
            # Focal jobs read the stored fact too, instead of relabelling.
            model.use("focal_fct_reviews", table)
            model.use("focal_labelled_reviews", table)


def build_review_marts(model: ReviewModel, root: str) -> DataFrame:
    """Build staging (as views), the star schema and the four marts (as tables
    under ``root``); return each object's row count and whether it is stored.

    A rerun replaces all tables at once.  Tables that were opened before it can still be read."""
    build = Build(model.spark, root)
    reviews = model.stg_reviews
    reviews.createOrReplaceTempView("stg_reviews")
    model.stg_products.createOrReplaceTempView("stg_products")
    _build(model, build, STAR + MARTS)
    build.publish()
    # Every product has its row in the dimension, and every review of a product its row in the fact.
    without_product = reviews.where(F.col("product_id").isNull()).count()
    views = {"stg_reviews": build.row_counts["fct_reviews"] + without_product, "stg_products": build.row_counts["dim_products"]}
    counts = [(name, rows, name not in VIEWS) for name, rows in (views | build.row_counts).items()]
    return model.spark.createDataFrame(counts, "table_name string, row_count bigint, stored boolean")


def refresh_review_marts(model: ReviewModel, root: str) -> DataFrame:
    """Replace the build under ``root`` by a new one and report how the themes moved."""
    previous = open_published(model.spark, root)["whitespace_summary"]
    build_review_marts(model, root)
    return insights.theme_movement(previous, model.whitespace_summary)


def publish_clean_marts(model: ReviewModel, root: str) -> DataFrame:
    """Build all review tables under ``root`` from the raw rows that break no declared test.

    The other rows are stored as ``set_aside_reviews`` with the reason, and returned.  The
    declared tests run on the built tables and are stored as ``quality_report``.  Should one
    fail all the same, nothing is published and the tables of the last run stay."""
    build = Build(model.spark, root)
    checked = stored(with_set_aside_reason(model.raw, model.config), "checked-reviews")
    aside = build.store("set_aside_reviews", checked.where("reason is not null"))
    clean = ReviewModel(model.spark, model.data_dir, model.config, raw=checked.where("reason is null").drop("reason"))
    _build(clean, build, VIEWS + STAR + MARTS)
    suite = quality.declared_suite(model.rules.theme_labels, model.config).of_tables(build.tables)
    nulls = quality.counted_nulls(model.spark, build.null_counts, suite)
    report = build.store("quality_report", quality.quality_report(build.tables, suite, nulls))
    failed = [f"{r.table_name}.{r.column_name} {r.test}" for r in report.where("not passed").collect()]
    if failed:
        raise ValueError("declared tests failed: " + ", ".join(failed))
    build.publish()
    return aside


def refresh_dashboard(model: ReviewModel, root: str) -> DataFrame:
    """One build of the star and marts, then every dashboard dataset derived
    from the stored marts and stored as its own table; returns row counts."""
    build = Build(model.spark, root)
    _build(model, build, STAR + MARTS)
    _build(model, build, [name for name in DASHBOARD if name not in MARTS])
    build.publish()
    return build.counted("dataset").where(F.col("dataset").isin(*DASHBOARD))


def build_tables(spark: SparkSession, data_dir: str) -> tuple[Build, quality.Suite]:
    """The review tables and the clean catalog, built for one run of the declared checks.

    Each run has a folder of its own, so several results can be open at once."""
    model = ReviewModel(spark, data_dir)
    build = Build(spark, fresh_work_dir(spark, "checked-tables"))
    build.store("stg_reviews", model.stg_reviews, quality.NOT_NULL["stg_reviews"])
    model.use("stg_reviews", build.tables["stg_reviews"])
    build.store("stg_products", model.stg_products, quality.NOT_NULL["stg_products"])
    model.use("stg_products", build.tables["stg_products"])
    lines = read_table(spark, data_dir, "catalog_lines", ["line_number", "source", "url", "content"])
    build.store("stg_catalog", stg_catalog(lines), quality.NOT_NULL["stg_catalog"])
    _build(model, build, STAR + MARTS)
    return build, quality.declared_suite(model.rules.theme_labels, model.config)


def build_review_marts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse in its folder under the shared one; a rerun replaces the tables there."""
    return build_review_marts(ReviewModel(spark, data_dir), named_dir(spark, "review-marts"))


def publish_clean_marts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the tables built from clean rows in their folder under the shared one; returns the rows set aside."""
    return publish_clean_marts(ReviewModel(spark, data_dir), named_dir(spark, "clean-marts", data_dir))


def refresh_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every dashboard dataset in its folder under the shared one; a rerun replaces them."""
    return refresh_dashboard(ReviewModel(spark, data_dir), named_dir(spark, "dashboard"))


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the declared not-null columns, taken while the tables are written."""
    build, suite = build_tables(spark, data_dir)
    return quality.counted_nulls(spark, build.null_counts, suite)


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated values in declared unique columns."""
    build, suite = build_tables(spark, data_dir)
    return quality.unique_violations(build.tables, suite)


def accepted_values_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside declared value lists."""
    build, suite = build_tables(spark, data_dir)
    return quality.accepted_values_violations(build.tables, suite)


def relationship_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star-schema keys without a parent."""
    build, suite = build_tables(spark, data_dir)
    return quality.relationship_violations(build.tables, suite)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole declared suite with failures and pass status."""
    build, suite = build_tables(spark, data_dir)
    return quality.quality_report(build.tables, suite, quality.counted_nulls(spark, build.null_counts, suite))
