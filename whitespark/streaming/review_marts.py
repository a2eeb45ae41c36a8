"""Theme ranking and monthly trend kept current while review exports arrive.

What arrives is labelled once and kept as two small tables without any text: reviews (rating
and rule terms by deduplication key) and products (latest name and brand).  Both are minima or
maxima by key, so rows that arrive in another order, again, or in a batch that is run again
after a stop change nothing.  After each batch the marts are computed from these tables; raw
rows of earlier batches are never read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from whitespark.config import DEFAULT, AnalysisConfig
from whitespark.functions.labels import focal_flag, review_date
from whitespark.operators import marts, star
from whitespark.operators.staging import DEDUP_KEYS, latest_product_row, named_products
from whitespark.sources.published import Build
from whitespark.sources.reviews import conform_raw
from whitespark.sources.rules import RuleSet
from whitespark.sources.tables import REVIEW_SCHEMA

REVIEW_KEYS = ("author_id", "product_id", "submission_time", "text_digest")


def _kept_rating():
    # Of repeated reviews the smallest rating counts, and none before any.
    return F.min(F.struct("rating"))["rating"].alias("rating")


def arrived_reviews(raw: DataFrame, rules: RuleSet) -> DataFrame:
    """Deduplicated reviews of one batch with a digest and the rule terms in place of the text."""
    reviews = raw.where(F.col("product_id").isNotNull()).groupBy(*DEDUP_KEYS).agg(_kept_rating())
    return reviews.select("author_id", "product_id", "submission_time", F.sha2("review_text", 256).alias("text_digest"), "rating",
                          star.found_terms(reviews, rules).alias("term_ids"))


def focal_reviews(reviews: DataFrame, products: DataFrame, rules: RuleSet, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """The focal brand's labelled reviews from all batches; products are those of all batches too."""
    latest = named_products(products.groupBy("product_id").agg(F.max("latest").alias("latest")), config)
    focal = latest.where(focal_flag(F.col("brand_name"), config.focal_spellings)).select("product_id")
    kept = reviews.join(focal, "product_id", "left_semi").groupBy(*REVIEW_KEYS).agg(_kept_rating(), F.any_value("term_ids").alias("term_ids"))
    dated = kept.withColumns({"review_date": review_date(F.col("submission_time")), "is_focal": F.lit(True),
                              "review_text": F.lit(None).cast("string")})
    return star.label_reviews(dated, rules)


def update_marts(batch: DataFrame, batch_id: int, root: str, rules: RuleSet, config: AnalysisConfig = DEFAULT) -> None:
    """Add one batch to the kept tables under ``root`` and publish the marts of all batches so far."""
    spark = batch.sparkSession
    raw = conform_raw(batch, config)
    arrived = {"reviews": arrived_reviews(raw, rules), "products": latest_product_row(raw).where(F.col("product_id").isNotNull())}
    kept = {}
    for name, rows in arrived.items():
        # A batch that runs again replaces what it had written.
        rows.write.mode("overwrite").parquet(os.path.join(root, name, f"batch={batch_id}"))
        kept[name] = spark.read.schema(rows.schema).parquet(os.path.join(root, name))
    build = Build(spark, os.path.join(root, "marts"))
    focal = build.store("focal_reviews", focal_reviews(kept["reviews"], kept["products"], rules, config).drop("review_text", "desire_text"))
    build.store("whitespace_summary", marts.whitespace_summary(focal, config))
    build.store("sentiment_over_time", marts.sentiment_over_time(focal))
    build.publish()


def start_review_marts(spark: SparkSession, landing_dir: str, root: str, rules: RuleSet, config: AnalysisConfig = DEFAULT,
                       max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start following the review exports (Parquet) that arrive in ``landing_dir``.

    With ``available_now`` the query works through all that has arrived and stops; otherwise it
    keeps running.  Progress is kept under ``root``, so a restart goes on where it stopped.
    ``open_published`` reads the current marts from the folder ``marts`` under ``root``."""
    reader = spark.readStream.schema(REVIEW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(landing_dir).writeStream.foreachBatch(lambda batch, batch_id: update_marts(batch, batch_id, root, rules, config))
    writer = writer.option("checkpointLocation", os.path.join(root, "progress"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def run_review_marts(spark: SparkSession, landing_dir: str, root: str, rules: RuleSet, config: AnalysisConfig = DEFAULT,
                     max_files_per_trigger: int | None = None) -> None:
    """Work through every export that has arrived since the last run, then return."""
    start_review_marts(spark, landing_dir, root, rules, config, max_files_per_trigger).awaitTermination()
