"""Staging: deduplicated reviews, current products, clean catalog lines and
checks on the raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whitespark.config import DEFAULT, AnalysisConfig
from whitespark.functions.labels import price_tier, recommended_flag, review_date, review_key
from whitespark.sources.tables import REVIEW_COLUMNS

DEDUP_KEYS = ("author_id", "product_id", "submission_time", "review_text")


def stg_reviews(raw: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """One review per distinct (author, product, submission time, text).

    NULL keys group together.  Within a group the kept row is the smallest of
    (rating, is_recommended, review_title, skin_tone, skin_type), NULLs first.
    The choice is an aggregate rather than a window, so repeated copies are
    collapsed on the map side before the shuffle and a key repeated millions
    of times never lands in one task as millions of rows.
    """
    kept = raw.groupBy(*DEDUP_KEYS).agg(
        F.min(F.struct("rating", "is_recommended", "review_title", "skin_tone", "skin_type")).alias("_kept")
    )
    return kept.select(
        review_key(F.col("author_id"), F.col("product_id"), F.col("submission_time"), F.col("review_text")).alias("review_id"),
        "product_id",
        "author_id",
        F.col("_kept.rating").alias("rating"),
        review_date(F.col("submission_time")).alias("review_date"),
        recommended_flag(F.col("_kept.is_recommended"), config.truthy).alias("is_recommended"),
        F.col("_kept.review_title").alias("review_title"),
        "review_text",
        F.col("_kept.skin_tone").alias("skin_tone"),
        F.col("_kept.skin_type").alias("skin_type"),
    )


def _desc_nulls_high(c: str) -> list:
    # For a max() over a struct: a NULL value ranks above every value.
    return [F.col(c).isNull(), F.col(c)]


def latest_product_row(raw: DataFrame) -> DataFrame:
    """Name, brand and price in the latest raw row of each product, as one comparable value.

    The latest row has the greatest submission time compared as text, then the greatest name,
    brand and price, NULL ranking above every value.  The value of several tables is the
    greatest of theirs.  A single max() over a struct key is partially aggregated per partition,
    so a product holding a large share of the rows costs one row per partition in the shuffle."""
    key = F.struct(
        *_desc_nulls_high("submission_time"),
        *_desc_nulls_high("product_name"),
        *_desc_nulls_high("brand_name"),
        *_desc_nulls_high("price_usd"),
    )
    return raw.select("product_id", "submission_time", "product_name", "brand_name", "price_usd") \
        .groupBy("product_id").agg(F.max(key).alias("latest"))


def named_products(latest: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """Current products from their latest rows, with a price tier."""
    return latest.select(
        "product_id",
        F.col("latest.product_name").alias("product_name"),
        F.col("latest.brand_name").alias("brand_name"),
        F.col("latest.price_usd").alias("price_usd"),
        price_tier(F.col("latest.price_usd"), config.tier_low, config.tier_high).alias("price_tier"),
    )


def stg_products(raw: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """One current row per product_id (NULL ids form one group): name, brand and price of its latest raw row."""
    return named_products(latest_product_row(raw), config)


REQUIRED = ("author_id", "product_id", "rating", "product_name", "brand_name")


def with_set_aside_reason(raw: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """Raw rows with the reason why they would break a declared test, or NULL.

    The reason is the first column of ``REQUIRED`` that is NULL; ``shared_key`` marks every row
    whose review key also belongs to another review, as two rows of the fact would share it."""
    missing = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED])
    marked = raw.withColumn("_missing", missing)
    shared = review_key_collisions(stg_reviews(marked.where("_missing is null"), config)).select(F.col("review_id").alias("_shared"))
    # Rows that are set aside already look for no key.
    key = F.when(F.col("_missing").isNull(), review_key(*[F.col(c) for c in DEDUP_KEYS]))
    return marked.join(shared, key == F.col("_shared"), "left").select(
        F.coalesce("_missing", F.when(F.col("_shared").isNotNull(), F.lit("shared_key"))).alias("reason"), *raw.columns)


def stg_catalog(catalog_lines: DataFrame) -> DataFrame:
    """Non-blank catalog lines with renamed columns and the untrimmed length.

    A line is blank when it is NULL or empty once spaces (U+0020 only) are
    removed from both ends, so a tab-only line remains.  Repeats stay."""
    content = F.col("content")
    return catalog_lines.where(content.isNotNull() & (F.btrim(content, F.lit(" ")) != F.lit(""))).select(
        F.col("line_number").cast("int").alias("line_number"),
        F.col("source").alias("source_name"),
        F.col("url").alias("source_url"),
        content.alias("content_text"),
        F.length(content).alias("content_length"),
    )


def duplicate_review_groups(raw: DataFrame) -> DataFrame:
    """Raw rows repeating the dedup key: copies and distinct variants per group.

    Two aggregations: exact rows are counted first (collapsing repeats on the
    map side), then rolled up to the dedup key."""
    exact = raw.groupBy(*REVIEW_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        exact.groupBy(*DEDUP_KEYS)
        .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("copies") >= 2)
        .select(*DEDUP_KEYS, F.col("copies").cast("bigint"), F.col("variants").cast("bigint"))
    )


def review_key_collisions(reviews: DataFrame) -> DataFrame:
    """Review keys held by two or more deduplicated reviews."""
    return (
        reviews.groupBy("review_id").agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") >= 2)
    )


_RECOMMENDED_VALUES = ("TRUE", "FALSE", "1", "1.0", "0", "0.0")


def raw_review_profile(raw: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """Missing, empty and malformed values per column of the raw feed, in one scan."""
    numeric = {"rating", "price_usd"}
    bad = {
        "rating": ~F.col("rating").between(1, 5),
        "price_usd": F.col("price_usd") < 0,
        "submission_time": (F.col("submission_time") != "") & review_date(F.col("submission_time")).isNull(),
        "is_recommended": (F.col("is_recommended") != "") & ~F.upper("is_recommended").isin(list(_RECOMMENDED_VALUES)),
        "review_text": F.length("review_text") > config.max_text_chars,
        "review_title": F.length("review_title") > config.max_title_chars,
        "product_name": F.length("product_name") > config.max_name_chars,
    }
    aggs = []
    for c in REVIEW_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
        empty = F.lit(0) if c in numeric else F.count_if(F.col(c) == "")
        aggs.append(empty.cast("bigint").alias(f"{c}__empty"))
        flag = bad.get(c)
        aggs.append((F.count_if(flag) if flag is not None else F.lit(0)).cast("bigint").alias(f"{c}__bad"))
    wide = raw.agg(*aggs)
    stacked = ", ".join(f"'{c}', `{c}__null`, `{c}__empty`, `{c}__bad`" for c in REVIEW_COLUMNS)
    return wide.selectExpr(
        f"stack({len(REVIEW_COLUMNS)}, {stacked}) as (column_name, null_count, empty_count, bad_count)"
    )
