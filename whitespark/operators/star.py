"""Star schema: the labelled review fact and the product and brand dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whitespark.config import DEFAULT, AnalysisConfig
from whitespark.functions.labels import focal_flag, product_division, sentiment_bucket
from whitespark.functions.matcher import any_of, term_ids
from whitespark.functions.text import unicode_lower
from whitespark.sources.rules import ALL_RULES, RuleSet


def desire_category(ids: Column, rules: RuleSet) -> Column:
    """The label of the first theme, in priority order, with a matching term;
    NULL when none matches.  Independent of the desire flag."""
    chain = None
    for label, _ in rules.themes():
        hit = any_of(ids, rules.ids_of("theme", label))
        chain = F.when(hit, F.lit(label)) if chain is None else chain.when(hit, F.lit(label))
    return F.lit(None).cast("string") if chain is None else chain


def found_terms(reviews: DataFrame, rules: RuleSet) -> Column:
    """Ids of the rule terms in the review text: the stored ``term_ids``, or found now if there are none."""
    if "term_ids" in reviews.columns:
        return F.col("term_ids")
    return term_ids(unicode_lower(F.col("review_text")), rules.matching_spec(ALL_RULES))


def label_reviews(reviews: DataFrame, rules: RuleSet) -> DataFrame:
    """Add sentiment, complaint, desire, theme and desire text to reviews.

    The text is lower-cased once and scanned once for the terms of all rules
    together.  Their ids stay in ``term_ids``; the flags and the theme are
    set-membership tests on them, and later scores need not read the text again."""
    rating, ids = F.col("rating"), F.col("term_ids")
    with_ids = reviews.withColumn("term_ids", found_terms(reviews, rules))
    desire = any_of(ids, rules.ids_of("desire"))
    complaint = F.coalesce(rating <= 2, F.lit(False)) | any_of(ids, rules.ids_of("complaint"))
    return with_ids.withColumns({
        "sentiment_bucket": sentiment_bucket(rating),
        "complaint_flag": complaint,
        "desire_flag": desire,
        "desire_category": desire_category(ids, rules),
    }).withColumn(
        "desire_text", F.when(F.col("desire_flag"), F.col("review_text"))
    )


FACT_COLUMNS = (
    "review_id", "product_id", "author_id", "rating", "review_date", "is_recommended", "review_title",
    "review_text", "skin_tone", "skin_type", "is_focal", "sentiment_bucket", "complaint_flag",
    "desire_flag", "desire_category", "desire_text",
)


def labelled_reviews(reviews: DataFrame, products: DataFrame, rules: RuleSet,
                     config: AnalysisConfig = DEFAULT) -> DataFrame:
    """Every deduplicated review of every brand, labelled, with the ids of its rule terms.

    Reviews are inner-joined to current products on product_id (NULL ids drop
    out); the focal flag comes from the product's current brand.  Only the
    product key and brand cross the join, and the join algorithm is left to
    adaptive execution: the product side is one row per product, so it is
    broadcast while it is small and sort-merged (with skewed partitions
    split) when it is not.
    """
    brands = products.select("product_id", focal_flag(F.col("brand_name"), config.focal_spellings).alias("is_focal"))
    joined = reviews.join(brands, "product_id", "inner")
    return label_reviews(joined, rules).select(*FACT_COLUMNS, "term_ids")


def dim_products(products: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """Current products with the product-level division rule: the focal brand
    is the focal division, every other brand the default."""
    return products.select(
        "product_id",
        "product_name",
        F.col("brand_name").alias("brand"),
        "price_usd",
        "price_tier",
        product_division(F.col("brand_name"), config.focal_spellings, config.focal_division,
                         config.default_division).alias("division"),
    )


def distinct_brands(products: DataFrame) -> DataFrame:
    """Distinct brand spellings, compared exactly; NULL is one row."""
    return products.select("brand_name").distinct()


def dim_brands(products: DataFrame, divisions: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """One row per exact brand spelling with an MD5 id and its division.

    The division comes from the lookup row whose ``brand_lower`` equals the
    lower-cased spelling; unmapped brands get the default division."""
    brands = distinct_brands(products).withColumn("_lower", F.lower("brand_name"))
    lookup = divisions.select(F.col("brand_lower").alias("_lower"), F.col("division").alias("_division"))
    return brands.join(lookup, "_lower", "left").select(
        F.md5("brand_name").alias("brand_id"),
        "brand_name",
        F.coalesce(F.col("_division"), F.lit(config.default_division)).alias("division"),
    )
