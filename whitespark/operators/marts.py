"""Aggregate marts over the labelled review fact.

Every mart aggregates before it joins a dimension, so joins see one row per
group instead of one per review, and every count is an exact aggregate with
partial (map-side) aggregation.  Ratios are rounded exactly, half up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from whitespark.config import DEFAULT, AnalysisConfig
from whitespark.functions.labels import focal_flag
from whitespark.functions.rounding import mean_rounded, percent, round_ratio


def _count() -> Column:
    return F.count(F.lit(1))


def _rating_parts() -> list[Column]:
    return [F.sum("rating").alias("_rating_sum"), F.count("rating").alias("_rated")]


def _avg_rating() -> Column:
    return mean_rounded(F.col("_rating_sum"), F.col("_rated"), 2)


def focal_scope(fct: DataFrame, desires: bool = False, themed: bool = False, dated: bool = False) -> DataFrame:
    """Focal reviews, optionally only those with a desire, a theme or a date."""
    cond = F.col("is_focal")
    if desires:
        cond = cond & F.col("desire_flag")
    if themed:
        cond = cond & F.col("desire_category").isNotNull()
    if dated:
        cond = cond & F.col("review_date").isNotNull()
    return fct.where(F.coalesce(cond, F.lit(False)))


def opportunity_score(count: Column, total: Column, rating_sum: Column, rated: Column, scale_max: int) -> Column:
    """``(count / total) * (scale_max - mean rating)`` to four places; NULL without ratings."""
    # (count / total) * (max - sum / rated) = count * (max * rated - sum) / (total * rated)
    return F.when(rated > 0, round_ratio(count.cast("decimal(38,0)") * (rated * scale_max - rating_sum),
                                         total.cast("decimal(38,0)") * rated, 4))


def theme_order() -> list[Column]:
    """Themes by score, then count, then name."""
    return [F.col("opportunity_score").desc_nulls_last(), F.col("desire_count").desc(), F.col("desire_category").asc()]


def _whitespace(rows: DataFrame, by: Sequence[str], scale_max: int) -> DataFrame:
    """Theme summary of themed desire rows, per ``by`` group (or overall)."""
    keys = [*by, "desire_category"]
    grouped = rows.groupBy(*keys).agg(
        _count().alias("desire_count"),
        *_rating_parts(),
        F.count_if(F.col("sentiment_bucket") == "negative").alias("negative_review_count"),
        F.countDistinct("product_id").alias("product_count"),
        F.countDistinct("author_id").alias("unique_reviewers"),
    )
    group = Window.partitionBy(*by) if by else Window.partitionBy()
    total = F.sum("desire_count").over(group)
    score = opportunity_score(F.col("desire_count"), total, F.col("_rating_sum"), F.col("_rated"), scale_max)
    scored = grouped.select(
        *keys,
        "desire_count",
        percent(F.col("desire_count"), total, 1).alias("pct_of_all_desires"),
        _avg_rating().alias("avg_rating"),
        "negative_review_count",
        "product_count",
        "unique_reviewers",
        score.alias("opportunity_score"),
    )
    return scored.withColumn("rank", F.row_number().over(group.orderBy(*theme_order())))


def whitespace_summary(fct: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """Rank the focal brand's unmet-need themes.

    Over focal reviews with a desire and a theme: per theme the count, its
    share of all such reviews, the mean rating, negative reviews, distinct
    products and reviewers, and the opportunity score
    ``(count / total) * (5 - mean rating)``, ranked by score."""
    rows = focal_scope(fct, desires=True, themed=True)
    return _whitespace(rows, [], config.rating_scale_max)


def brand_whitespace_matrix(fct: DataFrame, products: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """The whitespace summary of every brand at once (exact brand spelling)."""
    rows = (
        fct.where(F.col("desire_flag") & F.col("desire_category").isNotNull())
        .select("product_id", "author_id", "rating", "sentiment_bucket", "desire_category")
        .join(products.select("product_id", "brand_name").where(F.col("brand_name").isNotNull()), "product_id")
    )
    return _whitespace(rows, ["brand_name"], config.rating_scale_max)


def market_periods(profiles: DataFrame) -> DataFrame:
    """The days from ``_from`` up to, not including, ``_until`` in which an author had a market.

    Of several profile rows for one day, the one with the greatest id holds.  An author's
    periods never overlap, so a review meets one at most."""
    daily = profiles.where(F.col("author_id").isNotNull() & F.col("valid_from").isNotNull()).groupBy("author_id", "valid_from").agg(
        F.max_by("market", "profile_id").alias("market"))
    until = F.lead("valid_from").over(Window.partitionBy("author_id").orderBy("valid_from"))
    return daily.select("author_id", "market", F.col("valid_from").alias("_from"), until.alias("_until"))


def market_whitespace(fct: DataFrame, profiles: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """Rank the focal brand's unmet-need themes within each market.

    A review belongs to the market its author had on the day of the review, ``unknown`` when
    there is none.  ``overall_rank`` is the rank of the theme over all markets."""
    rows = focal_scope(fct, desires=True, themed=True).select(
        "product_id", "author_id", "rating", "sentiment_bucket", "desire_category", "review_date")
    periods = market_periods(profiles).withColumnRenamed("author_id", "_author")
    day = F.col("review_date")
    held = (F.col("author_id") == F.col("_author")) & (day >= F.col("_from")) & (F.col("_until").isNull() | (day < F.col("_until")))
    placed = rows.join(periods, held, "left").withColumn("market", F.coalesce("market", F.lit("unknown")))
    overall = _whitespace(rows, [], config.rating_scale_max).select("desire_category", F.col("rank").alias("overall_rank"))
    return _whitespace(placed, ["market"], config.rating_scale_max).drop("product_count").join(overall, "desire_category").select(
        "market", "desire_category", "desire_count", "pct_of_all_desires", "avg_rating", "negative_review_count",
        "unique_reviewers", "opportunity_score", "rank", "overall_rank")


def _signal_rates(n: Column) -> dict[str, Column]:
    return {
        "desire_rate": percent(F.col("desire_count"), n),
        "positive_rate": percent(F.col("_positive"), n),
        "negative_rate": percent(F.col("_negative"), n),
    }


def _monthly(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    month = F.trunc("review_date", "month").alias("review_month")
    grouped = rows.groupBy(*by, month).agg(
        _count().alias("review_count"),
        *_rating_parts(),
        F.count_if("desire_flag").alias("desire_count"),
        F.count_if("complaint_flag").alias("complaint_count"),
        F.count_if(F.col("sentiment_bucket") == "positive").alias("_positive"),
        F.count_if(F.col("sentiment_bucket") == "negative").alias("_negative"),
    )
    n = F.col("review_count")
    rates = _signal_rates(n)
    return grouped.select(
        *by, "review_month", "review_count", _avg_rating().alias("avg_rating"), "desire_count",
        "complaint_count", rates["desire_rate"].alias("desire_rate"),
        rates["positive_rate"].alias("positive_rate"), rates["negative_rate"].alias("negative_rate"),
    )


def sentiment_over_time(fct: DataFrame) -> DataFrame:
    """Monthly focal volume, rating and signal rates; months without reviews are absent."""
    return _monthly(focal_scope(fct, dated=True), [])


def brand_monthly_trend(fct: DataFrame, products: DataFrame) -> DataFrame:
    """The monthly trend of every brand (exact spelling, NULL brands dropped)."""
    rows = fct.where(F.col("review_date").isNotNull()).join(
        products.select("product_id", "brand_name").where(F.col("brand_name").isNotNull()), "product_id"
    )
    return _monthly(rows, ["brand_name"])


def reliable_trend(monthly: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """Months with at least ``min_month_reviews`` reviews, numbered in date order."""
    kept = monthly.where(F.col("review_count") >= config.min_month_reviews)
    return kept.withColumn("position", F.row_number().over(Window.orderBy("review_month")))


def theme_monthly_trend(fct: DataFrame) -> DataFrame:
    """Monthly count, rating and in-month share of each focal theme."""
    rows = focal_scope(fct, desires=True, themed=True, dated=True)
    month = F.trunc("review_date", "month").alias("review_month")
    grouped = rows.groupBy(month, "desire_category").agg(_count().alias("desire_count"), *_rating_parts())
    month_total = F.sum("desire_count").over(Window.partitionBy("review_month"))
    return grouped.select(
        "review_month", "desire_category", "desire_count", _avg_rating().alias("avg_rating"),
        percent(F.col("desire_count"), month_total).alias("share_of_month"),
    )


def product_theme_counts(fct: DataFrame) -> DataFrame:
    """Per product and theme: reviews with the theme, those with a desire, mean rating."""
    return (
        fct.where(F.col("desire_category").isNotNull())
        .groupBy("product_id", "desire_category")
        .agg(_count().alias("review_count"), F.count_if("desire_flag").alias("desire_review_count"),
             *_rating_parts())
        .select("product_id", "desire_category", "review_count", "desire_review_count",
                _avg_rating().alias("avg_rating"))
    )


def product_performance(fct: DataFrame, products_dim: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """Score focal products by volume, satisfaction, desire and complaint signals.

    Focal reviews are aggregated per (product, theme) and rolled up per
    product, so the product dimension is joined to one row per product.  The
    top theme is the most frequent non-NULL theme, ties to the first name."""
    rows = focal_scope(fct)
    per_theme = rows.groupBy("product_id", "desire_category").agg(
        _count().alias("_n"),
        *_rating_parts(),
        F.count_if("is_recommended").alias("_recommended"),
        F.count_if("desire_flag").alias("_desires"),
        F.count_if("complaint_flag").alias("_complaints"),
    )
    per_product = per_theme.groupBy("product_id").agg(
        F.sum("_n").alias("review_count"),
        F.sum("_rating_sum").alias("_rating_sum"),
        F.sum("_rated").alias("_rated"),
        F.sum("_recommended").alias("_recommended"),
        F.sum("_desires").alias("desire_count"),
        F.sum("_complaints").alias("complaint_count"),
        F.min(F.when(F.col("desire_category").isNotNull(), F.struct((-F.col("_n")).alias("n"), F.col("desire_category").alias("c")))).alias("_top"),
    ).where(F.col("review_count") >= config.min_product_reviews)
    n = F.col("review_count")
    scored = per_product.join(
        products_dim.select("product_id", "product_name", "price_usd", "price_tier"), "product_id"
    ).select(
        "product_id", "product_name", "price_usd", "price_tier",
        n.cast("bigint").alias("review_count"),
        _avg_rating().alias("avg_rating"),
        percent(F.col("_recommended"), n).alias("pct_recommended"),
        F.col("desire_count").cast("bigint").alias("desire_count"),
        F.col("complaint_count").cast("bigint").alias("complaint_count"),
        percent(F.col("desire_count"), n).alias("desire_rate"),
        percent(F.col("complaint_count"), n).alias("complaint_rate"),
        round_ratio(F.col("desire_count").cast("decimal(38,0)") * F.col("complaint_count") * F.lit(100), n.cast("decimal(38,0)") * n, 4).alias("whitespace_score"),
        F.col("_top.c").alias("top_desire_category"),
    )
    order = Window.orderBy(F.col("whitespace_score").desc_nulls_last(), F.col("review_count").desc(), F.col("product_id").asc())
    return scored.withColumn("rank", F.row_number().over(order))


def competitor_benchmarks(fct: DataFrame, products_dim: DataFrame, brands_dim: DataFrame,
                          config: AnalysisConfig = DEFAULT) -> DataFrame:
    """Benchmark every brand with at least ``min_brand_reviews`` reviews.

    The fact is first reduced to (product, flags) counts per product, so the
    brand joins see one row per product rather than one per review."""
    per_product = fct.groupBy("product_id").agg(
        _count().alias("_n"),
        *_rating_parts(),
        F.count_if("is_recommended").alias("_recommended"),
        F.count_if("desire_flag").alias("_desires"),
        F.count_if("complaint_flag").alias("_complaints"),
    )
    divisions = brands_dim.where(F.col("brand_name").isNotNull()).groupBy(F.lower("brand_name").alias("_lower")) \
        .agg(F.min("division").alias("division"))
    rows = (
        per_product.join(products_dim.select("product_id", "brand").where(F.col("brand").isNotNull()), "product_id")
        .withColumn("_lower", F.lower("brand"))
        .join(divisions, "_lower")
    )
    grouped = rows.groupBy(F.col("brand").alias("brand_name")).agg(
        F.min("division").alias("division"),
        F.sum("_n").alias("review_count"),
        F.sum("_rating_sum").alias("_rating_sum"),
        F.sum("_rated").alias("_rated"),
        F.sum("_recommended").alias("_recommended"),
        F.sum("_desires").alias("_desires"),
        F.sum("_complaints").alias("_complaints"),
        F.count(F.lit(1)).alias("product_count"),
    ).where(F.col("review_count") >= config.min_brand_reviews)
    n = F.col("review_count")
    out = grouped.select(
        "brand_name", "division",
        focal_flag(F.col("brand_name"), config.focal_spellings).alias("is_focal"),
        n.cast("bigint").alias("review_count"),
        _avg_rating().alias("avg_rating"),
        percent(F.col("_recommended"), n).alias("pct_recommended"),
        percent(F.col("_desires"), n).alias("desire_rate"),
        percent(F.col("_complaints"), n).alias("complaint_rate"),
        F.col("product_count").cast("bigint").alias("product_count"),
    )
    return out.withColumn("rank", F.row_number().over(Window.orderBy(F.col("review_count").desc(), F.col("brand_name").asc())))


def division_benchmarks(fct: DataFrame, products_dim: DataFrame, brands_dim: DataFrame) -> DataFrame:
    """Review count, brands, rating, desire and complaint rates per division."""
    per_brand = fct.groupBy("product_id").agg(
        _count().alias("_n"), *_rating_parts(),
        F.count_if("desire_flag").alias("_desires"), F.count_if("complaint_flag").alias("_complaints"),
    )
    divisions = brands_dim.where(F.col("brand_name").isNotNull()).groupBy(F.lower("brand_name").alias("_lower")) \
        .agg(F.min("division").alias("division"))
    rows = (
        per_brand.join(products_dim.select("product_id", "brand"), "product_id")
        .withColumn("_lower", F.lower("brand"))
        .join(divisions, "_lower")
    )
    grouped = rows.groupBy("division").agg(
        F.sum("_n").alias("review_count"), F.countDistinct("brand").alias("brand_count"),
        F.sum("_rating_sum").alias("_rating_sum"), F.sum("_rated").alias("_rated"),
        F.sum("_desires").alias("_desires"), F.sum("_complaints").alias("_complaints"),
    )
    n = F.col("review_count")
    return grouped.select(
        "division", n.cast("bigint").alias("review_count"), "brand_count", _avg_rating().alias("avg_rating"),
        percent(F.col("_desires"), n).alias("desire_rate"), percent(F.col("_complaints"), n).alias("complaint_rate"),
    )


def price_tier_benchmarks(fct: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Focal versus other products by price tier: volume, products, rating and rates."""
    per_product = fct.groupBy("product_id", "is_focal").agg(
        _count().alias("_n"), *_rating_parts(),
        F.count_if("desire_flag").alias("_desires"), F.count_if("complaint_flag").alias("_complaints"),
    )
    rows = per_product.join(products_dim.select("product_id", "price_tier"), "product_id")
    grouped = rows.groupBy("is_focal", "price_tier").agg(
        F.sum("_n").alias("review_count"), F.countDistinct("product_id").alias("product_count"),
        F.sum("_rating_sum").alias("_rating_sum"), F.sum("_rated").alias("_rated"),
        F.sum("_desires").alias("_desires"), F.sum("_complaints").alias("_complaints"),
    )
    n = F.col("review_count")
    return grouped.select(
        "is_focal", "price_tier", n.cast("bigint").alias("review_count"), "product_count",
        _avg_rating().alias("avg_rating"), percent(F.col("_desires"), n).alias("desire_rate"),
        percent(F.col("_complaints"), n).alias("complaint_rate"),
    )


def approx_brand_reach(fct: DataFrame, products_dim: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct reviewers, and products, per brand.

    HyperLogLog++ registers are merged by their maximum, so neither row order nor
    partitioning changes the estimate.  A product has one row in ``products_dim``, which
    makes the product count exact."""
    brands = products_dim.select("product_id", "brand").where(F.col("brand").isNotNull())
    reach = fct.select("product_id", "author_id").join(brands, "product_id").groupBy("brand").agg(
        _count().alias("review_count"), F.approx_count_distinct("author_id", relative_error).cast("double").alias("reviewers"))
    products = fct.select("product_id").distinct().join(brands, "product_id").groupBy("brand").agg(F.count("*").cast("double").alias("products"))
    return reach.join(products, "brand").select(F.col("brand").alias("brand_name"), F.col("review_count").cast("bigint").alias("review_count"), "reviewers", "products")


def brand_spelling_conflicts(products: DataFrame) -> DataFrame:
    """Lower-cased brand names written in two or more exact spellings."""
    return (
        products.where(F.col("brand_name").isNotNull())
        .groupBy(F.lower("brand_name").alias("brand_lower"))
        .agg(F.array_sort(F.collect_set("brand_name")).alias("spellings"),
             F.countDistinct("product_id").alias("product_count"))
        .where(F.size("spellings") >= 2)
    )


def product_complaint_watch(fct: DataFrame) -> DataFrame:
    """Monthly complaint rate of every product against its rate over the twelve calendar months before."""
    monthly = fct.where(F.col("review_date").isNotNull()).groupBy("product_id", F.trunc("review_date", "month").alias("review_month")).agg(
        _count().alias("review_count"), F.count_if("complaint_flag").alias("_complaints"))
    number = F.year("review_month") * 12 + F.month("review_month")
    past_year = Window.partitionBy("product_id").orderBy(number).rangeBetween(-12, -1)
    compared = monthly.select(
        "product_id", "review_month", "review_count", percent(F.col("_complaints"), F.col("review_count")).alias("complaint_rate"),
        F.coalesce(F.sum("review_count").over(past_year), F.lit(0)).alias("prior_reviews"),
        percent(F.sum("_complaints").over(past_year), F.sum("review_count").over(past_year)).alias("prior_complaint_rate"))
    return compared.withColumn("rate_change", F.round(F.col("complaint_rate") - F.col("prior_complaint_rate"), 1))
