"""Who voices the unmet needs: repeat reviewers, skin profiles and the other brands they review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from whitespark.config import DEFAULT, AnalysisConfig
from whitespark.functions.labels import focal_flag
from whitespark.functions.rounding import mean_rounded, percent
from whitespark.operators.marts import focal_scope


def reviewer_repeat_rate(fct: DataFrame) -> DataFrame:
    """Per theme, the share of its reviewers who review more than one focal product.

    Reviews are first reduced to one row per author, with the themes of the author's desires
    (no more than there are themes)."""
    theme = F.when(F.col("desire_flag"), F.col("desire_category"))
    authors = focal_scope(fct).where(F.col("author_id").isNotNull()).groupBy("author_id").agg(
        (F.min("product_id") != F.max("product_id")).alias("_repeats"), F.collect_set(theme).alias("_themes"))
    return authors.select("_repeats", F.explode("_themes").alias("desire_category")).groupBy("desire_category").agg(
        F.count(F.lit(1)).alias("reviewers"), F.count_if("_repeats").alias("repeat_reviewers"),
    ).withColumn("repeat_rate", percent(F.col("repeat_reviewers"), F.col("reviewers")))


def skin_profile_needs(fct: DataFrame) -> DataFrame:
    """How much each theme weighs among the desires of every skin type and skin tone.

    Every review also counts towards one profile of all reviewers, which gives the overall
    share in the same pass."""

    def profile(column: str) -> Column:
        return F.struct(F.lit(column).alias("attribute"), F.lower(F.btrim(F.col(column), F.lit(" "))).alias("profile"))

    everyone = F.struct(F.lit("").alias("attribute"), F.lit("everyone").alias("profile"))
    rows = focal_scope(fct, desires=True, themed=True).select(
        "desire_category", "rating", F.explode(F.array(profile("skin_type"), profile("skin_tone"), everyone)).alias("_p"))
    counted = rows.where(F.col("_p.profile") != "").groupBy("_p.attribute", "_p.profile", "desire_category").agg(
        F.count(F.lit(1)).alias("desire_count"), F.sum("rating").alias("_sum"), F.count("rating").alias("_rated"))
    share = percent(F.col("desire_count"), F.sum("desire_count").over(Window.partitionBy("attribute", "profile")))
    overall = F.max(F.when(F.col("attribute") == "", F.col("profile_share"))).over(Window.partitionBy("desire_category"))
    return counted.withColumn("profile_share", share).withColumn("overall_share", overall).where(F.col("attribute") != "").select(
        "attribute", "profile", "desire_category", "desire_count", mean_rounded(F.col("_sum"), F.col("_rated")).alias("avg_rating"),
        "profile_share", "overall_share")


def brand_cross_shopping(fct: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Other brands that the focal brand's reviewers review, and how they rate both.

    Reviews are first reduced to one row per author and brand; windows over an author then
    hold no more rows than there are brands."""
    rows = fct.where(F.col("author_id").isNotNull()).select("author_id", "product_id", "rating", "is_focal").join(
        products_dim.select("product_id", F.col("brand").alias("brand_name")), "product_id")
    per_author = rows.groupBy("author_id", "brand_name", "is_focal").agg(F.sum("rating").alias("_sum"), F.count("rating").alias("_rated"))
    author = Window.partitionBy("author_id")
    focal = F.col("is_focal")
    first = F.row_number().over(author.orderBy(focal.desc_nulls_last(), "brand_name")) == 1
    shoppers = per_author.select(
        "brand_name", "is_focal", "_sum", "_rated", first.alias("_first"), F.max(focal).over(author).alias("_shops"),
        F.sum(F.when(focal, F.col("_sum"))).over(author).alias("_focal_sum"),
        F.sum(F.when(focal, F.col("_rated"))).over(author).alias("_focal_rated")).where("_shops")
    brands = shoppers.groupBy("brand_name", "is_focal").agg(
        F.count(F.lit(1)).alias("shared_reviewers"), F.count_if("_first").alias("_firsts"),
        *[F.sum(c).alias(c) for c in ("_sum", "_rated", "_focal_sum", "_focal_rated")])
    reviewers = F.sum("_firsts").over(Window.partitionBy())  # one row for each brand
    return brands.withColumn("_all", reviewers).where(~focal & F.col("brand_name").isNotNull()).select(
        "brand_name", "shared_reviewers", percent(F.col("shared_reviewers"), F.col("_all")).alias("pct_of_focal_reviewers"),
        mean_rounded(F.col("_focal_sum"), F.col("_focal_rated")).alias("focal_avg_rating"),
        mean_rounded(F.col("_sum"), F.col("_rated")).alias("brand_avg_rating"))


def brand_after_need(fct: DataFrame, products_dim: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """Brands that reviewers turn to after voicing an unmet need with the focal brand.

    An author's next brands are those of the first later day with reviews, counted from the day
    a theme was first voiced.  ``usual_pct`` counts from the first focal review of any kind, so
    a ``move_pct`` above it speaks for the need as the cause.  Reviews are first reduced to one
    row per author and day; a window over an author holds no more rows than there are days."""
    rows = fct.where(F.col("author_id").isNotNull() & F.col("review_date").isNotNull()).select(
        "author_id", "review_date", "product_id", "is_focal", "desire_flag", "desire_category").join(
        products_dim.select("product_id", "brand").where(F.col("brand").isNotNull()), "product_id")
    days = rows.groupBy("author_id", "review_date").agg(
        F.collect_set("brand").alias("_brands"), F.max("is_focal").alias("_focal"),
        F.collect_set(F.when(F.col("is_focal") & F.col("desire_flag"), F.col("desire_category"))).alias("_themes"))
    following = F.lead("_brands").over(Window.partitionBy("author_id").orderBy("review_date"))
    # A NULL theme stands for any focal review, and a NULL brand for the author, moved or not.
    starts = days.withColumn("_next", following).where("_focal").select(
        "author_id", "review_date", "_next", F.explode(F.array_append("_themes", F.lit(None).cast("string"))).alias("desire_category"))
    first = starts.groupBy("author_id", "desire_category").agg(F.min_by("_next", "review_date").alias("_next"))
    brands = F.array_append(F.coalesce("_next", F.array().cast("array<string>")), F.lit(None).cast("string"))
    counted = first.select("desire_category", F.explode(brands).alias("next_brand")).groupBy("desire_category", "next_brand").agg(
        F.count(F.lit(1)).alias("movers"))
    # From here on there is one row for each theme and brand.
    reviewers = F.max(F.when(F.col("next_brand").isNull(), F.col("movers"))).over(Window.partitionBy("desire_category"))
    shares = counted.withColumn("reviewers", reviewers).withColumn("move_pct", percent(F.col("movers"), F.col("reviewers")))
    usual = F.max(F.when(F.col("desire_category").isNull(), F.col("move_pct"))).over(Window.partitionBy("next_brand"))
    return shares.withColumn("usual_pct", F.coalesce(usual, F.lit(0.0))).where("desire_category is not null and next_brand is not null").select(
        "desire_category", "next_brand", focal_flag(F.col("next_brand"), config.focal_spellings).alias("is_focal"),
        "reviewers", "movers", "move_pct", "usual_pct")
