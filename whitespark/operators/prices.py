"""Prices against reviews: reactions to price changes, and what reviewers say about listed products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from whitespark.functions.labels import review_date
from whitespark.functions.matcher import any_of
from whitespark.functions.rounding import mean_rounded, percent
from whitespark.functions.text import unicode_lower
from whitespark.operators.star import found_terms
from whitespark.sources.rules import RuleSet

PRICE_THEME = "Price & Value"


def price_changes(raw: DataFrame) -> DataFrame:
    """Days on which a product's price differs from that of its previous priced day.

    The price of a day is the greatest one among the raw rows of that day."""
    daily = raw.select("product_id", review_date(F.col("submission_time")).alias("day"), "price_usd").where(
        "product_id is not null and day is not null and price_usd is not null").groupBy("product_id", "day").agg(
        F.max("price_usd").alias("new_price"))
    before = F.lag("new_price").over(Window.partitionBy("product_id").orderBy("day"))
    return daily.withColumn("old_price", before).where("old_price <> new_price")


def price_change_impact(labelled: DataFrame, raw: DataFrame, rules: RuleSet) -> DataFrame:
    """How reviews of a product differ before and after each change of its price.

    Each change ends one period of a product and starts the next.  Reviews are first counted
    by product and day, so that a window over a product holds no more rows than there are days."""
    talk = any_of(found_terms(labelled, rules), rules.ids_of("theme", PRICE_THEME))
    daily = labelled.where(F.col("review_date").isNotNull()).groupBy("product_id", F.col("review_date").alias("day")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_sum"), F.count("rating").alias("_rated"), F.count_if(talk).alias("_talk"))
    events = price_changes(raw).unionByName(daily, allowMissingColumns=True)
    # Rows of one day are peers, so reviews written on the day of a change fall into the new period.
    period = F.count("new_price").over(Window.partitionBy("product_id").orderBy("day"))
    periods = events.withColumn("_period", period).groupBy("product_id", "_period").agg(
        F.min(F.when(F.col("new_price").isNotNull(), F.col("day"))).alias("change_date"),
        F.max("old_price").alias("old_price"), F.max("new_price").alias("new_price"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("_n", "_sum", "_rated", "_talk")])
    after = F.struct("_n", "_sum", "_rated", "_talk")
    # The period before the first change is missing if it has no reviews.
    before = F.lag(after).over(Window.partitionBy("product_id").orderBy("_period"))

    def rating(part: str) -> Column:
        return mean_rounded(F.col(f"{part}._sum"), F.col(f"{part}._rated"))

    def price_talk(part: str) -> Column:
        return percent(F.col(f"{part}._talk"), F.col(f"{part}._n"))

    return periods.select("*", after.alias("_after"), before.alias("_before")).where("_period > 0").select(
        "product_id", "change_date", "old_price", "new_price",
        F.coalesce("_before._n", F.lit(0)).alias("reviews_before"), F.col("_after._n").alias("reviews_after"),
        rating("_before").alias("rating_before"), rating("_after").alias("rating_after"),
        price_talk("_before").alias("price_talk_before"), price_talk("_after").alias("price_talk_after"))


def _named(brand: str, name: str) -> list[Column]:
    """Brand and product name as they compare between catalog and reviews."""
    return [F.btrim(unicode_lower(F.col(c)), F.lit(" ")).alias(to) for c, to in ((brand, "brand"), (name, "product_name"))]


def listing_review_evidence(listings: DataFrame, fct: DataFrame, products_dim: DataFrame) -> DataFrame:
    """What reviewers say about each product that retailers list; products nobody reviews have no reviews.

    Brands and names compare without case and outer spaces.  Both sides are reduced to one row
    per product before they are joined, so that repeated cards never multiply reviews."""
    # The greatest (date, -price) is the smallest price on the latest date.
    listed = listings.where(F.col("layout") == "retailer").select(*_named("brand", "product_name"), "slug", "snapshot_date", "low_price").groupBy(
        "brand", "product_name").agg(F.countDistinct("slug").alias("source_count"),
                                     F.max(F.struct("snapshot_date", (-F.col("low_price")).alias("price"))).alias("_latest"))
    reviews = fct.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_sum"), F.count("rating").alias("_rated"),
                                            F.count_if("complaint_flag").alias("_complaints"))
    named = products_dim.select("product_id", *_named("brand", "product_name")).join(reviews, "product_id").groupBy("brand", "product_name").agg(
        *[F.sum(c).alias(c) for c in ("_n", "_sum", "_rated", "_complaints")])
    return listed.join(named, ["brand", "product_name"], "left").select(
        "brand", "product_name", "source_count", F.col("_latest.snapshot_date").alias("latest_date"), (-F.col("_latest.price")).alias("listed_price"),
        F.coalesce("_n", F.lit(0)).alias("review_count"), mean_rounded(F.col("_sum"), F.col("_rated")).alias("avg_rating"),
        percent(F.col("_complaints"), F.col("_n")).alias("complaint_rate"))
