"""Dashboard figures derived from the marts: KPIs, distributions, peers,
headlines, shares and projections.

These read results that are already aggregated (one row per theme, brand or
month), so their windows and joins run over a handful of rows.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from whitespark.config import DEFAULT, AnalysisConfig
from whitespark.functions.rounding import percent, round_ratio, scaled_decimal
from whitespark.operators.marts import focal_scope


def brand_kpis(fct: DataFrame) -> DataFrame:
    """One row of headline numbers for the focal brand, even with no reviews."""
    rows = focal_scope(fct)
    return rows.agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.sum("rating").alias("_s"),
        F.count("rating").alias("_r"),
        F.count_if("desire_flag").alias("desire_count"),
    ).select(
        F.col("total_reviews").cast("bigint"),
        round_ratio(F.col("_s"), F.col("_r"), 2).alias("avg_rating"),
        percent(F.col("desire_count"), F.col("total_reviews")).alias("desire_rate"),
        F.col("desire_count").cast("bigint"),
    )


def rating_distribution(fct: DataFrame) -> DataFrame:
    """Focal reviews per star rating; NULL ratings are one row."""
    return focal_scope(fct).groupBy("rating").agg(F.count(F.lit(1)).alias("review_count"))


def sentiment_breakdown(distribution: DataFrame) -> DataFrame:
    """Positive (4+), neutral (3) and negative (2 or less) counts; always three rows.
    NULL ratings are left out."""
    wide = distribution.agg(
        F.coalesce(F.sum(F.when(F.col("rating") >= 4, F.col("review_count"))), F.lit(0)).cast("bigint").alias("p"),
        F.coalesce(F.sum(F.when(F.col("rating") == 3, F.col("review_count"))), F.lit(0)).cast("bigint").alias("u"),
        F.coalesce(F.sum(F.when(F.col("rating") <= 2, F.col("review_count"))), F.lit(0)).cast("bigint").alias("n"),
    )
    return wide.selectExpr("stack(3, 'positive', p, 'neutral', u, 'negative', n) as (sentiment, review_count)")


def desire_one_in_n(kpis: DataFrame) -> DataFrame:
    """The focal desire rate as "one in N reviews", N rounded half to even
    from the already rounded rate; NULL for a zero or missing rate."""
    rate = F.col("desire_rate")
    exact = F.lit(100).cast("decimal(10,0)") / rate.cast("decimal(10,1)")
    return kpis.select(
        rate.alias("desire_rate"),
        F.when(rate > 0, F.bround(exact, 0).cast("bigint")).alias("one_in_n"),
    )


def theme_review_share(fct: DataFrame) -> DataFrame:
    """Each theme's focal desire count as a share of all focal reviews.

    One aggregation over focal reviews: rows without a themed desire form a
    NULL group, so the window over the (at most themes + 1) groups gives the
    total focal review count without a second scan or a join."""
    rows = focal_scope(fct)
    theme = F.when(F.col("desire_flag") & F.col("desire_category").isNotNull(), F.col("desire_category"))
    grouped = rows.groupBy(theme.alias("desire_category")).agg(F.count(F.lit(1)).alias("desire_count"))
    total = F.sum("desire_count").over(Window.partitionBy())
    return grouped.select(
        "desire_category", "desire_count", total.cast("bigint").alias("total_reviews"),
        percent(F.col("desire_count"), total).alias("review_share"),
    ).where(F.col("desire_category").isNotNull())


def top_peers(benchmarks: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """The ``peer_count`` non-focal brands with the most reviews."""
    peers = benchmarks.where(~F.col("is_focal")).drop("rank")
    order = Window.orderBy(F.col("review_count").desc(), F.col("brand_name").asc())
    return peers.withColumn("peer_rank", F.row_number().over(order)).where(F.col("peer_rank") <= config.peer_count)


PEER_COLUMNS = ("brand_name", "division", "is_focal", "review_count", "avg_rating", "desire_rate", "complaint_rate")


def peer_set(benchmarks: DataFrame, peers: DataFrame) -> DataFrame:
    """Focal benchmark rows together with the top peers (bag union)."""
    focal = benchmarks.where(F.col("is_focal")).select(*PEER_COLUMNS)
    return focal.unionByName(peers.select(*PEER_COLUMNS))


def peer_rankings(peers: DataFrame) -> DataFrame:
    """Positions of the peer set by average rating and by complaint rate, ascending."""
    by_rating = Window.orderBy(F.col("avg_rating").asc_nulls_last(), F.col("brand_name").asc())
    by_complaints = Window.orderBy(F.col("complaint_rate").asc_nulls_last(), F.col("brand_name").asc())
    return peers.select(
        "brand_name", "avg_rating", "complaint_rate",
        F.row_number().over(by_rating).alias("rating_position"),
        F.row_number().over(by_complaints).alias("complaint_position"),
    )


def peer_rating_delta(benchmarks: DataFrame, peers: DataFrame) -> DataFrame:
    """Focal rating minus the unweighted mean of the top peers' ratings.

    The focal rating is that of the focal row with the most reviews (0 when
    none); the difference is computed exactly from the two-place ratings and
    rounded half up on its magnitude; ``above`` when it is zero or more.  Both
    sides are tagged and reduced in one global aggregation."""
    tagged = benchmarks.where(F.col("is_focal")).select(
        "brand_name", "review_count", "avg_rating", F.lit(True).alias("_focal")
    ).unionByName(peers.select("brand_name", "review_count", "avg_rating", F.lit(False).alias("_focal")))
    peer_rating = F.when(~F.col("_focal"), F.col("avg_rating"))
    both = tagged.agg(
        F.min(F.when(F.col("_focal"), F.struct((-F.col("review_count")).alias("n"), F.col("brand_name").alias("b"),
                                               F.col("avg_rating").alias("r")))).alias("_f"),
        F.count(peer_rating).alias("_k"),
        F.sum(scaled_decimal(peer_rating, 2)).alias("_s"),
        F.avg(peer_rating).alias("_mean"),
    ).withColumn("focal_rating", F.coalesce(F.col("_f.r"), F.lit(0.0)))
    k = F.col("_k")
    focal_units = scaled_decimal(F.col("focal_rating"), 2)
    exact_num = F.when(k > 0, focal_units * k - F.col("_s")).otherwise(focal_units)
    exact_den = F.when(k > 0, k * 100).otherwise(F.lit(100))
    delta = round_ratio(exact_num, exact_den, 2)
    return both.select(
        "focal_rating",
        F.coalesce(F.col("_mean"), F.lit(0.0)).alias("peer_mean"),
        delta.alias("delta"),
        F.when(delta >= 0, F.lit("above")).otherwise(F.lit("below")).alias("direction"),
    )


def headline_themes(summary: DataFrame) -> DataFrame:
    """The theme with most desire reviews and the one with the lowest average
    rating (NULL last); ties to more reviews, then the first name."""
    picks = summary.agg(
        F.min(F.struct((-F.col("desire_count")).alias("k"), F.col("desire_category").alias("c"),
                       F.col("desire_count").alias("n"), F.col("avg_rating").alias("r"))).alias("vol"),
        F.min(F.struct(F.col("avg_rating").isNull().alias("z"), F.col("avg_rating").alias("a"),
                       (-F.col("desire_count")).alias("k"), F.col("desire_category").alias("c"),
                       F.col("desire_count").alias("n"), F.col("avg_rating").alias("r"))).alias("fru"),
    )
    vol = picks.where(F.col("vol").isNotNull()).select(
        F.lit("top_volume").alias("headline"), F.col("vol.c").alias("desire_category"),
        F.col("vol.n").alias("desire_count"), F.col("vol.r").alias("avg_rating"))
    fru = picks.where(F.col("fru").isNotNull()).select(
        F.lit("top_frustration").alias("headline"), F.col("fru.c").alias("desire_category"),
        F.col("fru.n").alias("desire_count"), F.col("fru.r").alias("avg_rating"))
    return vol.unionByName(fru)


def theme_gap_vs_peers(fct: DataFrame, products_dim: DataFrame, peers: DataFrame) -> DataFrame:
    """Theme shares among focal desires against those among top-peer desires.

    The peer list holds at most ``peer_count`` rows, so it is broadcast to tag
    fact rows with their side; the fact never shuffles for it."""
    themed = fct.where(F.col("desire_flag") & F.col("desire_category").isNotNull())
    peer_names = F.broadcast(peers.select(F.col("brand_name").alias("brand"), F.lit(1).alias("_peer")).distinct())
    # One pass over the labelled reviews; both sides come from its counts.
    counted = themed.groupBy("product_id", "desire_category").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.coalesce(F.col("is_focal"), F.lit(False))).alias("_focal"))
    both = (
        counted.join(products_dim.select("product_id", "brand"), "product_id", "left").join(peer_names, "brand", "left")
        .groupBy("desire_category").agg(
            F.sum("_focal").cast("bigint").alias("focal_count"),
            F.coalesce(F.sum(F.col("_n") * F.col("_peer")), F.lit(0)).cast("bigint").alias("peer_count"))
        .where("focal_count > 0 or peer_count > 0")
    )
    whole = Window.partitionBy()
    fshare = F.coalesce(percent(F.col("focal_count"), F.sum("focal_count").over(whole)), F.lit(0.0))
    pshare = F.coalesce(percent(F.col("peer_count"), F.sum("peer_count").over(whole)), F.lit(0.0))
    return both.select("desire_category", "focal_count", "peer_count",
                       fshare.alias("focal_share"), pshare.alias("peer_share")) \
        .withColumn("share_gap", F.round(F.col("focal_share") - F.col("peer_share"), 1))


def concept_lookup(summary: DataFrame, concepts: DataFrame) -> DataFrame:
    """Every ranked theme with its planned product concept (NULLs when none)."""
    c = concepts.select("desire_category", "concept_name", "positioning", "consumer", "price_tier", "gap")
    return summary.select("desire_category", "rank").join(c, "desire_category", "left")


def revenue_projection(summary: DataFrame, concepts: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """Buyers, customers and revenue per theme with a priced concept.

    buyers = count / review_rate, customers = buyers * trial_rate and revenue
    = customers * price.  The rates are taken as exact fractions, so each
    figure is one integer ratio converted to the nearest double."""
    per_buyer = 1 / Fraction(str(config.review_rate))
    per_customer = per_buyer * Fraction(str(config.trial_rate))
    priced = concepts.where(F.col("price_usd").isNotNull()).select("desire_category", "price_usd")
    count = F.col("desire_count").cast("decimal(38,0)")

    def ratio(num: Fraction) -> object:
        return (count * F.lit(num.numerator)).cast("double") / F.lit(float(num.denominator))

    revenue = (count * F.lit(per_customer.numerator) * F.col("price_usd").cast("decimal(38,10)")) \
        / F.lit(per_customer.denominator).cast("decimal(38,0)")
    return summary.select("desire_category", "desire_count").join(priced, "desire_category").select(
        "desire_category", "desire_count", "price_usd",
        ratio(per_buyer).alias("buyers"), ratio(per_customer).alias("customers"),
        revenue.cast("double").alias("revenue"),
    )


def competitive_gap_ranking(fct: DataFrame, products_dim: DataFrame, summary: DataFrame, peers: DataFrame) -> DataFrame:
    """Rank the focal themes by demand, dissatisfaction and how badly the top peers serve them.

    A theme's place is the sum of its places on the three axes, equal values sharing one, so
    a theme that is nowhere worse and somewhere better than another always ranks before it."""
    served = ~F.col("desire_flag") & (F.col("sentiment_bucket") == "positive")
    counted = fct.where(F.col("desire_category").isNotNull()).groupBy("product_id", "desire_category").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(served).alias("_served"))
    # The peer list has ``peer_count`` rows.
    by_theme = counted.join(products_dim.select("product_id", F.col("brand").alias("brand_name")), "product_id").join(
        F.broadcast(peers.select("brand_name")), "brand_name", "left_semi").groupBy("desire_category").agg(
        F.sum("_n").alias("_n"), F.sum("_served").alias("_served"))
    themes = summary.select("desire_category", "desire_count", "avg_rating").join(by_theme, "desire_category", "left").select(
        "desire_category", "desire_count", "avg_rating", F.coalesce("_n", F.lit(0)).alias("peer_reviews"),
        percent(F.col("_served"), F.col("_n")).alias("peer_served_pct"))
    axes = (F.desc("desire_count"), F.coalesce("avg_rating", F.lit(5.0)), F.coalesce("peer_served_pct", F.lit(0.0)))
    places = sum((F.dense_rank().over(Window.orderBy(axis)) for axis in axes), F.lit(0))
    return themes.withColumn("_places", places).withColumn(
        "gap_rank", F.row_number().over(Window.orderBy("_places", F.desc("desire_count"), "desire_category"))).drop("_places")


def theme_movement(previous: DataFrame, current: DataFrame) -> DataFrame:
    """How every theme moved between two whitespace summaries; a theme missing from one counts 0 there."""
    joined = previous.alias("p").join(current.alias("c"), "desire_category", "full")
    count = [F.coalesce(F.col(f"{side}.desire_count"), F.lit(0)) for side in "pc"]
    return joined.select(
        "desire_category", count[0].alias("previous_count"), count[1].alias("current_count"), (count[1] - count[0]).alias("count_change"),
        F.col("p.opportunity_score").alias("previous_score"), F.col("c.opportunity_score").alias("current_score"),
        F.col("p.rank").alias("previous_rank"), F.col("c.rank").alias("current_rank"), (F.col("p.rank") - F.col("c.rank")).alias("rank_change"))
