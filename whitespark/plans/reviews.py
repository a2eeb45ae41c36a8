"""Review jobs: each reads a data folder and returns one result.

``data_dir`` holds ``review_feed``, ``rule_terms``, ``brand_divisions``,
``theme_concepts``, ``reviewer_profiles`` and ``snapshot_files`` as Parquet tables.  The focal brand and thresholds come
from ``AnalysisConfig``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from whitespark.operators import audience, confidence, evidence, insights, lexicon, marts, prices, staging, star
from whitespark.operators.catalog import extract_listings
from whitespark.plans.model import ReviewModel
from whitespark.session import stored
from whitespark.sources import snapshots
from whitespark.sources.tables import read_table, snapshot_files


def stg_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated reviews with key, integer rating, date and recommended flag."""
    return ReviewModel(spark, data_dir).stg_reviews


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per product with its price tier."""
    return ReviewModel(spark, data_dir).stg_products


def fct_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review of every brand with focal flag, sentiment, complaint, desire and theme."""
    return ReviewModel(spark, data_dir).fct_reviews


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension with the product-level division rule."""
    return ReviewModel(spark, data_dir).dim_products


def dim_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand dimension: one row per exact spelling with id and division."""
    return ReviewModel(spark, data_dir).dim_brands


def distinct_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct brand spellings among current products."""
    return star.distinct_brands(ReviewModel(spark, data_dir).stg_products)


def whitespace_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The focal brand's unmet-need themes ranked by opportunity score."""
    return ReviewModel(spark, data_dir).whitespace_summary


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Focal products scored by volume, satisfaction, desire and complaint signals."""
    return ReviewModel(spark, data_dir).product_performance


def sentiment_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly focal review volume, rating and signal rates."""
    return ReviewModel(spark, data_dir).sentiment_over_time


def competitor_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every brand with enough reviews, benchmarked on rating and signal rates."""
    return ReviewModel(spark, data_dir).store_products().competitor_benchmarks


def reliable_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Focal months with enough reviews, numbered in date order."""
    m = ReviewModel(spark, data_dir)
    return marts.reliable_trend(m.sentiment_over_time, m.config)


def brand_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Focal review total, average rating, desire rate and desire count."""
    return ReviewModel(spark, data_dir).brand_kpis


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Focal reviews per star rating."""
    return ReviewModel(spark, data_dir).rating_distribution


def sentiment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Focal positive, neutral and negative review counts."""
    return ReviewModel(spark, data_dir).sentiment_breakdown


def desire_one_in_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """The focal desire rate as "one in N reviews"."""
    return ReviewModel(spark, data_dir).desire_one_in_n


def theme_review_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Theme desire counts as shares of all focal reviews."""
    return ReviewModel(spark, data_dir).theme_review_share


def top_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The non-focal brands with the most reviews."""
    return ReviewModel(spark, data_dir).store_products().top_peers


def peer_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Focal benchmark rows with the top peers."""
    return ReviewModel(spark, data_dir).store_products().peer_set


def peer_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The peer set ordered by rating and by complaint rate."""
    return ReviewModel(spark, data_dir).store_products().peer_rankings


def peer_rating_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """The focal rating against the mean of the top peers."""
    return ReviewModel(spark, data_dir).store_products().peer_rating_delta


def headline_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest-volume and the lowest-rated theme."""
    return ReviewModel(spark, data_dir).headline_themes


def concept_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked themes with their planned product concepts."""
    return ReviewModel(spark, data_dir).concept_lookup


def revenue_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers, customers and revenue per theme with a priced concept."""
    from whitespark.operators.insights import revenue_projection as project

    m = ReviewModel(spark, data_dir)
    return project(m.whitespace_summary, m.concepts, m.config)


def desire_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The capped list of focal desire reviews with product names."""
    return ReviewModel(spark, data_dir).desire_evidence


def browse_theme(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first evidence reviews of every theme."""
    return ReviewModel(spark, data_dir).browse_theme


def keyword_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Focal desire reviews scored by their theme's quote keywords."""
    m = ReviewModel(spark, data_dir)
    return evidence.keyword_scores(m.focal_labelled_reviews, m.rules)


def best_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """One representative low-rated quote per theme."""
    return ReviewModel(spark, data_dir).best_quote


def theme_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated quote where one exists, else the computed best quote."""
    return ReviewModel(spark, data_dir).theme_quotes


def opportunity_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """One launch brief row per theme."""
    model = ReviewModel(spark, data_dir)
    # Five inputs of the brief read the labelled reviews; they are labelled once.
    model.use("focal_labelled_reviews", stored(model.focal_labelled_reviews, "focal-reviews"))
    return model.opportunity_brief


def review_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review keys shared by distinct deduplicated reviews."""
    return staging.review_key_collisions(ReviewModel(spark, data_dir).stg_reviews)


def duplicate_review_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows repeating the dedup key, with copies and variants."""
    return staging.duplicate_review_groups(ReviewModel(spark, data_dir).raw)


def raw_review_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, empty and malformed values per raw column."""
    m = ReviewModel(spark, data_dir)
    return staging.raw_review_profile(m.feed, m.config)


def brand_whitespace_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whitespace summary of every brand."""
    m = ReviewModel(spark, data_dir).store_products()
    return marts.brand_whitespace_matrix(m.fct_reviews, m.stg_products, m.config)


def brand_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly volume, rating and signal rates of every brand."""
    m = ReviewModel(spark, data_dir).store_products()
    return marts.brand_monthly_trend(m.fct_reviews, m.stg_products)


def theme_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly count, rating and share of each focal theme."""
    return marts.theme_monthly_trend(ReviewModel(spark, data_dir).focal_fct_reviews)


def product_theme_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and theme, mentions and desire mentions."""
    return marts.product_theme_counts(ReviewModel(spark, data_dir).fct_reviews)


def theme_gap_vs_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Theme shares among focal desires against the top peers'."""
    from whitespark.operators.insights import theme_gap_vs_peers as gap

    m = ReviewModel(spark, data_dir)
    return gap(m.fct_reviews, m.dim_products, m.top_peers)


def brand_spelling_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brands written in several spellings that a case-insensitive join merges."""
    return marts.brand_spelling_conflicts(ReviewModel(spark, data_dir).stg_products)


def division_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating, desire and complaint rates per company division."""
    m = ReviewModel(spark, data_dir).store_products()
    return marts.division_benchmarks(m.fct_reviews, m.dim_products, m.dim_brands)


def price_tier_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Focal and other products compared by price tier."""
    m = ReviewModel(spark, data_dir).store_products()
    return marts.price_tier_benchmarks(m.fct_reviews, m.dim_products)


def approx_brand_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reviewers and products per brand."""
    m = ReviewModel(spark, data_dir).store_products()
    return marts.approx_brand_reach(m.fct_reviews, m.dim_products)


def review_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-month forecast of focal review and desire volume from the monthly trend."""
    from whitespark.operators.forecast import review_volume_forecast as forecast

    return forecast(ReviewModel(spark, data_dir).sentiment_over_time, horizon=6)


def desire_text_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Focal desire texts grouped into data-driven clusters, described by their words."""
    from whitespark.operators.clusters import cluster_desire_texts, describe_clusters, desire_texts

    texts = stored(desire_texts(ReviewModel(spark, data_dir).focal_fct_reviews), "desire-texts")
    return describe_clusters(cluster_desire_texts(texts, k=8))


def rule_term_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews matched by each complaint, desire and theme term."""
    from whitespark.operators.lexicon import rule_term_hits as hits

    m = ReviewModel(spark, data_dir)
    return hits(m.labelled_reviews, m.rule_terms, m.rules)


def theme_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often two themes are voiced in the same focal review."""
    m = ReviewModel(spark, data_dir)
    return lexicon.theme_cooccurrence(m.focal_labelled_reviews, m.rules)


def theme_inner_word_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label changes if rule terms no longer matched inside other words."""
    m = ReviewModel(spark, data_dir)
    return lexicon.theme_inner_word_audit(m.fct_reviews, m.rules)


def reviewer_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each theme's reviewers who review several focal products."""
    return audience.reviewer_repeat_rate(ReviewModel(spark, data_dir).focal_fct_reviews)


def skin_profile_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Theme weights for each skin type and skin tone."""
    return audience.skin_profile_needs(ReviewModel(spark, data_dir).focal_fct_reviews)


def brand_cross_shopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Other brands that focal reviewers review, with both ratings."""
    m = ReviewModel(spark, data_dir)
    return audience.brand_cross_shopping(m.fct_reviews, m.dim_products)


def product_complaint_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly complaint rate of every product against its own past year."""
    return marts.product_complaint_watch(ReviewModel(spark, data_dir).fct_reviews)


def competitive_gap_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Focal themes ranked by demand, dissatisfaction and weak service by the top peers."""
    m = ReviewModel(spark, data_dir)
    # Three inputs read the labels, none the texts; reviews are labelled once.
    labelled = m.use("fct_reviews", stored(m.fct_reviews.drop("review_text", "review_title", "desire_text"), "review-labels"))
    m.use("focal_fct_reviews", labelled)
    return insights.competitive_gap_ranking(labelled, m.dim_products, m.whitespace_summary, m.top_peers)


def _labels_only(model: ReviewModel) -> DataFrame:
    """Focal reviews without their texts, labelled once for several readers."""
    columns = ("product_id", "author_id", "rating", "review_date", "is_focal", "sentiment_bucket", "desire_flag", "desire_category")
    return model.use("focal_fct_reviews", stored(model.focal_fct_reviews.select(*columns), "focal-labels"))


def market_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """The focal brand's unmet-need themes ranked within each market."""
    m = ReviewModel(spark, data_dir)
    profiles = read_table(spark, data_dir, "reviewer_profiles", ["profile_id", "author_id", "market", "valid_from"])
    return marts.market_whitespace(_labels_only(m), profiles, m.config)


def theme_rank_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each theme would rank first, had other reviewers written."""
    m = ReviewModel(spark, data_dir)
    return confidence.theme_rank_confidence(_labels_only(m), m.whitespace_summary, m.config)


def brand_after_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brands that reviewers turn to after voicing a need, against what is usual."""
    m = ReviewModel(spark, data_dir).store_products()
    return audience.brand_after_need(m.fct_reviews, m.dim_products, m.config)


def missing_theme_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases typical of desire reviews that got no theme."""
    return lexicon.missing_theme_phrases(ReviewModel(spark, data_dir).fct_reviews)


def price_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews of a product before and after each change of its price."""
    m = ReviewModel(spark, data_dir)
    return prices.price_change_impact(m.labelled_reviews, m.raw, m.rules)


def listing_review_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product that retailers list, with what reviewers say about it."""
    m = ReviewModel(spark, data_dir).store_products()
    listings = extract_listings(snapshots.snapshot_lines(snapshots.read_snapshots(snapshot_files(spark, data_dir))))
    return prices.listing_review_evidence(listings, m.fct_reviews, m.dim_products)
