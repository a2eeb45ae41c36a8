"""The review model of one data folder: raw feed, staging, star and marts as lazy DataFrames."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whitespark.config import DEFAULT, AnalysisConfig
from whitespark.functions.labels import focal_flag
from whitespark.operators import evidence, insights, marts, staging, star
from whitespark.session import stored
from whitespark.sources.reviews import conform_raw
from whitespark.sources.rules import RuleSet
from whitespark.sources.tables import read_table, review_feed


class ReviewModel:
    """Builds each layer on first use; every attribute is an unevaluated plan."""

    def __init__(self, spark: SparkSession, data_dir: str, config: AnalysisConfig = DEFAULT,
                 raw: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.config = config
        self._raw = raw

    # Inputs -----------------------------------------------------------------
    @cached_property
    def feed(self) -> DataFrame:
        return review_feed(self.spark, self.data_dir)

    @cached_property
    def raw(self) -> DataFrame:
        """The conformed raw review table."""
        return self._raw if self._raw is not None else conform_raw(self.feed, self.config)

    @cached_property
    def rule_terms(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "rule_terms", ["term_id", "rule", "label", "priority", "term"])

    @cached_property
    def rules(self) -> RuleSet:
        return RuleSet.from_table(self.rule_terms)

    @cached_property
    def divisions(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "brand_divisions", ["brand_lower", "division"])

    @cached_property
    def concepts(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "theme_concepts")

    # Staging and star -------------------------------------------------------
    @cached_property
    def stg_reviews(self) -> DataFrame:
        return staging.stg_reviews(self.raw, self.config)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.raw, self.config)

    @cached_property
    def labelled_reviews(self) -> DataFrame:
        """Every review with its labels and the ids of its rule terms."""
        return star.labelled_reviews(self.stg_reviews, self.stg_products, self.rules, self.config)

    @cached_property
    def fct_reviews(self) -> DataFrame:
        return self.labelled_reviews.select(*star.FACT_COLUMNS)

    def store_products(self) -> "ReviewModel":
        """Store the current products, for jobs in which several layers read them."""
        self.use("stg_products", stored(self.stg_products, "products"))
        return self

    @cached_property
    def focal_fct_reviews(self) -> DataFrame:
        """The fact restricted to focal reviews, for jobs that read nothing else."""
        return self.focal_labelled_reviews.select(*star.FACT_COLUMNS)

    @cached_property
    def focal_labelled_reviews(self) -> DataFrame:
        """Focal reviews with their labels and the ids of their rule terms.

        The focal products are stored first: read back, their true size lets Spark
        broadcast them, so the raw rows are reduced to the focal brand where they
        are read, and only its text is shuffled and scanned for terms.  Dedup groups
        never span products, so the rows equal the focal rows of the full
        fact."""
        focal = self.stg_products.where(F.coalesce(focal_flag(F.col("brand_name"), self.config.focal_spellings),
                                                   F.lit(False)))
        focal = stored(focal, "focal-products")
        raw = self.raw.join(focal.select("product_id"), "product_id", "left_semi")
        return star.labelled_reviews(staging.stg_reviews(raw, self.config), focal, self.rules, self.config)

    @cached_property
    def dim_products(self) -> DataFrame:
        return star.dim_products(self.stg_products, self.config)

    @cached_property
    def dim_brands(self) -> DataFrame:
        return star.dim_brands(self.stg_products, self.divisions, self.config)

    # Marts ------------------------------------------------------------------
    @cached_property
    def whitespace_summary(self) -> DataFrame:
        return marts.whitespace_summary(self.focal_fct_reviews, self.config)

    @cached_property
    def product_performance(self) -> DataFrame:
        return marts.product_performance(self.focal_fct_reviews, self.dim_products, self.config)

    @cached_property
    def sentiment_over_time(self) -> DataFrame:
        return marts.sentiment_over_time(self.focal_fct_reviews)

    @cached_property
    def competitor_benchmarks(self) -> DataFrame:
        return marts.competitor_benchmarks(self.fct_reviews, self.dim_products, self.dim_brands, self.config)

    # Dashboard --------------------------------------------------------------
    @cached_property
    def brand_kpis(self) -> DataFrame:
        return insights.brand_kpis(self.focal_fct_reviews)

    @cached_property
    def rating_distribution(self) -> DataFrame:
        return insights.rating_distribution(self.focal_fct_reviews)

    @cached_property
    def sentiment_breakdown(self) -> DataFrame:
        return insights.sentiment_breakdown(self.rating_distribution)

    @cached_property
    def desire_one_in_n(self) -> DataFrame:
        return insights.desire_one_in_n(self.brand_kpis)

    @cached_property
    def theme_review_share(self) -> DataFrame:
        return insights.theme_review_share(self.focal_fct_reviews)

    @cached_property
    def top_peers(self) -> DataFrame:
        return insights.top_peers(self.competitor_benchmarks, self.config)

    @cached_property
    def peer_set(self) -> DataFrame:
        return insights.peer_set(self.competitor_benchmarks, self.top_peers)

    @cached_property
    def peer_rankings(self) -> DataFrame:
        return insights.peer_rankings(self.peer_set)

    @cached_property
    def peer_rating_delta(self) -> DataFrame:
        return insights.peer_rating_delta(self.competitor_benchmarks, self.top_peers)

    @cached_property
    def headline_themes(self) -> DataFrame:
        return insights.headline_themes(self.whitespace_summary)

    @cached_property
    def concept_lookup(self) -> DataFrame:
        return insights.concept_lookup(self.whitespace_summary, self.concepts)

    @cached_property
    def desire_evidence(self) -> DataFrame:
        return evidence.desire_evidence(self.focal_fct_reviews, self.dim_products, self.config)

    @cached_property
    def browse_theme(self) -> DataFrame:
        return evidence.browse_theme(self.desire_evidence, None, self.config)

    @cached_property
    def best_quote(self) -> DataFrame:
        return evidence.best_quote(self.focal_labelled_reviews, self.rules, evidence.theme_labels(self.rule_terms), self.config)

    @cached_property
    def theme_quotes(self) -> DataFrame:
        return evidence.theme_quotes(self.best_quote, self.concepts)

    @cached_property
    def opportunity_brief(self) -> DataFrame:
        return evidence.opportunity_brief(self.whitespace_summary, self.theme_review_share, self.concept_lookup,
                                          self.theme_quotes, self.headline_themes)

    def use(self, name: str, df: DataFrame) -> DataFrame:
        """Make ``df`` (for example a stored copy) the model's ``name`` layer, so
        later layers read it instead of recomputing it."""
        self.__dict__[name] = df
        return df
