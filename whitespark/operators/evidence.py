"""Review evidence behind the themes: capped evidence lists, keyword scores,
representative quotes and the per-theme launch brief."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from whitespark.config import DEFAULT, AnalysisConfig
from whitespark.functions.matcher import count_of
from whitespark.operators.marts import focal_scope
from whitespark.operators.star import found_terms
from whitespark.sources.rules import RuleSet


def desire_evidence(fct: DataFrame, products_dim: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """The first ``evidence_limit`` focal desire reviews by review_id, then text.

    A global top-k: every partition keeps its own best ``k`` rows before the
    single merge, so the cap bounds what reaches one task."""
    rows = focal_scope(fct, desires=True).where(F.col("review_text").isNotNull()).select(
        "review_id", "review_text", "rating", "desire_category", "sentiment_bucket", "product_id")
    named = rows.join(products_dim.select("product_id", "product_name"), "product_id")
    return named.orderBy("review_id", "review_text").limit(config.evidence_limit).select(
        "review_id", "review_text", "rating", "desire_category", "sentiment_bucket", "product_name")


def browse_theme(evidence: DataFrame, theme: str | None = None, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """The first ``browse_per_theme`` evidence rows of each theme (or of one)."""
    rows = evidence.where(F.col("desire_category").isNotNull())
    if theme is not None:
        rows = rows.where(F.col("desire_category") == F.lit(theme))
    order = Window.partitionBy("desire_category").orderBy("review_id", "review_text")
    return rows.withColumn("position", F.row_number().over(order)).where(
        F.col("position") <= config.browse_per_theme
    ).select("desire_category", "position", "product_name", "rating", "review_text")


def quote_score(found: Column, category: Column, rules: RuleSet) -> Column:
    """How many distinct quote terms of the row's own theme are among the term ids ``found``."""
    by_theme = rules.quote_ids()
    if not by_theme:
        return F.lit(0)
    wanted = F.try_element_at(
        F.create_map(*[x for label in sorted(by_theme)
                       for x in (F.lit(label), F.array(*[F.lit(i) for i in by_theme[label]]))]),
        category,
    )
    return F.coalesce(count_of(found, wanted), F.lit(0)).cast("int")


def _quotable(fct: DataFrame, rules: RuleSet) -> DataFrame:
    rows = focal_scope(fct, desires=True, themed=True).where(F.col("review_text").isNotNull())
    return rows.select(
        "review_id", "desire_category", "rating", "review_text",
        quote_score(found_terms(fct, rules), F.col("desire_category"), rules).alias("score"),
    )


def keyword_scores(fct: DataFrame, rules: RuleSet) -> DataFrame:
    """Focal themed desire reviews scored by their theme's quote keywords (score >= 1)."""
    return _quotable(fct, rules).where(F.col("score") >= 1)


def theme_labels(rule_terms: DataFrame) -> DataFrame:
    """The theme labels of a rule table, one row each."""
    return rule_terms.where((F.col("rule") == "theme") & F.col("label").isNotNull()) \
        .select(F.col("label").alias("desire_category")).distinct()


def best_quote(fct: DataFrame, rules: RuleSet, labels: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """One low-rated, on-topic quote per theme.

    Pools of ratings up to each bound in ``quote_rating_pools`` are tried in
    turn; in the first pool with a keyword hit the highest score wins, then
    the lowest rating, review_id and text.  That is one ordering key (pool,
    -score, rating, id, text), so each theme is a single min() aggregate with
    map-side reduction.  Themes without quote keywords take their lowest-rated
    review."""
    scored = _quotable(fct, rules)
    pools = sorted(config.quote_rating_pools)
    pool = None
    for i, bound in enumerate(pools):
        pool = F.when(F.col("rating") <= bound, F.lit(i)) if pool is None else pool.when(F.col("rating") <= bound, F.lit(i))
    keyed_themes = sorted(rules.quote_terms())
    has_terms = F.col("desire_category").isin(keyed_themes) if keyed_themes else F.lit(False)
    hit = F.when(
        has_terms & (F.col("score") > 0) & pool.isNotNull(),
        F.struct(pool.alias("p"), (-F.col("score")).alias("s"), F.col("rating").alias("r"),
                 F.col("review_id").alias("i"), F.col("review_text").alias("t")),
    )
    fallback = F.when(
        ~has_terms,
        F.struct(F.col("rating").isNull().alias("z"), F.col("rating").alias("r"),
                 F.col("review_id").alias("i"), F.col("review_text").alias("t")),
    )
    picks = scored.groupBy("desire_category").agg(F.min(hit).alias("_hit"), F.min(fallback).alias("_fb"))
    joined = labels.join(picks, "desire_category", "left")
    chosen_text = F.coalesce(F.col("_hit.t"), F.col("_fb.t"))
    return joined.select(
        "desire_category",
        F.coalesce(chosen_text, F.lit("")).alias("quote"),
        F.coalesce(F.col("_hit.i"), F.col("_fb.i")).alias("review_id"),
        F.coalesce(F.col("_hit.r"), F.col("_fb.r")).alias("rating"),
        F.when(F.col("_hit").isNotNull(), -F.col("_hit.s")).when(F.col("_fb").isNotNull(), F.lit(0))
        .cast("int").alias("score"),
    )


def theme_quotes(best: DataFrame, concepts: DataFrame) -> DataFrame:
    """A curated quote where the theme's concept has one, else the computed quote."""
    curated = concepts.select("desire_category", "curated_quote")
    joined = best.join(curated, "desire_category", "left")
    is_curated = F.col("curated_quote").isNotNull()
    return joined.select(
        "desire_category",
        F.when(is_curated, F.col("curated_quote")).otherwise(F.col("quote")).alias("quote"),
        F.when(is_curated, F.lit("curated")).otherwise(F.lit("computed")).alias("source"),
    )


def opportunity_brief(summary: DataFrame, shares: DataFrame, concepts: DataFrame, quotes: DataFrame,
                      headlines: DataFrame) -> DataFrame:
    """One launch brief per theme: demand, rating, share, concept, quote and headline flags.

    Every input holds one row per theme (or two headline rows), so these are
    joins of a few rows each."""
    flags = headlines.groupBy("desire_category").agg(
        F.max(F.col("headline") == "top_volume").alias("is_top_volume"),
        F.max(F.col("headline") == "top_frustration").alias("is_top_frustration"),
    )
    return (
        summary.select("desire_category", "rank", "desire_count", "unique_reviewers", "avg_rating")
        .join(shares.select("desire_category", "review_share"), "desire_category", "left")
        .join(concepts.select("desire_category", "concept_name", "positioning", "gap"), "desire_category", "left")
        .join(quotes.select("desire_category", "quote"), "desire_category", "left")
        .join(flags, "desire_category", "left")
        .select(
            "desire_category", "rank", "desire_count", "unique_reviewers", "avg_rating", "review_share",
            "concept_name", "positioning", "gap", "quote",
            F.coalesce(F.col("is_top_volume"), F.lit(False)).alias("is_top_volume"),
            F.coalesce(F.col("is_top_frustration"), F.lit(False)).alias("is_top_frustration"),
        )
    )
