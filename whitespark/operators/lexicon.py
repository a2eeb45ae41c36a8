"""Lexicon tuning: reviews matched by each term, themes voiced together and hits inside other words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whitespark.functions.matcher import any_of, term_ids
from whitespark.functions.rounding import percent
from whitespark.functions.text import unicode_lower
from whitespark.operators.marts import focal_scope
from whitespark.operators.ranking import numbered
from whitespark.operators.star import desire_category, found_terms
from whitespark.session import stored
from whitespark.sources.rules import RuleSet

MATCHED_RULES = ("complaint", "desire", "theme")


def rule_term_hits(fct: DataFrame, rule_terms: DataFrame, rules: RuleSet) -> DataFrame:
    """Per complaint, desire and theme term: reviews whose text it matches and
    the focal ones among them (theme terms count whether or not their theme
    won the priority order).

    Each review yields the ids of the terms it matches (one pass over the
    text for all terms); the ids are exploded and counted with
    map-side aggregation, and the term table is joined afterwards so terms
    matching nothing report 0."""
    hits = fct.select(F.explode(found_terms(fct, rules)).alias("term_id"), F.coalesce(F.col("is_focal"), F.lit(False)).alias("_focal")) \
        .where(F.col("term_id").isNotNull()) \
        .groupBy("term_id").agg(F.count(F.lit(1)).alias("reviews"), F.count_if("_focal").alias("focal_reviews"))
    return rule_terms.where(F.col("rule").isin(list(MATCHED_RULES))).select("term_id", "rule", "label", "term") \
        .join(hits, "term_id", "left").select(
            "term_id", "rule", "label", "term",
            F.coalesce(F.col("reviews"), F.lit(0)).cast("bigint").alias("reviews"),
            F.coalesce(F.col("focal_reviews"), F.lit(0)).cast("bigint").alias("focal_reviews"),
        )


def theme_cooccurrence(fct: DataFrame, rules: RuleSet) -> DataFrame:
    """How often two themes are voiced in the same focal desire review, whatever their priority.

    A review gives one row for each pair of its themes, of which there are few; a theme
    paired with itself gives the reviews that voice it at all."""
    rows = focal_scope(fct, desires=True).select(found_terms(fct, rules).alias("_ids"))
    labels = [F.when(any_of(F.col("_ids"), rules.ids_of("theme", label)), F.lit(label)) for label in sorted(rules.theme_labels)]
    voiced = rows.select(F.array_compact(F.array(*labels) if labels else F.array().cast("array<string>")).alias("_t"))
    pairs = F.expr("flatten(transform(_t, (a, i) -> transform(slice(_t, i + 1, size(_t)), b -> struct(a as theme_a, b as theme_b))))")
    counted = voiced.select(F.explode(pairs).alias("_p")).groupBy("_p.theme_a", "_p.theme_b").agg(F.count(F.lit(1)).alias("review_count"))
    # From here on there is one row for each pair of themes.
    totals = counted.where("theme_a = theme_b").agg(F.map_from_entries(F.collect_list(F.struct("theme_a", "review_count"))).alias("_n"))
    either = F.col("_n")[F.col("theme_a")] + F.col("_n")[F.col("theme_b")] - F.col("review_count")
    return counted.where("theme_a <> theme_b").crossJoin(F.broadcast(totals)).select(
        "theme_a", "theme_b", "review_count", either.alias("either_count"), percent(F.col("review_count"), either).alias("overlap_pct"))


def theme_inner_word_audit(fct: DataFrame, rules: RuleSet) -> DataFrame:
    """How theme and desire labels would change if terms no longer matched inside other words."""
    ids = term_ids(unicode_lower(F.col("review_text")), rules.matching_spec(("desire", "theme")), inner=False)
    strict = fct.select("desire_category", "is_focal", "desire_flag", ids.alias("_ids"))
    return strict.groupBy(F.col("desire_category").alias("theme"), desire_category(F.col("_ids"), rules).alias("strict_theme")).agg(
        F.count(F.lit(1)).alias("review_count"), F.count_if("is_focal").alias("focal_count"), F.count_if("desire_flag").alias("desire_count"),
        F.count_if(any_of(F.col("_ids"), rules.ids_of("desire"))).alias("strict_desire_count"))


# Everything that is neither part of a word (letters, combining marks, digits, apostrophes) nor white space.
_BREAK = r"[^\p{L}\p{M}\p{Nd}'\p{IsWhite_Space}]+"


def phrases(text: Column) -> Column:
    """The distinct phrases of two or three consecutive words, lower-cased, with only white space between the words."""
    spaced = F.regexp_replace(F.translate(unicode_lower(text), "\u2019", "'"), r"\p{IsWhite_Space}+", " ")
    stretches = F.transform(F.split(spaced, _BREAK), lambda part: F.split(F.btrim(part), " "))

    def of_length(n: int) -> Column:
        return F.flatten(F.transform(stretches, lambda words: F.transform(
            F.when(F.size(words) >= n, F.sequence(F.lit(1), F.size(words) - (n - 1))).otherwise(F.array().cast("array<int>")),
            lambda at: F.array_join(F.slice(words, at, n), " "))))

    return F.array_distinct(F.concat(of_length(2), of_length(3)))


def missing_theme_phrases(fct: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Phrases typical of desire reviews that no theme rule covers, as candidates for new terms.

    ``excess`` is how many more reviews without a theme hold the phrase than would if themes
    and phrases were unrelated.  Every review also counts towards an empty phrase, which
    gives the totals in the same pass."""
    rows = fct.where("desire_flag").select(
        F.col("desire_category").isNull().alias("_unthemed"),
        F.explode(F.array_append(F.coalesce(phrases(F.col("review_text")), F.array().cast("array<string>")), F.lit(""))).alias("phrase"))
    counted = stored(rows.groupBy("phrase").agg(F.count_if("_unthemed").alias("unthemed_reviews"), F.count(F.lit(1)).alias("all_reviews")).where(
        (F.col("unthemed_reviews") >= min_reviews) | (F.col("phrase") == "")), "phrase-counts")
    totals = counted.where("phrase = ''").select(F.col("unthemed_reviews").alias("_u"), F.col("all_reviews").alias("_n"))
    exact = F.col("unthemed_reviews").cast("decimal(19,0)") * F.col("_n") - F.col("all_reviews").cast("decimal(19,0)") * F.col("_u")
    found = counted.where("phrase <> ''").crossJoin(F.broadcast(totals)).withColumn("_exact", exact).where("_exact > 0")
    ranked = numbered(found, [F.col("_exact").desc(), F.col("phrase")], "rank")
    return ranked.select("phrase", "unthemed_reviews", "all_reviews", (F.col("_exact").cast("double") / F.col("_n")).alias("excess"),
                         F.col("rank").cast("int").alias("rank"))
