"""Mart and dashboard figures on small hand-built facts."""

import datetime

from pyspark.sql import functions as F

from whitespark.config import AnalysisConfig
from whitespark.operators import insights, marts
from whitespark.operators.evidence import best_quote
from whitespark.sources.rules import RuleSet, RuleTerm

FACT = ("review_id string, product_id string, author_id string, rating int, review_date date, "
        "is_recommended boolean, review_text string, is_focal boolean, sentiment_bucket string, "
        "complaint_flag boolean, desire_flag boolean, desire_category string")


def _fact(spark, rows):
    return spark.createDataFrame(rows, FACT)


def _row(i, rating, theme, focal=True, desire=True, complaint=False, product="P1", text=None, day=None):
    bucket = "positive" if rating and rating >= 4 else "neutral" if rating == 3 else "negative"
    return (f"r{i}", product, f"a{i}", rating, day, True, text or f"text {i}", focal, bucket, complaint, desire, theme)


def test_whitespace_summary_worked_example(spark):
    rows = [_row(1, 1, "X"), _row(2, 2, "X"), _row(3, 3, "X"), _row(4, 5, "Y"), _row(5, 4, None),
            _row(6, 1, "X", focal=False), _row(7, 1, "Y", desire=False)]
    got = {r.desire_category: r for r in marts.whitespace_summary(_fact(spark, rows)).collect()}
    assert set(got) == {"X", "Y"}
    x, y = got["X"], got["Y"]
    assert (x.desire_count, x.pct_of_all_desires, x.avg_rating, x.negative_review_count, x.opportunity_score, x.rank) \
        == (3, 75.0, 2.0, 2, 2.25, 1)
    assert (y.desire_count, y.pct_of_all_desires, y.avg_rating, y.opportunity_score, y.rank) == (1, 25.0, 5.0, 0.0, 2)


def test_whitespace_score_and_thresholds(spark):
    rows = [_row(i, 4, None, desire=i < 4, complaint=i < 3, product="P1") for i in range(10)]
    rows += [_row(100 + i, 4, None, product="P2") for i in range(4)]
    products = spark.createDataFrame([("P1", "one", 10.0, "budget"), ("P2", "two", 60.0, "premium")],
                                     "product_id string, product_name string, price_usd double, price_tier string")
    got = marts.product_performance(_fact(spark, rows), products, AnalysisConfig()).collect()
    assert [r.product_id for r in got] == ["P1"]
    assert got[0].whitespace_score == 12.0 and got[0].desire_rate == 40.0 and got[0].complaint_rate == 30.0


def test_reliable_trend_threshold(spark):
    d1, d2 = datetime.date(2020, 1, 5), datetime.date(2020, 2, 5)
    rows = [_row(i, 5, None, day=d1) for i in range(9)] + [_row(100 + i, 5, None, day=d2) for i in range(10)]
    monthly = marts.sentiment_over_time(_fact(spark, rows))
    got = marts.reliable_trend(monthly, AnalysisConfig()).collect()
    assert [(r.review_month, r.review_count, r.position) for r in got] == [(datetime.date(2020, 2, 1), 10, 1)]


def test_kpis_and_one_in_n(spark):
    empty = _fact(spark, [])
    kpis = insights.brand_kpis(empty).collect()
    assert [tuple(r) for r in kpis] == [(0, None, None, 0)]
    rates = spark.createDataFrame([(15.0,), (40.0,), (0.0,), (None,)], "desire_rate double")
    got = [r.one_in_n for r in insights.desire_one_in_n(rates).collect()]
    assert got == [7, 2, None, None]


def test_sentiment_breakdown_always_three_rows(spark):
    dist = spark.createDataFrame([(5, 3), (None, 2)], "rating int, review_count long")
    got = {r.sentiment: r.review_count for r in insights.sentiment_breakdown(dist).collect()}
    assert got == {"positive": 3, "neutral": 0, "negative": 0}


def test_revenue_projection_example(spark):
    summary = spark.createDataFrame([("T", 225), ("U", 10)], "desire_category string, desire_count long")
    concepts = spark.createDataFrame([("T", 115.0), ("U", None)], "desire_category string, price_usd double")
    got = insights.revenue_projection(summary, concepts).collect()
    assert [(r.desire_category, r.buyers, r.customers, r.revenue) for r in got] == [("T", 15000.0, 4500.0, 517500.0)]


def test_peer_rating_delta_rounds_magnitude(spark):
    bench = spark.createDataFrame(
        [("F", True, 100, 4.2), ("A", False, 90, 4.31), ("B", False, 80, 4.30)],
        "brand_name string, is_focal boolean, review_count long, avg_rating double")
    peers = bench.where(~F.col("is_focal"))
    row = insights.peer_rating_delta(bench, peers).collect()[0]
    assert (row.focal_rating, row.delta, row.direction) == (4.2, -0.11, "below")
    assert abs(row.peer_mean - 4.305) < 1e-12


def _quote_rules():
    return RuleSet((
        RuleTerm(1, "theme", "T", 1, "pump"),
        RuleTerm(2, "theme", "U", 2, "shade"),
        RuleTerm(3, "quote", "T", 1, "pump broke"),
        RuleTerm(4, "quote", "T", 1, "leaks"),
        RuleTerm(5, "quote", "T", 1, "messy"),
        RuleTerm(6, "quote", "T", 1, "hard to open"),
    ))


def _labels(spark):
    return spark.createDataFrame([("T",), ("U",), ("V",)], "desire_category string")


def test_best_quote_prefers_the_lowest_pool(spark):
    rows = [_row(1, 2, "T", text="pump broke"), _row(2, 3, "T", text="pump broke, leaks, messy, hard to open")]
    got = {r.desire_category: r for r in best_quote(_fact(spark, rows), _quote_rules(), _labels(spark)).collect()}
    assert got["T"].quote == "pump broke" and got["T"].rating == 2 and got["T"].score == 1


def test_best_quote_highest_score_within_pool(spark):
    rows = [_row(1, 1, "T", text="pump broke"), _row(2, 2, "T", text="pump broke and leaks")]
    got = {r.desire_category: r for r in best_quote(_fact(spark, rows), _quote_rules(), _labels(spark)).collect()}
    assert got["T"].rating == 2 and got["T"].score == 2


def test_best_quote_empty_and_keywordless(spark):
    rows = [_row(1, 5, "T", text="pump broke"), _row(2, 4, "U", text="b"), _row(3, 2, "U", text="a")]
    got = {r.desire_category: r for r in best_quote(_fact(spark, rows), _quote_rules(), _labels(spark)).collect()}
    assert got["T"].quote == "" and got["T"].review_id is None
    assert got["U"].quote == "a" and got["U"].rating == 2
    assert got["V"].quote == "" and got["V"].score is None


def test_headline_themes(spark):
    summary = spark.createDataFrame([("A", 5, 4.0), ("B", 5, 3.0), ("C", 1, None)],
                                    "desire_category string, desire_count long, avg_rating double")
    got = {r.headline: r.desire_category for r in insights.headline_themes(summary).collect()}
    assert got == {"top_volume": "A", "top_frustration": "B"}
    empty = summary.where(F.lit(False))
    assert insights.headline_themes(empty).count() == 0


def test_approx_reach_within_bounds(spark, sf001):
    from whitespark.plans.model import ReviewModel

    m = ReviewModel(spark, sf001)
    approx = {r.brand_name: r for r in marts.approx_brand_reach(m.fct_reviews, m.dim_products).collect()}
    exact = (m.fct_reviews.join(m.dim_products, "product_id").where(F.col("brand").isNotNull())
             .groupBy("brand").agg(F.countDistinct("author_id").alias("a"), F.countDistinct("product_id").alias("p"))
             .collect())
    for r in exact:
        assert abs(approx[r.brand].reviewers - r.a) <= 0.05 * r.a
        assert abs(approx[r.brand].products - r.p) <= 0.05 * r.p
