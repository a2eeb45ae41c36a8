"""Review labels on hand-built rows, including the rule quirks kept on purpose."""

import pytest
from pyspark.sql import functions as F

from whitespark.functions.labels import price_tier, recommended_flag, review_date, review_key
from whitespark.operators.star import label_reviews
from whitespark.sources.rules import RuleSet
from whitespark.sources.tables import read_table

LABEL_CASES = [
    (5, "I wish it had SPF.", "positive", False, True, "SPF & Sun Protection"),
    (1, "Needs more shades.", "negative", True, True, "Shade Range & Inclusivity"),
    (3, "I want niacinamide.", "neutral", False, True, "Key Ingredients"),
    (5, "Fragrance-free and hypoallergenic.", "positive", True, False, "Fragrance & Scent"),
    (4, "I want it longer lasting.", "positive", True, True, "Sensitive Skin Formula"),
    (4, "Wish it were waterproof.", "positive", False, True, "Longevity & Wear"),
    (5, "Love the silky texture.", "positive", False, False, "Texture & Formula"),
    (5, "Nice black bottle.", "positive", False, True, "Packaging & Format"),
    (5, "Good.\nI wish it were cheaper.", "positive", False, True, "Price & Value"),
    (4, "Need retinol and sunscreen.", "positive", False, True, "SPF & Sun Protection"),
    (4, "I hope so.", "positive", False, True, None),
    (3, "It doesn’t work.", "neutral", True, False, None),
    (2, None, "negative", True, False, None),
    (None, "Fine.", "negative", False, False, None),
]


@pytest.fixture(scope="module")
def rules(spark, sf0001):
    return RuleSet.from_table(read_table(spark, sf0001, "rule_terms"))


def test_labels_follow_the_rules(spark, rules):
    rows = [(i, r, t) for i, (r, t, *_rest) in enumerate(LABEL_CASES)]
    df = spark.createDataFrame(rows, "i int, rating int, review_text string")
    out = {r["i"]: r for r in label_reviews(df, rules).collect()}
    for i, (_, text, sentiment, complaint, desire, theme) in enumerate(LABEL_CASES):
        got = out[i]
        assert (got.sentiment_bucket, got.complaint_flag, got.desire_flag, got.desire_category) == \
            (sentiment, complaint, desire, theme), text
        assert got.desire_text == (text if desire else None)


def test_price_tier_bounds(spark):
    df = spark.createDataFrame([(24.99,), (25.0,), (50.0,), (50.01,), (None,)], "p double")
    got = [r[0] for r in df.select(price_tier(F.col("p"), 25.0, 50.0)).collect()]
    assert got == ["budget", "mid", "mid", "premium", "premium"]


def test_recommended_flag(spark):
    df = spark.createDataFrame([("true",), ("1",), ("1.0",), ("0",), ("yes",), (None,), (" 1",)], "v string")
    got = [r[0] for r in df.select(recommended_flag(F.col("v"), ("TRUE", "1", "1.0"))).collect()]
    assert got == [True, True, True, False, False, False, False]


def test_review_date_rule(spark):
    values = ["2021-02-28", "2021-02-28 10:00:00", "2021-02-28T09:00", "2021-02-30", "2023", "02/28/2021",
              "unknown", "", None, "2021-02-28\n", "2021-02-28x"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [str(r[0]) if r[0] else None for r in df.select(review_date(F.col("s"))).collect()]
    assert got == ["2021-02-28", "2021-02-28", "2021-02-28", None, None, None, None, None, None, None, None]


def test_review_key_has_no_separator(spark):
    df = spark.createDataFrame([("1", "23", "t", "x"), ("12", "3", "t", "x"), (None, None, None, None)],
                               "a string, p string, s string, t string")
    keys = [r[0] for r in df.select(review_key(F.col("a"), F.col("p"), F.col("s"), F.col("t"))).collect()]
    assert keys[0] == keys[1]
    assert keys[2] == "d41d8cd98f00b204e9800998ecf8427e"
