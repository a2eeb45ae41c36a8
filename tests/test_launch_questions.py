"""Prices, phrases, ranking confidence, clean tables and streamed marts on made-up rows."""

import datetime
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from whitespark.operators import confidence, lexicon, marts, prices
from whitespark.operators.ranking import numbered
from whitespark.operators.staging import with_set_aside_reason
from whitespark.plans import reviews, warehouse
from whitespark.plans.model import ReviewModel
from whitespark.sources.published import open_published
from whitespark.sources.tables import REVIEW_COLUMNS, REVIEW_SCHEMA
from whitespark.streaming.review_marts import run_review_marts

FCT = "author_id string, product_id string, rating int, sentiment_bucket string, desire_category string, is_focal boolean, desire_flag boolean"


def test_rows_are_numbered_across_partitions(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("v")).repartition(7)
    rows = numbered(df, [F.col("v").desc()], "place").collect()
    assert sorted((r.place, r.v) for r in rows) == [(i + 1, 999 - i) for i in range(1000)]
    assert numbered(df.limit(0), [F.col("v")], "place").collect() == []


def test_phrases_end_at_signs_but_not_at_line_breaks(spark):
    texts = [("It’s  Too\nDRY, too dry",), ("one",), ("",), (None,), (" - a b2 ",), ("été x",)]
    found = [r[0] for r in spark.createDataFrame(texts, "t string").select(lexicon.phrases(F.col("t"))).collect()]
    assert sorted(found[0]) == ["it's too", "it's too dry", "too dry"]
    assert found[1:] == [[], [], None, ["a b2"], ["été x"]]


def test_listed_products_keep_their_row_without_reviews(spark):
    day = datetime.date
    listings = spark.createDataFrame([
        ("retailer", "Acme", "Balm", "s", day(2026, 1, 1), 5.0), ("retailer", "ACME ", " balm", "t", day(2026, 1, 8), 9.0),
        ("retailer", "Acme", "Balm", "t", day(2026, 1, 8), 8.0), ("retailer", "Acme", "Oil", "s", day(2026, 1, 1), None),
        ("retailer", None, "Oil", "s", day(2026, 1, 1), 2.0), ("brand", None, "Balm", "u", day(2026, 2, 1), 1.0)],
        "layout string, brand string, product_name string, slug string, snapshot_date date, low_price double")
    products = spark.createDataFrame([("1", "Acme", "Balm"), ("2", "acme", "BALM"), ("3", None, "Oil")], "product_id string, brand string, product_name string")
    fct = spark.createDataFrame([("1", 5, False), ("1", None, False), ("2", 2, True), ("3", 1, True)], "product_id string, rating int, complaint_flag boolean")
    assert {tuple(r) for r in prices.listing_review_evidence(listings, fct, products).collect()} == {
        ("acme", "balm", 2, day(2026, 1, 8), 8.0, 3, 3.5, 33.3), ("acme", "oil", 1, day(2026, 1, 1), None, 0, None, None),
        (None, "oil", 1, day(2026, 1, 1), 2.0, 0, None, None)}


def _redrawn(rows, themes, draws, rng):
    """Draws of whole reviewers one by one: how often each theme is first, and all of its scores."""
    people = {}
    for at, (author, _, rating, _, theme, _, _) in enumerate(rows):
        people.setdefault(author or at, []).append((theme, rating))
    people, first, scores = list(people.values()), dict.fromkeys(themes, 0), {t: [] for t in themes}
    for _ in range(draws):
        drawn = [row for i in rng.integers(len(people), size=len(people)) for row in people[i]]
        ranks = []
        for theme in themes:
            own = [r for t, r in drawn if t == theme]
            rated = [r for r in own if r is not None]
            score = round(len(own) / len(drawn) * (5 - sum(rated) / len(rated)), 4) if rated else None
            scores[theme].append(score or 0)
            if own:
                ranks.append((score is None, -(score or 0), -len(own), theme))
        first[min(ranks)[-1]] += 1
    return first, scores


@pytest.mark.parametrize("block", [confidence.BLOCK, 3])
def test_rank_confidence_equals_drawing_reviewers_one_by_one(spark, monkeypatch, block):
    monkeypatch.setattr(confidence, "BLOCK", block)
    rng = np.random.default_rng(3)
    rows = [(f"a{rng.integers(30)}" if i % 5 else None, "p", int(rng.integers(1, 6)) if i % 9 else None, "neutral", "ABC"[i % 7 % 3], True, True)
            for i in range(60)]
    fct = spark.createDataFrame(rows, FCT)
    found = {r.desire_category: r for r in confidence.theme_rank_confidence(fct, marts.whitespace_summary(fct)).collect()}
    first, scores = _redrawn(rows, sorted(found), 3000, rng)
    assert sorted(found) == ["A", "B", "C"] and abs(sum(r.first_pct for r in found.values()) - 100) < 1e-6
    for theme, r in found.items():
        assert abs(r.first_pct - 100 * first[theme] / 3000) < 5
        assert np.percentile(scores[theme], 3) <= r.score_low <= np.percentile(scores[theme], 7)
        assert np.percentile(scores[theme], 93) <= r.score_high <= np.percentile(scores[theme], 97)
    assert confidence.theme_rank_confidence(fct.limit(0), marts.whitespace_summary(fct.limit(0))).collect() == []


def _raw(spark, *rows):
    full = {"author_id": "1", "rating": 4, "product_id": "23", "product_name": "Balm", "brand_name": "Acme", "submission_time": "2024-01-01", "review_text": "fine"}
    return spark.createDataFrame([tuple((full | row).get(c) for c in REVIEW_COLUMNS) for row in rows], REVIEW_SCHEMA)


def test_rows_that_would_break_declared_tests_are_set_aside(spark):
    # "1" + "23" and "12" + "3" give one key; equal reviews share theirs rightly.
    raw = _raw(spark, {}, {"author_id": "12", "product_id": "3"}, {"author_id": "5"}, {"author_id": "5", "rating": 2},
               {"author_id": "6", "product_id": None, "rating": None}, {"brand_name": None}, {"author_id": "7", "review_text": None})
    found = with_set_aside_reason(raw).collect()
    assert sorted((r.reason or "", r.author_id) for r in found) == [
        ("", "5"), ("", "5"), ("", "7"), ("brand_name", "1"), ("product_id", "6"), ("shared_key", "1"), ("shared_key", "12")]


def test_clean_marts_pass_their_tests_and_can_be_rebuilt(spark, sf0001, tmp_path):
    root, model = str(tmp_path), ReviewModel(spark, sf0001)
    bad = _raw(spark, {"author_id": "12", "product_id": "3"}, {}, {"rating": None})
    for _ in range(2):
        aside = warehouse.publish_clean_marts(ReviewModel(spark, sf0001, raw=model.raw.unionByName(bad)), root)
        tables = open_published(spark.newSession(), root)
        assert aside.where("reason = 'shared_key'").count() == 2
        assert tables["set_aside_reviews"].exceptAll(aside).count() == 0
        assert tables["quality_report"].where("not passed").count() == 0 and len(tables) == 11
        rest = ReviewModel(spark, sf0001, raw=with_set_aside_reason(model.raw).where("reason is null").drop("reason"))
        assert tables["fct_reviews"].count() == rest.fct_reviews.count()


def test_streamed_marts_equal_those_of_the_whole_feed(spark, sf001, tmp_path):
    model, root, landing = ReviewModel(spark, sf001), str(tmp_path / "state"), str(tmp_path / "landing")
    feed = model.feed.select(*[F.col(f.name).cast(f.dataType) for f in REVIEW_SCHEMA.fields])
    # The focal brand's newest rows arrive first, and some rows arrive twice.
    early = feed.where("submission_time >= '2022'")
    for arriving in (early, feed.where("submission_time < '2022' or submission_time is null").unionByName(early.where("rating > 3"))):
        arriving.repartition(2).write.mode("append").parquet(landing)
        run_review_marts(spark, landing, root, model.rules, max_files_per_trigger=1)
        if arriving is early:
            partial = ReviewModel(spark, sf001, raw=ReviewModel(spark, sf001).raw.where("submission_time >= '2022'"))
            current = open_published(spark, os.path.join(root, "marts"))
            assert set(current["whitespace_summary"].collect()) == set(partial.whitespace_summary.collect())
    run_review_marts(spark, landing, root, model.rules)
    current = open_published(spark, os.path.join(root, "marts"))
    assert set(current["whitespace_summary"].collect()) == set(reviews.whitespace_summary(spark, sf001).collect())
    assert set(current["sentiment_over_time"].collect()) == set(reviews.sentiment_over_time(spark, sf001).collect())
