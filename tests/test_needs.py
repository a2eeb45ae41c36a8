"""Gap ranking, price index and ladder, stored builds and curated quotes on made-up rows."""

import datetime
import itertools

import pytest

from whitespark.functions import matcher
from whitespark.operators import catalog, evidence, insights
from whitespark.plans import reviews, warehouse
from whitespark.plans.model import ReviewModel
from whitespark.sources.published import open_published


@pytest.mark.parametrize("inner", [True, False])
def test_built_in_matching_finds_the_same_terms(spark, monkeypatch, inner):
    texts = [("black lack",), ("black",), ("a.c abc a\nc",), ("élack _lack",), ("",), (None,), ("(lack)",), ("xabc",)]
    spec = [(1, "lack", True), (2, "a.c", True), (3, "a.c", False), (4, "(l", False)]
    table = spark.createDataFrame(texts, "t string")
    found = []
    for library in (matcher.ahocorasick, None):
        monkeypatch.setattr(matcher, "ahocorasick", library)
        found.append([sorted(r[0]) for r in table.select(matcher.term_ids(table.t, spec, inner)).collect()])
    assert found[0] == found[1]
    assert found[0][1] == ([1] if inner else []) and found[0][7] == ([2] if inner else [])


def test_a_theme_better_on_all_axes_ranks_first(spark, sf001):
    rows = reviews.competitive_gap_ranking(spark, sf001).collect()
    assert rows and sorted(r.gap_rank for r in rows) == list(range(1, len(rows) + 1))
    worth = {r: (r.desire_count, -(5 if r.avg_rating is None else r.avg_rating), -(r.peer_served_pct or 0)) for r in rows}
    for a, b in itertools.permutations(rows, 2):
        if worth[a] != worth[b] and all(x >= y for x, y in zip(worth[a], worth[b])):
            assert a.gap_rank < b.gap_rank


def test_price_index_and_ladder(spark):
    day = datetime.date
    rows = [("s", day(2026, 1, 5), "C", "p", 10.0, 12.0), ("s", day(2026, 1, 7), "C", "p", 8.0, 9.0), ("t", day(2026, 1, 11), "C", "p", 20.0, 30.0),
            ("s", day(2026, 1, 12), "C", "q", 5.0, 5.0), ("s", day(2026, 1, 12), None, "r", 1.0, 1.0)]
    listings = spark.createDataFrame(rows, "slug string, snapshot_date date, category string, product_name string, low_price double, high_price double")
    index = {tuple(r) for r in catalog.snapshot_price_index(listings).collect()}
    assert index == {("C", day(2026, 1, 5), 14.0, 2, 2), ("C", day(2026, 1, 12), 5.0, 1, 1)}
    assert [tuple(r) for r in catalog.price_ladder(listings).collect()] == [("C", 5.0, 30.0, 2, 2)]


def test_curated_quotes_come_first(spark):
    best = spark.createDataFrame([("A", "found"), ("B", "other")], "desire_category string, quote string")
    concepts = spark.createDataFrame([("A", "chosen"), ("B", None)], "desire_category string, curated_quote string")
    assert {tuple(r) for r in evidence.theme_quotes(best, concepts).collect()} == {("A", "chosen", "curated"), ("B", "other", "computed")}


def test_theme_movement(spark):
    schema = "desire_category string, desire_count long, opportunity_score double, rank int"
    old = spark.createDataFrame([("A", 5, 1.0, 1), ("B", 3, 0.5, 2)], schema)
    new = spark.createDataFrame([("C", 9, 2.0, 1), ("B", 2, 0.4, 2)], schema)
    assert {tuple(r) for r in insights.theme_movement(old, new).collect()} == {
        ("A", 5, 0, -5, 1.0, None, 1, None, None), ("B", 3, 2, -1, 0.5, 0.4, 2, 2, 0), ("C", 0, 9, 9, None, 2.0, None, 1, None)}


def test_a_rebuild_replaces_the_stored_marts(spark, sf001, tmp_path):
    root = str(tmp_path / "marts")
    model = ReviewModel(spark, sf001)
    warehouse.build_review_marts(ReviewModel(spark, sf001, raw=model.raw.limit(0)), root)
    moved = warehouse.refresh_review_marts(model, root).collect()
    expected = {tuple(r) for r in reviews.whitespace_summary(spark, sf001).collect()}
    tables = open_published(spark.newSession(), root)
    assert {tuple(r) for r in tables["whitespace_summary"].collect()} == expected
    assert len(moved) == len(expected) and all(r.previous_count == 0 and r.previous_rank is None for r in moved)
    assert tables["fct_reviews"].count() == reviews.fct_reviews(spark, sf001).count()
