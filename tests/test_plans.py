"""Physical plan properties that matter at scale."""

import pytest

from whitespark.plans import catalog, reviews


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_product_scan_prunes_text(spark, sf0001):
    plan = _plan(reviews.stg_products(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scan and all("review_text" not in line for line in scan)


def test_labelling_is_batched_and_single(spark, sf0001):
    plan = _plan(reviews.fct_reviews(spark, sf0001))
    assert "BatchEvalPython" not in plan
    assert plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize("job", [
    reviews.whitespace_summary, reviews.theme_review_share, reviews.peer_rating_delta, reviews.opportunity_brief,
    reviews.theme_gap_vs_peers, reviews.review_volume_forecast, reviews.brand_whitespace_matrix,
    catalog.catalog_gaps, catalog.snapshot_line_changes, catalog.extract_listings,
])
def test_no_cartesian_products(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_focal_jobs_label_only_focal_reviews(spark, sf0001):
    plan = _plan(reviews.whitespace_summary(spark, sf0001))
    # The semi-join to focal products sits below the dedup aggregate and the matcher.
    assert "LeftSemi" in plan


def test_focal_jobs_do_not_shuffle_the_feed_by_product(spark, sf001):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "60k")  # far below the size of the feed
    try:
        df = reviews.sentiment_over_time(spark, sf001)
        df.collect()
        exchanges = [line for line in _plan(df).splitlines() if " Exchange hashpartitioning(product_id" in line]
        assert not exchanges and "BroadcastHashJoin" in _plan(df)
    finally:
        spark.conf.set(limit, before)
