"""Forecast and text clusters: checks against planted structure."""

import datetime

from pyspark.sql import functions as F
from whitespark.operators.forecast import review_volume_forecast


def test_forecast_recovers_a_linear_trend(spark):
    months = [datetime.date(2020 + (i // 12), i % 12 + 1, 1) for i in range(36)]
    history = spark.createDataFrame([(m, 10 + 2 * i, 5 + i) for i, m in enumerate(months)],
                                    "review_month date, review_count long, desire_count long")
    train = history.where(F.col("review_month") < datetime.date(2022, 7, 1))
    held_out = {r.review_month: r.review_count for r in history.where(F.col("review_month") >= datetime.date(2022, 7, 1)).collect()}
    got = {r.review_month: r.forecast_reviews for r in review_volume_forecast(train, horizon=6).collect()}
    assert set(got) == set(held_out)
    for month, actual in held_out.items():
        assert abs(got[month] - actual) <= 0.05 * actual


def test_forecast_without_desires(spark):
    rows = [(datetime.date(2022, m, 1), 10, 0) for m in range(1, 13)]
    got = review_volume_forecast(spark.createDataFrame(rows, "review_month date, review_count long, desire_count long")).collect()
    assert all(r.forecast_desires == 0 and r.forecast_reviews == 10 for r in got)
