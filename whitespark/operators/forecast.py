"""Monthly volume forecast for the focal brand.

Each series (reviews, desire reviews) is fitted with a least-squares linear
trend over month index, computed in closed form from one aggregation of
sums, and scaled by a calendar-month seasonal index (the mean ratio of actual
to trend in that calendar month, 1 where a month has no history).  Forecasts
are never negative.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _month_index(month: Column, origin: Column) -> Column:
    return F.months_between(month, origin).cast("int")


def review_volume_forecast(monthly: DataFrame, horizon: int = 6) -> DataFrame:
    """Forecast ``horizon`` months after the last month of ``monthly``
    (review_month, review_count, desire_count).

    Returns review_month, forecast_reviews, forecast_desires, trend_reviews
    and trend_desires."""
    series = monthly.select(
        "review_month",
        F.col("review_count").cast("double").alias("r"),
        F.col("desire_count").cast("double").alias("d"),
    )
    # The monthly series holds one row per month, so whole-series windows
    # are small; they give every row the fit without joining a one-row table.
    whole = Window.partitionBy()
    indexed = series.withColumn("_o", F.min("review_month").over(whole)) \
        .withColumn("_last", F.max("review_month").over(whole)) \
        .withColumn("t", _month_index(F.col("review_month"), F.col("_o")).cast("double"))

    def fit(y: str) -> dict[str, Column]:
        n, sx, sy = F.count(F.lit(1)).over(whole), F.sum("t").over(whole), F.sum(y).over(whole)
        sxx = F.sum(F.col("t") * F.col("t")).over(whole)
        sxy = F.sum(F.col("t") * F.col(y)).over(whole)
        denom = n * sxx - sx * sx
        slope = F.when(denom != 0, (n * sxy - sx * sy) / denom).otherwise(F.lit(0.0))
        return {f"b_{y}": slope, f"a_{y}": (sy - slope * sx) / n}

    fitted = indexed.withColumns({**fit("r"), **fit("d")})
    with_trend = fitted.select(
        F.month("review_month").alias("moy"),
        F.try_divide(F.col("r"), F.col("a_r") + F.col("b_r") * F.col("t")).alias("ratio_r"),
        F.try_divide(F.col("d"), F.col("a_d") + F.col("b_d") * F.col("t")).alias("ratio_d"),
        (F.col("a_r") + F.col("b_r") * F.col("t") > 0).alias("ok_r"),
        (F.col("a_d") + F.col("b_d") * F.col("t") > 0).alias("ok_d"),
    )
    params = fitted.agg(*[F.first(c).alias(c) for c in ("a_r", "b_r", "a_d", "b_d", "_o", "_last")])
    seasonal = with_trend.groupBy("moy").agg(
        F.avg(F.when(F.col("ok_r"), F.col("ratio_r"))).alias("s_r"),
        F.avg(F.when(F.col("ok_d"), F.col("ratio_d"))).alias("s_d"),
    )
    future = params.select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_h")
    ).withColumn("review_month", F.add_months(F.col("_last"), F.col("_h"))) \
        .withColumn("t", _month_index(F.col("review_month"), F.col("_o")).cast("double"))
    trend_r = F.greatest(F.col("a_r") + F.col("b_r") * F.col("t"), F.lit(0.0))
    trend_d = F.greatest(F.col("a_d") + F.col("b_d") * F.col("t"), F.lit(0.0))
    out = future.withColumn("moy", F.month("review_month")).join(seasonal, "moy", "left").select(
        "review_month",
        F.round(trend_r * F.coalesce(F.col("s_r"), F.lit(1.0)), 2).alias("forecast_reviews"),
        F.round(trend_d * F.coalesce(F.col("s_d"), F.lit(1.0)), 2).alias("forecast_desires"),
        F.round(trend_r, 2).alias("trend_reviews"),
        F.round(trend_d, 2).alias("trend_desires"),
    )
    return out.withColumn("step", F.row_number().over(Window.orderBy("review_month")))
