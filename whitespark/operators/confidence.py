"""How sure the theme ranking is, by drawing the reviewers again."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from whitespark.config import DEFAULT, AnalysisConfig
from whitespark.operators.marts import focal_scope, opportunity_score, theme_order
from whitespark.session import stored

DRAWS = 4000
BLOCK = 20_000  # kinds of reviewers that one task draws from at a time
PARTS = ("desire_count", "_rated", "_rating_sum")


def reviewer_kinds(fct: DataFrame, themes: Sequence[str]) -> DataFrame:
    """Reviewers of themed focal desires, counted by what they contribute.

    Column ``c<i>`` holds one of review count, rated reviews and rating sum for one theme;
    ``reviewers`` is how many reviewers share these values.  Most write one review, so there are
    far fewer kinds than reviewers.  Each review without an author is a reviewer of its own."""
    cells = focal_scope(fct, desires=True, themed=True).groupBy("author_id", "desire_category", "rating").agg(F.count(F.lit(1)).alias("n"))
    nobody = F.col("author_id").isNull()
    # Equal reviews without authors are n reviewers of one review each.
    each = F.when(nobody, F.lit(1)).otherwise(F.col("n"))
    values = []
    for theme in themes:
        own = F.when(F.col("desire_category") == theme, each)
        values += [own, F.when(F.col("rating").isNotNull(), own), own * F.col("rating")]
    columns = [f"c{i}" for i in range(len(values))]
    reviewers = cells.groupBy("author_id", F.when(nobody, F.struct("desire_category", "rating")).alias("_single")).agg(
        F.max(F.when(nobody, F.col("n")).otherwise(F.lit(1))).alias("reviewers"),
        *[F.coalesce(F.sum(v), F.lit(0)).alias(c) for c, v in zip(columns, values)])
    return reviewers.groupBy(*columns).agg(F.sum("reviewers").alias("reviewers"))


def draw_scores(fct: DataFrame, themes: Sequence[str], config: AnalysisConfig = DEFAULT, draws: int = DRAWS, seed: int = 7) -> DataFrame:
    """Each theme's count, score and rank in each draw of as many reviewers as there are, with replacement.

    How many reviewers of a draw fall into each block of kinds is drawn first; each task then
    draws within its block, which together equals one draw from all reviewers."""
    kinds = stored(reviewer_kinds(fct, themes), "reviewer-kinds")
    blocks = kinds.count() // BLOCK + 1
    columns = [c for c in kinds.columns if c != "reviewers"]
    blocked = kinds.withColumn("block", F.pmod(F.xxhash64(*columns), F.lit(blocks)).cast("int"))
    sizes = dict(blocked.groupBy("block").agg(F.sum("reviewers")).collect())  # one row for each block
    ids = sorted(sizes)
    total = sum(sizes.values())
    shares = np.array([sizes[b] for b in ids], dtype=float) / max(total, 1)
    drawn = np.random.default_rng(seed).multinomial(total, shares, size=draws) if ids else np.zeros((draws, 0), dtype=int)
    in_block = {b: drawn[:, at] for at, b in enumerate(ids)}

    def draw(rows: pd.DataFrame) -> pd.DataFrame:
        block = int(rows["block"].iloc[0])
        rows = rows.sort_values(columns)
        values = rows[columns].to_numpy(dtype=np.int64)
        weights = rows["reviewers"].to_numpy(dtype=float)
        weights /= weights.sum()
        rng = np.random.default_rng([seed, block])
        sums = np.stack([rng.multinomial(n, weights) @ values for n in in_block[block]])
        cells = sums.reshape(len(sums) * len(themes), len(PARTS))
        return pd.DataFrame({"draw": np.repeat(np.arange(len(sums)), len(themes)), "theme": np.tile(np.arange(len(themes)), len(sums)),
                             **{part: cells[:, at] for at, part in enumerate(PARTS)}})

    schema = "draw int, theme int, " + ", ".join(f"{part} long" for part in PARTS)
    sums = blocked.groupBy("block").applyInPandas(draw, schema).groupBy("draw", "theme").agg(*[F.sum(part).alias(part) for part in PARTS])
    names = F.array(*[F.lit(theme) for theme in themes])
    one_draw = Window.partitionBy("draw")
    score = opportunity_score(F.col("desire_count"), F.sum("desire_count").over(one_draw), F.col("_rating_sum"), F.col("_rated"), config.rating_scale_max)
    scored = sums.select("draw", names[F.col("theme")].alias("desire_category"), "desire_count", score.alias("opportunity_score"))
    return scored.withColumn("rank", F.row_number().over(one_draw.orderBy((F.col("desire_count") == 0).asc(), *theme_order())))


def theme_rank_confidence(fct: DataFrame, summary: DataFrame, config: AnalysisConfig = DEFAULT, draws: int = DRAWS) -> DataFrame:
    """How often each theme would rank first, and the range of its score, had other reviewers written.

    ``score_low`` and ``score_high`` are the 5th and 95th percentile over the draws, where a
    theme that is absent or unrated scores 0."""
    ranks = {r["desire_category"]: r["rank"] for r in summary.select("desire_category", "rank").collect()}  # one row for each theme
    spark = fct.sparkSession
    if not ranks:
        return spark.createDataFrame([], "desire_category string, rank int, first_pct double, score_low double, score_high double")
    score = F.coalesce("opportunity_score", F.lit(0.0))
    found = draw_scores(fct, sorted(ranks), config, draws).groupBy("desire_category").agg(
        (F.count_if(F.col("rank") == 1) * 100.0 / F.count(F.lit(1))).alias("first_pct"),
        F.percentile(score, F.lit(0.05)).alias("score_low"), F.percentile(score, F.lit(0.95)).alias("score_high"))
    return summary.select("desire_category", "rank").join(found, "desire_category")
