"""Declared data-quality checks over the built tables.

Each check returns the offending values, so an empty result passes.  Checks
on one table share one scan: all of a table's not-null counts are one
aggregation, and every per-value check is a grouped count with map-side
reduction.  Failures are reported, never raised.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whitespark.config import DEFAULT, AnalysisConfig

NOT_NULL: dict[str, tuple[str, ...]] = {
    "stg_catalog": ("line_number", "source_name", "source_url", "content_text"),
    "stg_reviews": ("review_id", "product_id", "author_id", "rating"),
    "stg_products": ("product_id", "product_name", "price_tier"),
    "fct_reviews": ("review_id", "product_id", "author_id", "rating", "is_focal", "sentiment_bucket",
                    "complaint_flag", "desire_flag"),
    "dim_products": ("product_id", "product_name", "brand", "price_tier", "division"),
    "dim_brands": ("brand_id", "brand_name", "division"),
    "whitespace_summary": ("desire_category", "desire_count", "opportunity_score"),
    "product_performance": ("product_id", "product_name", "review_count", "avg_rating"),
    "sentiment_over_time": ("review_month", "review_count"),
    "competitor_benchmarks": ("brand_name", "is_focal", "review_count"),
}

UNIQUE: tuple[tuple[str, str], ...] = (
    ("stg_reviews", "review_id"),
    ("stg_products", "product_id"),
    ("fct_reviews", "review_id"),
    ("dim_products", "product_id"),
    ("dim_brands", "brand_id"),
    ("whitespace_summary", "desire_category"),
    ("product_performance", "product_id"),
    ("sentiment_over_time", "review_month"),
    ("competitor_benchmarks", "brand_name"),
)

PRICE_TIERS = ("budget", "mid", "premium")
SENTIMENTS = ("positive", "neutral", "negative")

RELATIONSHIPS: tuple[tuple[str, str, str, str], ...] = (
    ("fct_reviews", "product_id", "dim_products", "product_id"),
    ("dim_products", "brand", "dim_brands", "brand_name"),
)


@dataclass(frozen=True)
class Suite:
    not_null: Mapping[str, Sequence[str]]
    unique: Sequence[tuple[str, str]]
    accepted: Sequence[tuple[str, str, tuple[str, ...]]]
    relationships: Sequence[tuple[str, str, str, str]]

    def checks(self) -> list[tuple[str, str, str]]:
        out = [(t, c, "not_null") for t, cols in self.not_null.items() for c in cols]
        out += [(t, c, "unique") for t, c in self.unique]
        out += [(t, c, "accepted_values") for t, c, _ in self.accepted]
        out += [(t, c, "relationships") for t, c, _, _ in self.relationships]
        return out

    def of_tables(self, names: Collection[str]) -> "Suite":
        """The checks on some of the tables only."""
        return Suite({t: c for t, c in self.not_null.items() if t in names}, [u for u in self.unique if u[0] in names],
                     [a for a in self.accepted if a[0] in names], [r for r in self.relationships if r[0] in names])


def declared_suite(theme_labels: Sequence[str], config: AnalysisConfig = DEFAULT) -> Suite:
    """The declared suite: 39 not-null, 9 unique, 6 accepted-values and 2
    relationship checks.  The theme list comes from the rule table."""
    accepted = (
        ("stg_products", "price_tier", PRICE_TIERS),
        ("dim_products", "price_tier", PRICE_TIERS),
        ("fct_reviews", "sentiment_bucket", SENTIMENTS),
        ("fct_reviews", "desire_category", tuple(theme_labels)),
        ("dim_products", "division", tuple(config.divisions)),
        ("dim_brands", "division", tuple(config.divisions)),
    )
    return Suite(NOT_NULL, UNIQUE, accepted, RELATIONSHIPS)


_VALUE_SCHEMA = "table_name string, column_name string, value string, occurrences bigint"


def _as_text(df: DataFrame, column: str):
    dtype = dict(df.dtypes)[column]
    if dtype == "date":
        return F.date_format(F.col(column), "yyyy-MM-dd")
    return F.col(column).cast("string")


def _union(spark: SparkSession, parts: list[DataFrame], schema: str) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    return reduce(lambda a, b: a.unionByName(b), parts)


def not_null_violations(tables: Mapping[str, DataFrame], suite: Suite) -> DataFrame:
    """NULL counts of every declared not-null column, one scan per table."""
    parts = []
    for table, cols in suite.not_null.items():
        df = tables[table]
        wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(cols)])
        stacked = ", ".join(f"'{table}', '{c}', c{i}" for i, c in enumerate(cols))
        parts.append(wide.selectExpr(f"stack({len(cols)}, {stacked}) as (table_name, column_name, failures)"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def counted_nulls(spark: SparkSession, counts: Mapping[tuple[str, str], int], suite: Suite) -> DataFrame:
    """The result of ``not_null_violations`` from NULLs by (table, column) that were counted before."""
    rows = [(table, column, counts[table, column]) for table, columns in suite.not_null.items() for column in columns]
    return spark.createDataFrame(rows, "table_name string, column_name string, failures bigint")


def unique_violations(tables: Mapping[str, DataFrame], suite: Suite) -> DataFrame:
    """Non-NULL values held by two or more rows of a declared unique column."""
    parts = []
    for table, col in suite.unique:
        df = tables[table]
        parts.append(
            df.where(F.col(col).isNotNull()).groupBy(_as_text(df, col).alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") >= 2)
            .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "value", "occurrences")
        )
    spark = next(iter(tables.values())).sparkSession
    return _union(spark, parts, _VALUE_SCHEMA)


def accepted_values_violations(tables: Mapping[str, DataFrame], suite: Suite) -> DataFrame:
    """Distinct non-NULL values outside a declared list, with their row counts."""
    parts = []
    for table, col, values in suite.accepted:
        df = tables[table]
        parts.append(
            df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
            .groupBy(_as_text(df, col).alias("value")).agg(F.count(F.lit(1)).alias("occurrences"))
            .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "value", "occurrences")
        )
    spark = next(iter(tables.values())).sparkSession
    return _union(spark, parts, _VALUE_SCHEMA)


def relationship_violations(tables: Mapping[str, DataFrame], suite: Suite) -> DataFrame:
    """Non-NULL child keys without an equal parent key (exact equality)."""
    parts = []
    for child, col, parent, field in suite.relationships:
        c = tables[child]
        keys = c.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_k")).agg(F.count(F.lit(1)).alias("occurrences"))
        parents = tables[parent].select(F.col(field).alias("_k")).where(F.col("_k").isNotNull())
        parts.append(
            keys.join(parents, "_k", "left_anti")
            .select(F.lit(child).alias("table_name"), F.lit(col).alias("column_name"),
                    F.col("_k").cast("string").alias("value"), "occurrences")
        )
    spark = next(iter(tables.values())).sparkSession
    return _union(spark, parts, _VALUE_SCHEMA)


def quality_report(tables: Mapping[str, DataFrame], suite: Suite, nulls: DataFrame | None = None) -> DataFrame:
    """Every declared check with its failure count and pass status.

    ``nulls`` may hold the result of the not-null checks; else the tables are scanned for it.
    not_null counts NULL rows, unique and accepted_values count distinct
    offending values, relationships count child rows without a parent."""
    nn = (not_null_violations(tables, suite) if nulls is None else nulls).select(
        "table_name", "column_name", F.lit("not_null").alias("test"), F.col("failures").cast("bigint"))
    uq = unique_violations(tables, suite).groupBy("table_name", "column_name") \
        .agg(F.count(F.lit(1)).alias("failures")).withColumn("test", F.lit("unique"))
    av = accepted_values_violations(tables, suite).groupBy("table_name", "column_name") \
        .agg(F.count(F.lit(1)).alias("failures")).withColumn("test", F.lit("accepted_values"))
    rel = relationship_violations(tables, suite).groupBy("table_name", "column_name") \
        .agg(F.sum("occurrences").alias("failures")).withColumn("test", F.lit("relationships"))
    found = nn.unionByName(uq).unionByName(av).unionByName(rel)
    spark = next(iter(tables.values())).sparkSession
    declared = spark.createDataFrame(suite.checks(), "table_name string, column_name string, test string")
    return declared.join(found, ["table_name", "column_name", "test"], "left").select(
        "table_name", "column_name", "test",
        F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"),
    ).withColumn("passed", F.col("failures") == 0)
