"""The declared suite passes on clean tables and fails on planted faults."""

from pyspark.sql import functions as F

from whitespark.operators import quality
from whitespark.plans.model import ReviewModel
from whitespark.plans.warehouse import MARTS, STAR


def _tables(spark, data_dir):
    m = ReviewModel(spark, data_dir)
    tables = {n: getattr(m, n) for n in STAR + MARTS + ("stg_reviews", "stg_products")}
    tables["stg_catalog"] = spark.createDataFrame(
        [(1, "s", "u", "x")], "line_number int, source_name string, source_url string, content_text string")
    return m, tables


def test_suite_has_56_checks_and_reports_planted_faults(spark, sf0001):
    m, tables = _tables(spark, sf0001)
    suite = quality.declared_suite(m.rules.theme_labels)
    assert len(suite.checks()) == 56
    planted = dict(tables)
    planted["dim_brands"] = tables["dim_brands"].unionByName(tables["dim_brands"].limit(1))
    ws = tables["whitespace_summary"]
    blank = spark.createDataFrame([tuple([None] * len(ws.columns))], ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ws.schema))
    planted["whitespace_summary"] = ws.unionByName(blank)
    planted["dim_products"] = tables["dim_products"].withColumn("price_tier", F.lit("luxury"))
    planted["fct_reviews"] = tables["fct_reviews"].withColumn("product_id", F.concat(F.col("product_id"), F.lit("-x")))
    report = {(r.table_name, r.column_name, r.test): r for r in quality.quality_report(planted, suite).collect()}
    assert len(report) == 56
    assert not report[("dim_brands", "brand_id", "unique")].passed
    assert not report[("whitespace_summary", "desire_category", "not_null")].passed
    assert not report[("dim_products", "price_tier", "accepted_values")].passed
    assert not report[("fct_reviews", "product_id", "relationships")].passed
    assert report[("dim_products", "brand", "relationships")].passed
