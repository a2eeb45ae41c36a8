"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it kept and writes its own result, so a
stage can be run again alone.  All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whitespark.llm.common import stored
from whitespark.llm.decontamination import with_leaks
from whitespark.llm.line_dedup import without_repeated_lines
from whitespark.llm.packing import packed_documents
from whitespark.llm.simhash import with_components, with_fingerprints
from whitespark.llm.toxicity import THRESHOLD, learn_toxicity, with_toxicity


# Fewer words in common with a benchmark item are found in any text.
LEAKED_WORDS = 8


def _kept(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``judge`` leaves; columns called like those it adds stay as they are."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    rest = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in others]).alias("__others")
    left = judge(docs.select("doc_id", "text", rest))
    return left.select(*[F.col(f"__others.`{c}`") if c in others else F.col(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier does not reject."""
    classifier = learn_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return _kept(docs, lambda rows: with_toxicity(rows, classifier).where(F.col("toxicity") < THRESHOLD))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines of earlier ones; ``n_chars`` follows the text."""
    kept = without_repeated_lines(docs)
    return kept.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return _kept(docs, lambda rows: with_components(with_fingerprints(rows)).where("is_first"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat at least eight words of no benchmark item."""
    leaked = F.exists("leaks", lambda leak: leak["matched"] >= LEAKED_WORDS)
    return _kept(docs, lambda rows: with_leaks(rows, spark.read.parquet(f"{data_dir}/benchmark.parquet")).where(~leaked))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the remaining documents with their places in the training sequences."""
    return packed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
