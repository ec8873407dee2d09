"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes the Spark session, the previous stage's output, and the source directory. Its result
is written as Parquet to the cluster's shared checkpoint directory and read back, so losing an executor
recomputes at most part of one stage. All stages but the last preserve their input columns, including
any extra ones. Every stage handles nulls in any column, duplicate rows and empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tillworks.llm.decontamination import drop_leaks
from tillworks.llm.jobs import read_table, build_secret_scanner
from tillworks.llm.language_id import LanguageIdentifier
from tillworks.llm.mixing import mix_sources, repetition_rates
from tillworks.llm.secret_scan import REDACTION_MARKER
from tillworks.llm.simhash import drop_near_duplicates
from tillworks.storage import materialize


def language_id(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the labelled documents."""
    return LanguageIdentifier.train(docs).drop_unidentified(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Remove duplicate rows and near-duplicate documents, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle=3, max_distance=2)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Drop rows containing at least half of any benchmark item in `source`. Rows with null text are kept."""
    return drop_leaks(docs, read_table(spark, source, "benchmark"))


def secret_scan(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` for the redacted texts. No rows are dropped."""
    redacted = build_secret_scanner(docs, source).redact(docs)
    n_chars = when(col("text").contains(REDACTION_MARKER), length("text")).otherwise(
        col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars)


def source_mixing(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Resample and shuffle, weighting each source (including null) by the square root of its size."""
    return mix_sources(docs, repetition_rates(docs, exponent=0.5))


STAGES = [
    ("language_id", language_id),
    ("simhash_near_dedup", simhash_near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("secret_scan", secret_scan),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Run all stages on the documents table in `source`."""
    docs = read_table(spark, source, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, source))
    return docs
