"""Apply each corpus operator, with its production settings, to the tables of a source folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from tillworks.errors import SourceError
from tillworks.llm.decontamination import find_leaks
from tillworks.llm.language_id import LanguageIdentifier
from tillworks.llm.language_model import score_documents
from tillworks.llm.license_templates import BASE_PHRASES, TEMPLATES
from tillworks.llm.licenses import scan_licenses
from tillworks.llm.mixing import mix_sources, repetition_rates
from tillworks.llm.neighbours import NeighbourIndex
from tillworks.llm.secret_scan import SecretScanner
from tillworks.llm.simhash import find_near_duplicate_groups
from tillworks.llm.substring_dedup import remove_repeated_windows
from tillworks.llm.suffix_dedup import remove_repeated_bytes
from tillworks.sources.tables import find


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read all columns of `<name>.parquet` from the source folder."""
    path = find(spark, source, [f"{name}.parquet"])
    if path is None:
        raise SourceError(f"Missing source {name}: {source} holds no {name}.parquet.")
    return spark.read.parquet(path)


def build_secret_scanner(docs: DataFrame, source: str) -> SecretScanner:
    """Build a scanner for `docs`, also training on the source's reviewed `secret_findings` if present."""
    spark = docs.sparkSession
    findings_path = find(spark, source, ["secret_findings.parquet"])
    return SecretScanner.for_corpus(
        docs, spark.read.parquet(findings_path) if findings_path else None
    )


def _is_held_out(num_folds: int) -> Column:
    """Flag one in `num_folds` documents as held out, by the CRC-32 of `doc_id`. Null IDs are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        2
    )


def nearest_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Index all embeddings, and find the five nearest neighbours of each one whose ID is divisible by 50."""
    embeddings = read_table(spark, source, "embeddings")
    return NeighbourIndex.build(embeddings, k=5).search(
        embeddings.where("vec_id % 50 = 0"), k=5
    )


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """List (document, benchmark item) pairs where the document contains at least half of the item, in any order."""
    leaks = find_leaks(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )
    return leaks.drop("text_hash")


def suffix_array_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first occurrence, and report counts and a checksum per document."""
    deduped = remove_repeated_bytes(read_table(spark, source, "documents"), length=100)
    summary_columns = [
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    ]
    return deduped.select("doc_id", "n_bytes", "n_removed", *summary_columns)


def secret_scan(spark: SparkSession, source: str) -> DataFrame:
    """List the locations of keys, tokens and passwords in the documents."""
    docs = read_table(spark, source, "documents")
    return build_secret_scanner(docs, source).find(docs)


def substring_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove all occurrences of every duplicated 35-word window, and report counts and a checksum per document."""
    deduped = remove_repeated_windows(read_table(spark, source, "documents"), window=35)
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Resample and shuffle the documents so each source's share is proportional to the square root of its size."""
    docs = read_table(spark, source, "documents")
    return mix_sources(docs, repetition_rates(docs, exponent=0.5))


def simhash_near_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's SimHash over 3-word shingles, and cluster those linked within Hamming distance 2."""
    groups = find_near_duplicate_groups(
        read_table(spark, source, "documents"), shingle=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def license_scan(spark: SparkSession, source: str) -> DataFrame:
    """Label each document with the licenses it mentions, and report the positions of base phrase matches."""
    scanned = scan_licenses(read_table(spark, source, "documents"), TEMPLATES)
    base_indices = [TEMPLATES.index(phrase) for phrase in BASE_PHRASES]

    def format_labels(matches_column: str) -> Column:
        return array_join(array_sort(array_distinct(f"{matches_column}.label")), ",")

    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match.template.isin(base_indices))
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Train a language model on six sevenths of the documents, and score every document."""
    scores = score_documents(
        read_table(spark, source, "documents"), training=~_is_held_out(7)
    )
    count_columns = ("n_tokens", "n_known", "train_tokens")
    return scores.select(
        "doc_id",
        (~col("training")).alias("held_out"),
        *count_columns,
        "base_score",
        "score",
    )


def language_id(spark: SparkSession, source: str) -> DataFrame:
    """Train on the labels of three quarters of the documents, and predict every document's language."""
    docs = read_table(spark, source, "documents")
    predictions = LanguageIdentifier.train(docs.where(~_is_held_out(4))).predict(docs)
    return predictions.select(
        "doc_id",
        _is_held_out(4).alias("held_out"),
        "lang_pred",
        "score",
        "bits_per_byte",
    )


JOBS = (
    nearest_neighbours,
    benchmark_leaks,
    suffix_array_dedup,
    secret_scan,
    substring_dedup,
    source_mix,
    simhash_near_dedup,
    license_scan,
    language_model_scores,
    language_id,
)
