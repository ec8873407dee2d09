"""Detect license names and notices by diagonal voting, using only built-in Spark functions.

Each document's word k-grams are joined to the template k-grams on their hash. Each match votes for a
diagonal: the document position minus the template position. An exact copy puts all its votes on one
diagonal, and each inserted or deleted word shifts later votes to an adjacent one. Nearby diagonals
are therefore merged into a span, which is then verified against its template.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_max,
    array_min,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    greatest,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillworks.llm.expressions import (
    doc_id,
    extract_lowercase_words,
    literal_dataframe,
    text_or_empty,
)
from tillworks.llm.license_templates import TEMPLATES, Template
from tillworks.operators.joins import lookup, materialize_join_side
from tillworks.storage import materialize

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    k: int = 3,
    max_gap: int = 4,
    min_score: float = 0.7,
) -> DataFrame:
    """Find the spans in each document that match one of the `templates`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A notice's
    diagonals are merged if they are within `max_gap` words of each other. A span's score is its matched
    word count divided by the greater of the span length and the template length. A notice must reach
    `min_score` and contain its key, while a phrase must match in full.

    Returns one row per input row: `doc_id`, `n_words` and the `matches` in text order, each with its
    `first_word` and `last_word` (zero-based), `label`, `template` (an index into `templates`) and `score`.
    Matches may overlap. Null text is treated as empty. Rows are never joined by `doc_id`, so null ids and
    duplicate rows are scanned normally. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    kgrams = materialize_join_side(
        _build_template_kgrams(docs.sparkSession, templates, k)
    )
    votes = materialize(_match_kgrams(docs, kgrams))
    spans = _verify_matches(
        _merge_diagonals(
            _group_by_diagonal(votes.where("template IS NOT NULL")), max_gap
        ),
        min_score,
    )
    match = struct("first_word", "last_word", "label", "template", "score")
    matches_df = spans.groupBy("row").agg(
        sort_array(collect_list(match)).alias("matches")
    )
    all_docs = votes.select("row", "doc_id", "n_words").distinct()
    matches = coalesce("matches", array()).alias("matches")
    return all_docs.join(matches_df, "row", "left").select("doc_id", "n_words", matches)


def _build_template_kgrams(
    spark: SparkSession, templates: Sequence[Template], k: int
) -> DataFrame:
    """Return one row per template k-gram. A template shorter than `k` words becomes a single k-gram."""
    rows = (
        {"template": index, **template._asdict()}
        for index, template in enumerate(templates)
    )
    templates_df = literal_dataframe(
        spark, rows, "template int, label string, text string, key string"
    )
    tokenized_df = templates_df.withColumns(
        {
            name: extract_lowercase_words(col(name), _WORD_PATTERN)
            for name in ("text", "key")
        }
    )
    with_sizes = tokenized_df.withColumns(
        {"length": size("text"), "width": least(size("text"), lit(k))}
    )

    def extract_kgrams(words_col: str) -> Column:
        starts = sequence(
            lit(1), greatest(array_size(words_col) - col("width") + 1, lit(1))
        )
        return transform(starts, lambda start: F.slice(words_col, start, col("width")))

    key_hashes = when(
        col("key").isNotNull(),
        transform(extract_kgrams("key"), lambda words: xxhash64(words)),
    )
    columns = ["template", "label", "length", "width", key_hashes.alias("keys")]
    kgrams = with_sizes.where("length > 0").select(
        *columns, posexplode(extract_kgrams("text")).alias("offset", "expected")
    )
    return kgrams.withColumn("hash", xxhash64("expected"))


def _match_kgrams(docs: DataFrame, kgrams: DataFrame) -> DataFrame:
    """Return all k-gram matches, keeping at least one row per document so the input is scanned only once."""
    widths = sorted(
        row.width for row in kgrams.select("width").distinct().collect()
    ) or [1]
    words = extract_lowercase_words(text_or_empty(), _WORD_PATTERN).alias("words")
    tokenized_df = docs.select(
        monotonically_increasing_id().alias("row"), doc_id(), words
    )
    n_words = size("words")
    word_windows = arrays_zip(
        *(
            F.slice("words", i + 1, n_words).alias(f"word_{i}")
            for i in range(widths[-1])
        )
    )
    exploded_df = tokenized_df.withColumn("n_words", n_words.cast("long")).select(
        "row",
        "doc_id",
        "n_words",
        posexplode_outer(word_windows).alias("position", "ahead"),
    )
    word_cols = [col("ahead")[f"word_{i}"] for i in range(widths[-1])]
    hashed_df = exploded_df.withColumn(
        "hash", explode(array(*(xxhash64(*word_cols[:width]) for width in widths)))
    )
    joined_df = lookup(hashed_df, kgrams, "hash").where(
        "template IS NOT NULL OR coalesce(position, 0) = 0"
    )
    is_exact_match = F.slice(array(*word_cols), 1, col("width")) == col("expected")
    return joined_df.withColumn("template", when(is_exact_match, col("template"))).drop(
        "ahead", "expected"
    )


def _group_by_diagonal(votes: DataFrame) -> DataFrame:
    """Aggregate the k-gram `hashes` and covered template positions for each diagonal."""
    covered = sequence("offset", col("offset") + col("width") - 1)
    diagonal = (col("position") - col("offset")).alias("diagonal")
    return votes.groupBy("row", "template", "label", "length", "keys", diagonal).agg(
        collect_set("hash").alias("hashes"),
        array_distinct(flatten(collect_list(covered))).alias("offsets"),
    )


def _merge_diagonals(diagonals: DataFrame, max_gap: int) -> DataFrame:
    """Merge nearby diagonals into bands, collecting the template and document positions they cover."""
    window = Window.partitionBy("row", "template").orderBy("diagonal")
    extends_band = col("keys").isNotNull() & (
        col("diagonal") - lag("diagonal").over(window) <= max_gap
    )
    flagged_df = diagonals.withColumn("opens", when(extends_band, 0).otherwise(1))
    positions = transform("offsets", lambda offset: offset + col("diagonal"))
    banded_df = flagged_df.withColumns(
        {"band": F.sum("opens").over(window), "positions": positions}
    )
    array_cols = ("hashes", "offsets", "positions")
    return banded_df.groupBy("row", "template", "label", "length", "keys", "band").agg(
        *(
            array_distinct(flatten(collect_list(name))).alias(name)
            for name in array_cols
        )
    )


def _verify_matches(bands: DataFrame, min_score: float) -> DataFrame:
    first = array_min("positions").cast("long")
    last = array_max("positions").cast("long")
    score = least(size("offsets"), size("positions")) / greatest(
        "length", last - first + 1
    )
    spans = bands.withColumns({"first_word": first, "last_word": last, "score": score})
    has_key = array_size(array_except("keys", "hashes")) == 0
    return spans.where((col("score") == 1) | (has_key & (col("score") >= min_score)))
