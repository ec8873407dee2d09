"""Detect near-duplicate documents using SimHash and a segment-popcount embedding.

Each fingerprint is embedded as the number of set bits in each of its segments. Flipping a bit moves
that point one step along one axis, so the Manhattan distance between two points is a lower bound on the
Hamming distance. A range join on the integer grid finds candidate pairs, whose fingerprints are then
compared exactly. Only distinct fingerprints are joined, so exact duplicates collapse to one point,
and each point has a bounded number of edges (2,080 at distance 2) regardless of group size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    greatest,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tillworks.llm.expressions import (
    doc_id,
    let,
    extract_lowercase_words,
    text_or_empty,
    with_row_struct,
)
from tillworks.operators.components import connected_components
from tillworks.operators.joins import lookup
from tillworks.storage import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ROWS_PER_CHUNK = 256


def _hash_shingles(text: Column, shingle: int) -> Column:
    """Hash every word shingle with XXH64, keeping duplicates. Short text yields one shingle; blank text yields null."""

    def hash_word_shingles(words: Column) -> Column:
        def hash_shingle_at(start: Column) -> Column:
            return xxhash64(
                concat_ws(
                    " ", *(get(words, start + offset) for offset in range(shingle))
                )
            )

        starts = sequence(lit(0), greatest(size(words) - shingle, lit(0)))
        return when(size(words) > 0, transform(starts, hash_shingle_at))

    return let(extract_lowercase_words(text, _WORD_PATTERN), hash_word_shingles)


def _compute_fingerprints(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute each row's fingerprint as the strict bitwise majority of its `hashes`, counted via byte histograms."""
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).T.astype(np.int64, order="C")
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_CHUNK):
            chunk = batch[start : start + _ROWS_PER_CHUNK]
            hash_counts = pc.list_value_length(chunk["hashes"]).fill_null(0).to_numpy()
            hash_bytes = (
                chunk["hashes"].flatten().to_numpy().view(np.uint8).reshape(-1, 8)
            )
            bin_offsets = np.repeat(256 * np.arange(len(chunk)), hash_counts)
            histograms = [
                np.bincount(bin_offsets + column, minlength=256 * len(chunk))
                for column in hash_bytes.T
            ]
            bit_counts = np.hstack(
                [
                    np.einsum("rv,bv->rb", hist.reshape(-1, 256), byte_to_bits)
                    for hist in histograms
                ]
            )
            fingerprints = np.packbits(2 * bit_counts > hash_counts[:, None]).view(
                np.int64
            )
            yield pa.record_batch({"key": chunk["key"], "fingerprint": fingerprints})


def find_near_pairs(
    fingerprints: DataFrame, max_distance: int = 2, segment_bits: int = 2
) -> DataFrame:
    """Return all pairs `low` < `high` of distinct `fingerprint` values within Hamming distance `max_distance`.

    Two points are in range if and only if some grid cell is within half that range of both, so each point is
    exploded to the cells in that radius. A pair appears once per shared cell. Narrower segments produce
    more cells per point but fewer false candidates: with 2 bits, one pair in 2^35 shares a cell by chance.
    """
    if segment_bits not in (2, 4, 8, 16):
        raise ValueError("Segments are 2, 4, 8 or 16 bits wide.")
    mask = (1 << segment_bits) - 1
    shifts = range(0, 64, segment_bits)

    def segment_sql(column: str, shift: int) -> str:
        return f"(shiftrightunsigned({column}, {shift}) & {mask})"

    # A cell is encoded as one integer, with each segment's popcount packed into that segment's bits.
    cell_sql = " | ".join(
        f"shiftleft(bigint(bit_count({segment_sql('fingerprint', shift)})), {shift})"
        for shift in shifts
    )
    # An explicit partition count prevents AQE coalescing: the points are small, but each explodes to dozens of cells.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    points = (
        fingerprints.select("fingerprint")
        .distinct()
        .repartition(num_partitions)
        .withColumn("cell", expr(cell_sql))
    )
    neighbour_exprs = [
        f"if({segment_sql('cell', shift)} = {boundary}, NULL, "
        f"cell & ~shiftleft({mask}L, {shift}) | shiftleft({segment_sql('cell', shift)} + {step}, {shift}))"
        for shift in shifts
        for step, boundary in ((-1, 0), (1, segment_bits))
    ]

    def expand_cells(radius: int, alias: str) -> DataFrame:
        cells = points
        for hop in range(radius):
            cells = cells.select(
                "fingerprint",
                expr(f"explode(array(cell, {', '.join(neighbour_exprs)})) AS cell"),
            )
            cells = cells.dropna().distinct() if hop else cells.dropna()
        return cells.withColumnRenamed("fingerprint", alias)

    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would otherwise broadcast the cells.
    high_cells = expand_cells((max_distance + 1) // 2, "high").hint("merge")
    candidate_pairs = expand_cells(max_distance // 2, "low").join(high_cells, "cell")
    return candidate_pairs.where(
        f"low < high AND bit_count(low ^ high) <= {max_distance}"
    ).select("low", "high")


def _cluster_by_fingerprint(
    docs: DataFrame, shingle: int, max_distance: int, segment_bits: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `root`, the smallest fingerprint in its connected component."""
    hashed = docs.select(
        _row_key(), _hash_shingles(text_or_empty(), shingle).alias("hashes")
    )
    fingerprints = materialize(
        hashed.mapInArrow(
            _compute_fingerprints, f"key {dict(hashed.dtypes)['key']}, fingerprint long"
        )
    )
    roots = connected_components(
        find_near_pairs(fingerprints, max_distance, segment_bits)
    )
    with_roots = lookup(
        fingerprints, roots.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    return materialize(with_roots.withColumn("root", coalesce("root", "fingerprint")))


def _row_key() -> Column:
    """Build a key that sorts by id, nulls last, and uses the text hash to distinguish rows with the same id."""
    return struct(
        doc_id().isNull().alias("no_id"),
        doc_id(),
        xxhash64(text_or_empty()).alias("digest"),
    ).alias("key")


def find_near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, max_distance: int = 2, segment_bits: int = 2
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    A fingerprint bit is set if it is set in over half of the XXH64 hashes of the text's `shingle`-word
    shingles. Words are split on ASCII whitespace, with A to Z lowercased.

    Returns one row per input row: `doc_id`, `fingerprint` (a signed long) and `component_id`, the
    smallest id in the group, or null if all its ids are null. Null and blank texts have fingerprint
    0 and are grouped like any other. Other columns are ignored. Empty input produces empty output.
    """
    clustered = _cluster_by_fingerprint(
        docs, shingle, max_distance, segment_bits
    ).select("key.doc_id", "fingerprint", "root")
    component_ids = clustered.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return lookup(clustered, component_ids, "root").drop("root")


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 2, segment_bits: int = 2
) -> DataFrame:
    """Keep one row, with all its columns, per group defined by `find_near_duplicate_groups`.

    The row with the smallest id is kept, with null ids last. Ties are broken by the hash of the text and
    then of the whole row, and only one copy of an exact duplicate is kept.
    """
    canonical_keys = (
        _cluster_by_fingerprint(docs, shingle, max_distance, segment_bits)
        .groupBy("root")
        .agg(F.min("key").alias("key"))
    )
    # Cast the key to string so its type matches on both sides and the window and join share one shuffle of the documents.
    keyed_docs, canonical_keys = (
        df.withColumn("key", col("key").cast("string"))
        for df in (with_row_struct(docs, _row_key()), canonical_keys)
    )
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(xxhash64(col("row").cast("string")))
    )
    deduplicated = keyed_docs.withColumn("copy", row_number).where("copy = 1")
    return deduplicated.join(canonical_keys.hint("merge"), "key", "left_semi").select(
        "row.*"
    )
