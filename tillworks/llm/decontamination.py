"""Detect documents that leak benchmark items, even with reordered passages, using greedy string tiling.

Every tile contains a *seed*, an n-gram of `min_match` words shared by the document and the item. Documents
are joined to items on their seeds, and each candidate pair is tiled. Two lossless filters keep that join
small: a fixed-size bitmap drops most seeds that occur in no item before the shuffle, and each item's
most frequent seeds are excluded from the join as long as those alone could not reach the threshold.
"""

import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    floor,
    greatest,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tillworks.llm import arrays
from tillworks.llm.arrays import Texts, Words
from tillworks.llm.expressions import doc_id, let, text_or_empty, with_row_struct
from tillworks.llm.tiling import Tile, find_greedy_tiles
from tillworks.operators.joins import anti_join, lookup, materialize_join_side
from tillworks.storage import materialize

_BATCH_BYTES = 1 << 20
_ITEM_SCHEMA = "item_id long, item_words binary, seeds array<long>"
_EXCERPT_SCHEMA = (
    "doc_id long, text_hash long, doc_words binary, positions binary, seeds array<long>"
)
_TILED_PAIR_SCHEMA = (
    "doc_id long, text_hash long, item_id long, coverage double, "
    "tiles array<struct<item_word:long,doc_word:long,length:long>>"
)
_TILES_ARROW_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in Tile._fields]))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    threshold: float = 0.5,
    bitmap_bits: int = 27,
) -> DataFrame:
    """Return the (document, benchmark item) pairs whose tiles cover at least `threshold` of the item's words.

    Matching ignores case and punctuation. The bitmap has 2^`bitmap_bits` bits and is the only data collected
    to the driver or explicitly broadcast; saturating it affects performance, not correctness.

    Returns `doc_id`, `text_hash` (which distinguishes rows sharing an ID), `item_id`, `coverage` and
    `tiles`, longest first, with zero-based word indices. On either side, texts that are null or shorter than
    `min_match` words never match. IDs may be null, and duplicate rows are reported separately. Other columns
    are ignored, and the result is empty if either input is empty.
    """
    if min_match < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A match has at least one word, and the threshold is a share above 0."
        )
    text = make_valid_utf8(text_or_empty()).alias("text")
    items = benchmark.select(col("item_id").cast("long"), text).mapInArrow(
        partial(_encode_items, min_match), _ITEM_SCHEMA
    )
    items = materialize(items.withColumn("item", monotonically_increasing_id()))
    bitmap = docs.sparkSession.sparkContext.broadcast(
        _build_seed_bitmap(items, bitmap_bits)
    )
    excerpts = docs.select(doc_id(), _text_hash(), text).mapInArrow(
        partial(_extract_excerpts, min_match, bitmap), _EXCERPT_SCHEMA
    )
    excerpts = materialize(
        excerpts.withColumn("excerpt", monotonically_increasing_id())
    )

    doc_seeds = excerpts.select(
        "excerpt", explode(array_distinct("seeds")).alias("seed")
    )
    item_seeds = materialize_join_side(
        _select_filter_seeds(items, min_match, threshold)
    )
    pairs = doc_seeds.join(item_seeds, "seed").select("excerpt", "item").distinct()
    pairs = lookup(pairs, items.drop("seeds"), "item", "inner")
    pairs = lookup(pairs, excerpts.drop("seeds"), "excerpt", "inner")
    return pairs.mapInArrow(partial(_tile_pairs, min_match), _TILED_PAIR_SCHEMA).where(
        col("coverage") >= threshold
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` not flagged by `find_leaks`, preserving all columns."""
    join_keys = ["doc_id", "text_hash"]
    contaminated = materialize_join_side(
        find_leaks(docs, benchmark, min_match, threshold).select(join_keys).distinct()
    )
    return anti_join(
        with_row_struct(docs, doc_id(), _text_hash()),
        contaminated,
        join_keys,
        nulls_match=True,
    ).select("row.*")


def _text_hash() -> Column:
    return xxhash64(text_or_empty()).alias("text_hash")


def _build_seed_bitmap(items: DataFrame, bits: int) -> np.ndarray:
    """Build a membership bitmap indexed by the upper `bits` bits of each seed hash."""
    slots = items.select(explode("seeds").alias("seed")).selectExpr(
        f"seed >>> {64 - bits} AS slot"
    )
    masks = slots.groupBy(expr("slot >> 6 AS word")).agg(
        expr("bit_or(shiftleft(1L, int(slot & 63))) AS mask")
    )
    masks = masks.toArrow()
    bitmap = np.zeros(1 << (bits - 6), "<i8")
    bitmap[masks["word"].to_numpy()] = masks["mask"].to_numpy()
    return bitmap.view(np.uint8)


def _select_filter_seeds(
    items: DataFrame, min_match: int, threshold: float
) -> DataFrame:
    """Select a subset of each item's seeds such that any leak must contain at least one (prefix filtering).

    `spread` is a seed's frequency in the benchmark. Each word is ranked by the maximum frequency of the
    seeds covering it, in descending order. Seeds more frequent than the n-th word's maximum together
    cover fewer than n words.
    """
    seeds = items.select("item", posexplode("seeds").alias("position", "seed"))
    seeds = lookup(seeds, seeds.groupBy("seed").agg(count("*").alias("spread")), "seed")
    sorted_seeds = sort_array(collect_list(struct("position", "seed", "spread")))

    def drop_frequent_seeds(seed_freqs: Column) -> Column:
        def get_max_seed_freq(word_index: Column) -> Column:
            first_seed = greatest(word_index - min_match + 1, lit(1))
            return array_max(
                F.slice(seed_freqs, first_seed, word_index - first_seed + 1)
            )

        num_words = size(seed_freqs) + min_match - 1
        max_freqs = sort_array(
            transform(sequence(lit(1), num_words), get_max_seed_freq), asc=False
        )
        min_words = greatest(floor(num_words * threshold), lit(1)).cast("int")
        return let(
            element_at(max_freqs, min_words),
            lambda cutoff: F.filter("seeds", lambda seed: seed.spread <= cutoff),
        )

    seeds_by_item = seeds.groupBy("item").agg(sorted_seeds.alias("seeds"))
    return seeds_by_item.select(
        "item",
        explode(
            array_distinct(let(col("seeds.spread"), drop_frequent_seeds).seed)
        ).alias("seed"),
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    normalized = Texts.folded(texts, string.ascii_lowercase + string.digits)
    words = Words.of(normalized)
    return arrays.word_hashes(normalized, words), words.offsets


def _seed_lists(seeds: np.ndarray, starts: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return arrays.list_array(
        seeds[starts].view(np.int64), np.searchsorted(starts, offsets)
    )


def _encode_items(
    min_match: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for items in (
        batch[chunk]
        for batch in batches
        for chunk in arrays.slices_by_bytes(batch["text"], _BATCH_BYTES)
    ):
        words, offsets = _hash_words(items["text"])
        seeds = _seed_lists(
            arrays.rolling_hashes(words, min_match),
            arrays.window_starts(offsets, min_match),
            offsets,
        )
        packed = arrays.binary_array(words, offsets)
        yield pa.record_batch(
            {"item_id": items["item_id"], "item_words": packed, "seeds": seeds}
        )


def _extract_excerpts(
    min_match: int, bitmap: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's seeds that pass the bitmap filter and the words they cover. Only those can be in a tile."""
    shift = 64 - (len(bitmap.value).bit_length() + 2)
    for docs in (
        batch[chunk]
        for batch in batches
        for chunk in arrays.slices_by_bytes(batch["text"], _BATCH_BYTES)
    ):
        words, offsets = _hash_words(docs["text"])
        seeds = arrays.rolling_hashes(words, min_match)
        starts = arrays.window_starts(offsets, min_match)
        slots = (seeds[starts] >> shift).view(np.int64)
        starts = starts[(bitmap.value[slots >> 3] >> (slots & 7)) & 1 == 1]
        # Keep one zeroed word after each span as a separator, so disjoint spans cannot merge into one tile.
        word_indices = np.flatnonzero(
            arrays.ranges_to_mask(starts, starts + min_match + 1, len(words) + 1)[:-1]
        )
        masked_words = (
            words[word_indices]
            * arrays.ranges_to_mask(starts, starts + min_match, len(words))[
                word_indices
            ]
        )
        boundaries = np.searchsorted(word_indices, offsets)
        excerpts = {
            "doc_id": docs["doc_id"],
            "text_hash": docs["text_hash"],
            "doc_words": arrays.binary_array(masked_words, boundaries),
            "positions": arrays.binary_array(
                word_indices - np.repeat(offsets[:-1], np.diff(boundaries)), boundaries
            ),
            "seeds": _seed_lists(seeds, starts, offsets),
        }
        yield pa.record_batch(excerpts).filter(
            np.diff(np.searchsorted(starts, offsets)) > 0
        )


def _tile_pairs(
    min_match: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pairs in batches:
        coverages, tile_lists = [], []
        for row in zip(pairs["item_words"], pairs["doc_words"], pairs["positions"]):
            item_words, doc_words, positions = (
                np.frombuffer(packed.as_py(), np.uint64) for packed in row
            )
            tiles = find_greedy_tiles(item_words, doc_words, min_match)
            coverages.append(sum(tile.length for tile in tiles) / len(item_words))
            tile_lists.append(
                [
                    tile._replace(doc_word=int(positions[tile.doc_word]))
                    for tile in tiles
                ]
            )
        result = pairs.select(["doc_id", "text_hash", "item_id"])
        result = result.append_column("coverage", pa.array(coverages, pa.float64()))
        yield result.append_column("tiles", pa.array(tile_lists, _TILES_ARROW_TYPE))
