"""Deduplicate long byte substrings by merging Burrows-Wheeler transforms (BWTs), keeping the first occurrence.

A single BWT over the corpus would need a full shuffle for every refinement pass. The data is therefore
partitioned by content first, so that each merge is small and independent:

1. A window's *anchor* is its minimizer (the substring with the smallest hash), so equal windows have
   equal anchors. Consecutive windows with the same anchor form a *piece*. Anchors are counted across
   the corpus; a piece with a unique anchor cannot contain duplicates.
2. Identical pieces are indexed once, at their earliest position, as in prefix-free parsing. This
   collapses duplicate groups of any size before any text is shuffled.
3. Distinct pieces that share an anchor are hash-partitioned into sections by anchor. Each shard of a
   section is suffix-sorted into its own BWT.
4. A section's BWTs are merged by interleave refinement, which yields the longest common prefixes (LCP).
   In each interval of suffixes that share a full window, all but the earliest are duplicates.

Pieces with a skewed anchor, such as those around a common line, are recursively split with longer
anchors until the skew is resolved. They carry their bytes, so this does not shuffle the corpus again.
No step misses a duplicate.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from tillworks.llm import arrays, bwt
from tillworks.llm.arrays import Texts, Words
from tillworks.llm.expressions import doc_id, text_or_empty
from tillworks.llm.shards import SHARD_BYTES, ShardKeys, Shards
from tillworks.operators.joins import semi_join, anti_join, materialize_join_side
from tillworks.session import compute_task_count
from tillworks.storage import materialize

# Sized so that merging a section fits in the CPU cache.
_PIECES_PER_SECTION = 1_000
_SHARDS_PER_SECTION = 4
_WINDOWS_PER_CHUNK = 1 << 15
_MAX_DOC_ID = np.iinfo(np.int64).max
_POSITION_COLUMNS = ("doc_id", "shard", "start")
_PIECES_SCHEMA = (
    "anchor long, digest long, windows long, doc_id long, shard long, start long"
)
_FETCHED_SCHEMA = f"{_PIECES_SCHEMA}, piece binary"
_BWT_SCHEMA = "section long, symbols binary, doc_id array<long>, shard array<long>, end array<long>"
_RESULT_SCHEMA = "doc_id long, n_bytes long, n_removed long, spans array<struct<start:long,end:long>>, kept binary"


class _Pieces(NamedTuple):
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray

    def where(self, mask: np.ndarray) -> "_Pieces":
        return _Pieces(*(values[mask] for values in self))


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 100,
    crowd: int = 4_000,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every substring of `length` UTF-8 bytes that also occurs earlier in the corpus.

    Occurrences are ordered by `doc_id`, then by start offset. Matches never cross document boundaries.
    An anchor with more than `crowd` distinct pieces is treated as skewed and split further.

    Returns one row per input row: `doc_id`, `n_bytes`, `n_removed`, the maximal removed `spans` (end
    exclusive) and the `kept` bytes, which are binary because a span may end inside a character. Null
    text is treated as empty, and null ids sort last. Rows with the same id are ordered as read, so one
    copy of a duplicated row keeps its text. Other columns are ignored. Empty input gives empty output.
    """
    if length < 1:
        raise ValueError("A repeated string is at least one byte long.")
    width = max(length // 3, 1)
    shards = Shards.of(
        docs.select(doc_id(), text_or_empty().alias("text")), shard_bytes
    )
    anchor_counts = shards.count(
        partial(_compute_anchor_keys, length, width), bytes_per_key=width, minimum=2
    )
    shared_anchors = materialize(anchor_counts.select("shard", "keys"))
    pieces = shards.combine(
        shared_anchors, partial(_find_shared_pieces, length, width), _PIECES_SCHEMA
    )
    annotations = shared_anchors.unionByName(
        _judged(shards, pieces, length, width, crowd), allowMissingColumns=True
    )
    return shards.combine(
        annotations, partial(_remove_bytes_from_shard, length, width), _RESULT_SCHEMA
    )


def _judged(
    shards: Shards, pieces: DataFrame, length: int, width: int, crowd: int
) -> DataFrame:
    """Return window runs for each piece's first occurrence, plus the duplicates within them, flagged by `repeats`."""
    has_bytes = "piece" in pieces.columns
    position = (
        struct(*_POSITION_COLUMNS, "piece") if has_bytes else struct(*_POSITION_COLUMNS)
    )
    earliest = pieces.groupBy("anchor", "digest", "windows").agg(
        F.min(position).alias("place")
    )
    distinct_pieces = materialize(
        earliest.select("anchor", "digest", "windows", "place.*")
    )
    shared_anchors = materialize(
        distinct_pieces.groupBy("anchor").count().where("count > 1")
    )
    is_skewed = (col("count") > crowd) & lit(width < length)
    skewed = materialize_join_side(shared_anchors.where(is_skewed))
    non_skewed = shared_anchors.where(~is_skewed)
    has_skew = not skewed.isEmpty()

    originals = anti_join(distinct_pieces, skewed, "anchor").select(
        "shard", "start", "windows"
    )
    candidates = semi_join(distinct_pieces, shared_anchors, "anchor")
    if not has_bytes:
        candidates = shards.combine(
            candidates, partial(_fetch_piece_bytes, length), _FETCHED_SCHEMA
        )
    if has_skew:
        candidates = materialize(candidates)
    to_index = anti_join(candidates, skewed, "anchor") if has_skew else candidates
    duplicates = _find_repeated_runs(
        to_index, non_skewed.agg(F.sum("count")).first()[0] or 0, length
    )
    flagged_runs = originals.withColumn("repeats", lit(False)).union(duplicates)
    if not has_skew:
        return flagged_runs
    next_width = length - (length - width) // 5
    subpieces = semi_join(candidates, skewed, "anchor").mapInArrow(
        partial(_split_skewed_pieces, length, next_width), _FETCHED_SCHEMA
    )
    return flagged_runs.union(_judged(shards, subpieces, length, next_width, crowd))


def _find_repeated_runs(pieces: DataFrame, piece_count: int, length: int) -> DataFrame:
    """Find the runs of windows in the distinct `pieces` that duplicate an earlier window."""
    section_count = compute_task_count(
        pieces.sparkSession, piece_count, _PIECES_PER_SECTION
    )
    partitioned = pieces.select(
        pmod(xxhash64("anchor"), lit(section_count)).alias("section"),
        pmod(xxhash64(*_POSITION_COLUMNS), lit(_SHARDS_PER_SECTION)).alias("part"),
        "piece",
        *_POSITION_COLUMNS,
    )
    transforms = partitioned.groupBy("section", "part").applyInArrow(
        _compute_section_bwt, _BWT_SCHEMA
    )
    runs = transforms.groupBy("section").applyInArrow(
        lambda section: _merge(section, length), "shard long, start long, windows long"
    )
    return materialize(runs).withColumn("repeats", lit(True))


def _compute_section_bwt(pieces: pa.Table) -> pa.Table:
    strings = Texts.of(pieces["piece"])
    positions = {
        "doc_id": pieces["doc_id"].to_numpy(),
        "shard": pieces["shard"].to_numpy(),
        "end": pieces["start"].to_numpy() + np.diff(strings.offsets),
    }
    list_columns = {
        name: arrays.list_array(values, [0, len(pieces)])
        for name, values in positions.items()
    }
    return pa.table(
        {
            "section": pieces["section"][:1],
            "symbols": [bwt.transform(strings).tobytes()],
            **list_columns,
        }
    )


def _merge(section: pa.Table, length: int) -> pa.Table:
    transforms = bwt.Transforms(
        [
            np.frombuffer(symbols, bwt.SYMBOL_DTYPE)
            for symbols in section["symbols"].to_pylist()
        ]
    )
    interleave, lcp = transforms.merge(length)
    matches_previous = lcp >= length
    in_interval = matches_previous | np.append(matches_previous[1:], False)
    rows = interleave[in_interval]
    intervals = np.cumsum(~matches_previous)[in_interval]
    piece_ids, suffix_lengths = transforms.locate()
    doc, shard, end = (
        pc.list_flatten(section[name]).to_numpy()[piece_ids[rows]]
        for name in ("doc_id", "shard", "end")
    )
    start = end - suffix_lengths[rows]
    position_order = np.lexsort((start, shard, doc, intervals))
    duplicates = position_order[~arrays.changes(intervals)]
    duplicates = duplicates[np.lexsort((start[duplicates], shard[duplicates]))]
    shard = shard[duplicates]
    start = start[duplicates]
    run_starts = np.flatnonzero(
        arrays.changes(shard) | arrays.changes(start - np.arange(len(start)))
    )
    return pa.table(
        {
            "shard": shard[run_starts],
            "start": start[run_starts],
            "windows": np.diff(run_starts, append=len(start)),
        }
    )


def _split_by_anchor(texts: Texts, length: int, width: int) -> _Pieces:
    """Split the windows of `length` bytes into runs that share an anchor of `width` bytes."""
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    prev_minimizer = -1
    for chunk_start in range(0, len(texts.data) - length + 1, _WINDOWS_PER_CHUNK):
        hashes = arrays.rolling_hashes(
            texts.data[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + length - 1],
            width,
        )
        minimizers = _find_minimizers(hashes, length - width + 1)
        is_piece_start = arrays.changes(minimizers)
        is_piece_start[0] = chunk_start + int(minimizers[0]) != prev_minimizer
        prev_minimizer = chunk_start + int(minimizers[-1])
        low, high = np.searchsorted(
            texts.offsets, [chunk_start, chunk_start + len(is_piece_start)]
        )
        is_piece_start[texts.offsets[low:high] - chunk_start] = True
        starts.append(chunk_start + np.flatnonzero(is_piece_start))
        anchors.append(hashes[minimizers[is_piece_start]])
    starts = np.concatenate(starts)
    text_ends = texts.offsets[np.searchsorted(texts.offsets, starts, side="right")]
    windows = np.minimum(
        np.diff(starts, append=len(texts.data)), text_ends - length + 1 - starts
    )
    return _Pieces(starts, windows, np.concatenate(anchors)).where(windows > 0)


def _find_minimizers(hashes: np.ndarray, span: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of `span` hashes, comparing the upper 32 bits."""
    minima = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered = 1
    while covered < span:
        step = min(covered, span - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima.astype(np.uint32)


def _compute_anchor_keys(length: int, width: int, docs: pa.Table) -> ShardKeys:
    anchors = _split_by_anchor(Texts.of(docs["text"]), length, width).anchors
    return ShardKeys(anchors, np.ones(len(anchors), np.int8), arrays.mix64(anchors))


def _filter_by_shared_anchor(pieces: _Pieces, shared: pa.Table) -> _Pieces:
    return pieces.where(
        arrays.index_in(
            pieces.anchors, arrays.unpack_binary_array(shared["keys"], np.uint64)
        )
        >= 0
    )


def _build_piece_columns(texts: Texts, pieces: _Pieces, length: int) -> dict:
    """Build each piece's key columns. A 64-bit digest distinguishes pieces within an anchor without shuffling bytes."""
    spans = Words(
        pieces.starts, pieces.starts + pieces.windows + length - 1, texts.offsets
    )
    digests = arrays.word_hashes(texts, spans)
    return {
        "anchor": pieces.anchors.view(np.int64),
        "digest": digests.view(np.int64),
        "windows": pieces.windows,
    }


def _extract_piece_bytes(
    texts: Texts, starts: np.ndarray, windows: np.ndarray, length: int
) -> pa.Array:
    sizes = windows + length - 1
    return Texts(
        texts.data[arrays.concat_ranges(starts, sizes)], arrays.counts_to_offsets(sizes)
    ).to_arrow()


def _fetch_piece_bytes(
    length: int, _shard: int, docs: pa.Table, pieces: pa.Table
) -> pa.Table:
    starts = pieces["start"].to_numpy()
    windows = pieces["windows"].to_numpy()
    return pieces.append_column(
        "piece", _extract_piece_bytes(Texts.of(docs["text"]), starts, windows, length)
    )


def _find_shared_pieces(
    length: int, width: int, shard: int, docs: pa.Table, shared: pa.Table
) -> pa.Table:
    texts = Texts.of(docs["text"])
    pieces = _filter_by_shared_anchor(_split_by_anchor(texts, length, width), shared)
    pieces = pieces.where(~_is_consecutive_duplicate(texts, pieces, length))
    ids = (
        docs["doc_id"]
        .fill_null(_MAX_DOC_ID)
        .take(np.searchsorted(texts.offsets, pieces.starts, side="right") - 1)
    )
    positions = {
        "doc_id": ids,
        "shard": np.full(len(ids), shard),
        "start": pieces.starts,
    }
    return pa.table(_build_piece_columns(texts, pieces, length) | positions)


def _is_consecutive_duplicate(texts: Texts, pieces: _Pieces, length: int) -> np.ndarray:
    """Flag pieces equal to the immediately preceding piece. A run of one character produces one at every byte."""
    starts, windows, anchors = pieces
    is_duplicate = ~(arrays.changes(anchors) | arrays.changes(windows)) & (
        np.diff(starts, prepend=0) == windows
    )
    data = texts.data.tobytes()
    for index in np.flatnonzero(is_duplicate):
        start = int(starts[index])
        period = int(windows[index])
        is_duplicate[index] = data.startswith(
            data[start - period : start + length - 1], start
        )
    return is_duplicate


def _split_skewed_pieces(
    length: int, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = Texts.of(batch["piece"])
        pieces = _split_by_anchor(texts, length, width)
        parent_rows = np.searchsorted(texts.offsets, pieces.starts, side="right") - 1
        positions = {
            name: batch[name].to_numpy()[parent_rows] for name in _POSITION_COLUMNS
        }
        positions["start"] += pieces.starts - texts.offsets[parent_rows]
        piece_bytes = _extract_piece_bytes(texts, pieces.starts, pieces.windows, length)
        yield pa.record_batch(
            _build_piece_columns(texts, pieces, length)
            | positions
            | {"piece": piece_bytes}
        )


def _remove_bytes_from_shard(
    length: int, width: int, _shard: int, docs: pa.Table, notes: pa.Table
) -> pa.Table:
    texts = Texts.of(docs["text"])
    shared = _filter_by_shared_anchor(_split_by_anchor(texts, length, width), notes)
    originals = notes.filter(pc.invert(notes["repeats"]))
    duplicates = notes.filter(notes["repeats"])
    # Process windows in intervals between run boundaries, since each interval is kept or removed as a whole.
    runs = [(shared.starts, shared.windows)]
    runs += [
        (table["start"].to_numpy(), table["windows"].to_numpy())
        for table in (originals, duplicates)
    ]
    bounds = np.unique(
        np.concatenate(
            [bound for starts, windows in runs for bound in (starts, starts + windows)]
        )
    )
    is_shared, is_original, is_duplicate = (
        arrays.ranges_to_mask(
            np.searchsorted(bounds, starts),
            np.searchsorted(bounds, starts + windows),
            len(bounds),
        )
        for starts, windows in runs
    )
    to_remove = np.flatnonzero(is_shared & ~is_original | is_duplicate)
    removed = arrays.ranges_to_mask(
        bounds[to_remove], bounds[to_remove + 1] + length - 1, len(texts.data)
    )
    starts, ends = arrays.find_runs(removed, texts.offsets)
    removed_before = arrays.counts_to_offsets(ends - starts)[
        np.searchsorted(starts, texts.offsets)
    ]
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_bytes": np.diff(texts.offsets),
            "n_removed": np.diff(removed_before),
            "spans": arrays.span_lists(removed, texts.offsets),
            "kept": Texts(
                texts.data[~removed], texts.offsets - removed_before
            ).to_arrow(),
        }
    )
