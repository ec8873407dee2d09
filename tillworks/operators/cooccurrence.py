"""Exact top-k item co-occurrence, measured by the number of shared owners.

The counts are the product of the owner-by-item matrix with its transpose. A self-join would emit
a row for every pair of an owner's items. Instead, the product is computed in square tiles: each task
accumulates a shard of the owners into a fixed-size tile, the shards are summed per band of rows, and
only each item's top partners in a tile are emitted. To handle skew, an owner's items are split into
blocks that go to different tiles, and a popular item is spread across all shards.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, desc, expr, pmod, xxhash64

from tillworks.operators.ranking import top_per_group
from tillworks.session import compute_task_count

BLOCK_ITEMS = 1024
BAND_ROWS = 64
_HOLDINGS_PER_TASK = 2_000_000
_SHARDS_PER_TASK = 4
_CELLS_PER_CHUNK = 2**21
_BAND_CELLS = BAND_ROWS * BLOCK_ITEMS

# Pickle the tile functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_top_partners(
    holdings: DataFrame,
    holding_count: int,
    item_count: int,
    partners: int,
    min_shared: int,
) -> DataFrame:
    """Rank each item's partners by `shared` owner count, breaking ties by lowest partner index.

    `holdings` has `holding_count` distinct (`owner`, `item`) rows, with items indexed from 0
    to `item_count` - 1. Returns `item`, `partner`, `shared` and `partner_rank`.
    """
    num_tiles = max(1, -(-item_count // BLOCK_ITEMS)) ** 2
    num_tasks = compute_task_count(
        holdings.sparkSession, holding_count, _HOLDINGS_PER_TASK
    )
    num_shards = -(-_SHARDS_PER_TASK * num_tasks // num_tiles)
    blocks = holdings.groupBy(
        "owner", expr(f"item div {BLOCK_ITEMS}").alias("block")
    ).agg(collect_list((col("item") % BLOCK_ITEMS).cast("int")).alias("places"))
    pairs = blocks.toDF("owner", "row_block", "rows").join(
        blocks.toDF("owner", "column_block", "columns"), "owner"
    )
    bands = (
        pairs.select(
            "row_block",
            "column_block",
            pmod(xxhash64("owner"), num_shards).alias("share"),
            "rows",
            "columns",
        )
        # An explicit partition count prevents AQE coalescing: the shuffle is small, but the stage is CPU-heavy.
        .repartition(num_tasks, "row_block", "column_block", "share")
        .groupBy("row_block", "column_block", "share")
        .applyInArrow(
            _count_tile,
            "first_item long, first_partner long, cells array<int>, counts array<long>",
        )
    )

    def select_candidates(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield _select_top_partners(
            key[0].as_py(), key[1].as_py(), _sum_band(batches), partners, min_shared
        )

    candidates = bands.groupBy("first_item", "first_partner").applyInArrow(
        select_candidates, "item long, partner long, shared long"
    )
    return top_per_group(
        candidates, ["item"], [desc("shared"), "partner"], partners, "partner_rank"
    )


def _count_tile(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count co-occurrences for one shard of a tile and emit them as sparse row bands."""
    tile = np.zeros(BLOCK_ITEMS**2, np.int64)
    for batch in batches:
        _add_outer_products(tile, batch["rows"], batch["columns"])
    bands = tile.reshape(-1, _BAND_CELLS)
    cells = [np.flatnonzero(band).astype(np.int32) for band in bands]
    yield pa.record_batch(
        {
            "first_item": key[0].as_py() * BLOCK_ITEMS
            + BAND_ROWS * np.arange(len(bands)),
            "first_partner": np.full(len(bands), key[1].as_py() * BLOCK_ITEMS),
            "cells": pa.array(cells, pa.list_(pa.int32())),
            "counts": pa.array(
                [band[indices] for band, indices in zip(bands, cells)],
                pa.list_(pa.int64()),
            ),
        }
    )


def _add_outer_products(
    tile: np.ndarray, rows: pa.ListArray, columns: pa.ListArray
) -> None:
    """Increment `tile` in place at each owner's (row, column) pairs, in chunks to bound memory use."""
    heights = rows.value_lengths().to_numpy()
    widths = columns.value_lengths().to_numpy().astype(np.int64)
    row_indices = rows.flatten().to_numpy()
    column_indices = columns.flatten().to_numpy()
    # A stripe is one row of an owner's outer product and spans all of that owner's columns.
    stripe_widths = np.repeat(widths, heights)
    stripe_starts = np.repeat(np.cumsum(widths) - widths, heights)
    chunk_ends = (
        np.flatnonzero(np.diff(np.cumsum(stripe_widths) // _CELLS_PER_CHUNK)) + 1
    )
    for stripes in np.split(np.arange(len(row_indices)), chunk_ends):
        width = stripe_widths[stripes]
        positions = np.arange(width.sum()) + np.repeat(
            stripe_starts[stripes] - np.cumsum(width) + width, width
        )
        np.add.at(
            tile,
            np.repeat(row_indices[stripes] * BLOCK_ITEMS, width)
            + column_indices[positions],
            1,
        )


def _sum_band(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    band = np.zeros(_BAND_CELLS, np.int64)
    for batch in batches:
        np.add.at(
            band,
            batch["cells"].flatten().to_numpy(),
            batch["counts"].flatten().to_numpy(),
        )
    return band.reshape(BAND_ROWS, BLOCK_ITEMS)


def _select_top_partners(
    first_item: int, first_partner: int, band: np.ndarray, top_k: int, min_shared: int
) -> pa.RecordBatch:
    items = first_item + np.arange(BAND_ROWS)
    partners = first_partner + np.arange(BLOCK_ITEMS)
    band[items[:, None] == partners] = 0
    top_indices = np.argsort(-band, axis=1, kind="stable")[:, :top_k]
    shared_counts = np.take_along_axis(band, top_indices, axis=1)
    rows, ranks = np.nonzero(shared_counts >= max(1, min_shared))
    return pa.record_batch(
        {
            "item": items[rows],
            "partner": partners[top_indices[rows, ranks]],
            "shared": shared_counts[rows, ranks],
        }
    )
