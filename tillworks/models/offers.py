"""Product recommendations using item-to-item collaborative filtering.

A product's score for a customer is the sum of its affinities to the products they have bought, plus a
small popularity bonus. Affinity measures co-purchases in excess of chance, so weak affinities shrink to
zero and the model stays sparse. Every catalogue product has a score, and the top-k is exact: products
with no affinity rank by popularity alone, so for a customer with n purchases and k offers, only the top
n + k bestsellers need to be considered among them.

Joining purchases to their neighbours would multiply the row count by hundreds. Scores are summed in
tiles instead: each pairs a shard of customers with a slice of the model and emits only its top-k rows
per customer.
"""

import sys
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from tillworks.functions.numbers import null_to_zero
from tillworks.operators.cooccurrence import find_top_partners
from tillworks.operators.joins import lookup, materialize_join_side
from tillworks.operators.ordering import number_rows
from tillworks.operators.ranking import top_per_group
from tillworks.session import compute_task_count

# Co-purchases must exceed the count expected under independence by this many standard deviations, plus one.
_SIGNIFICANCE_STDDEVS = 2
# Added to a product's buyer count to down-weight chance co-purchases in small samples.
_SHRINKAGE_BUYERS = 10
_POPULARITY_BONUS = 0.001
# Affinities are summed as fixed-point millionths so that the result is independent of row order.
_SCORE_SCALE = 1_000_000
_PURCHASES_PER_SHARD = 500_000
_AFFINITIES_PER_SLICE = 2_000_000
_VOTES_PER_STEP = 2**17
_OWNERS_PER_CHUNK = 64

# Pickle the tile functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def recommend_offers(
    purchases: DataFrame, products: DataFrame, top_k: int
) -> DataFrame:
    """Return the `top_k` highest-scoring unpurchased products for each customer in `purchases`."""
    items = materialize_join_side(_rank_by_popularity(purchases, products))
    item_count = items.count()
    interactions = lookup(purchases, items, "product_id").select(
        col("customer_id").alias("owner"), "item"
    )
    purchase_count, customer_count = purchases.agg(
        F.count("*"), count_distinct("customer_id")
    ).first()
    partners = find_top_partners(
        interactions, purchase_count, item_count, partners=item_count, min_shared=2
    )
    model = materialize_join_side(_compute_affinities(partners, items, customer_count))
    candidates = _generate_candidates(
        interactions, purchase_count, model, item_count, top_k
    )
    offers = top_per_group(
        candidates, ["owner"], [desc("score"), "item"], top_k, "offer_rank"
    )
    return lookup(offers, items, "item").select(
        col("owner").alias("customer_id"), "offer_rank", "product_id", "score"
    )


def _compute_affinities(
    partners: DataFrame, items: DataFrame, customers: int
) -> DataFrame:
    """Compute the `affinity` that buying an `item` contributes to the score of each `partner`."""
    pairs = lookup(
        lookup(partners, items, "item"),
        items.selectExpr("item AS partner", "buyers AS others"),
        "partner",
    )
    expected = col("buyers") * (col("others") / customers)
    excess = col("shared") - expected - _SIGNIFICANCE_STDDEVS * sqrt(expected) - 1
    affinity = floor(_SCORE_SCALE * excess / (col("buyers") + _SHRINKAGE_BUYERS))
    return pairs.where(excess > 0).select("item", "partner", affinity.alias("affinity"))


def _generate_candidates(
    interactions: DataFrame,
    purchase_count: int,
    model: DataFrame,
    item_count: int,
    top_k: int,
) -> DataFrame:
    """Return each `owner`'s top unpurchased items, with their `score`, for every catalogue slice.

    The shard count scales with purchases and the slice count with model size, which bounds the tile size.
    """
    shard_count = compute_task_count(
        interactions.sparkSession, purchase_count, _PURCHASES_PER_SHARD
    )
    slice_count = model.count() // _AFFINITIES_PER_SLICE + 1
    baskets = interactions.groupBy("owner").agg(collect_list("item").alias("items"))
    baskets = baskets.withColumn(
        "share", pmod(xxhash64("owner"), lit(shard_count)).cast("int")
    )
    vote = struct(expr(f"partner div {slice_count}").alias("place"), "affinity")
    by_slice = model.groupBy(
        "item", (col("partner") % slice_count).cast("int").alias("slice")
    )
    votes = by_slice.agg(collect_list(vote).alias("votes"))
    baskets, votes = (
        df.withColumn(name, explode(sequence(lit(0), lit(count - 1))))
        # An explicit partition count prevents AQE coalescing: the shuffle is small but scoring is expensive.
        .repartition(shard_count * slice_count, "share", "slice").groupBy(
            "share", "slice"
        )
        for df, name, count in (
            (baskets, "slice", slice_count),
            (votes, "share", shard_count),
        )
    )

    def score_tile(
        key: tuple[pa.Scalar, ...], tile_baskets: pa.Table, tile_votes: pa.Table
    ) -> pa.Table:
        return _score_top_items(
            np.arange(key[1].as_py(), item_count, slice_count),
            tile_baskets,
            tile_votes,
            top_k,
        )

    schema = f"owner {dict(interactions.dtypes)['owner']}, item long, score double"
    return baskets.cogroup(votes).applyInArrow(score_tile, schema)


def _score_top_items(
    slice_items: np.ndarray, baskets: pa.Table, model: pa.Table, top_k: int
) -> pa.Table:
    """Return the `top_k` unpurchased `slice_items` for each basket, summing affinities in bounded chunks."""
    model = model.sort_by("item")
    votes = model["votes"].combine_chunks()
    item_lists = baskets["items"].combine_chunks()
    positions, affinities = (column.to_numpy() for column in votes.flatten().flatten())
    purchased = item_lists.flatten().to_numpy()
    sizes = item_lists.value_lengths().to_numpy()
    bounds = item_lists.offsets.to_numpy()
    find_model_rows = partial(np.searchsorted, model["item"].to_numpy(), purchased)
    starts, ends = (
        votes.offsets.to_numpy()[find_model_rows(side)].astype(np.int64)
        for side in ("left", "right")
    )
    vote_offsets = np.append(0, np.cumsum(ends - starts))[bounds[:-1]]
    chunk_ids = (
        vote_offsets // _VOTES_PER_STEP + np.arange(len(sizes)) // _OWNERS_PER_CHUNK
    )
    chunk_bounds = (
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(sizes)]
        if len(slice_items)
        else []
    )
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for chunk_start, chunk_end in zip(chunk_bounds, chunk_bounds[1:]):
        chunk = slice(bounds[chunk_start], bounds[chunk_end])
        rows = np.arange(chunk_end - chunk_start)
        buyer_rows = np.repeat(rows, sizes[chunk_start:chunk_end])
        counts = ends[chunk] - starts[chunk]
        vote_indices = np.arange(counts.sum()) + np.repeat(
            ends[chunk] - np.cumsum(counts), counts
        )
        partner_positions = positions[vote_indices]
        # Allocate score columns only for bestsellers and items with an affinity, regardless of catalogue size.
        is_candidate = np.zeros(len(slice_items), bool)
        is_candidate[partner_positions] = is_candidate[
            : sizes[chunk_start:chunk_end].max() + top_k
        ] = True
        items = slice_items[is_candidate]
        column_index = np.empty(len(slice_items), np.int64)
        column_index[is_candidate] = np.arange(len(items))
        cells = (
            np.repeat(buyer_rows * len(items), counts) + column_index[partner_positions]
        )
        scores = (
            np.bincount(
                cells, affinities[vote_indices], len(rows) * len(items)
            ).reshape(len(rows), -1)
            / _SCORE_SCALE
        )
        scores += _POPULARITY_BONUS / (items + 1)
        columns = np.searchsorted(items, purchased[chunk])
        is_purchased = items.take(columns, mode="clip") == purchased[chunk]
        scores[buyer_rows[is_purchased], columns[is_purchased]] = -np.inf
        for _ in range(min(top_k, len(items))):
            top_columns = scores.argmax(axis=1)
            results.append(
                (chunk_start + rows, items[top_columns], scores[rows, top_columns])
            )
            scores[rows, top_columns] = -np.inf
    basket_rows, items, scores = map(np.concatenate, zip(*results))
    return pa.table(
        {"owner": baskets["owner"].take(basket_rows), "item": items, "score": scores}
    ).filter(scores > -np.inf)


def _rank_by_popularity(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Return every product with its `buyers` count and an `item` index in descending order of popularity."""
    catalogue = products.select("product_id").where("product_id IS NOT NULL").distinct()
    purchase_counts = catalogue.join(
        purchases.groupBy("product_id").count(), "product_id", "left"
    )
    buyer_counts = purchase_counts.select(
        "product_id", null_to_zero("count").alias("buyers")
    )
    return number_rows(buyer_counts, [], [desc("buyers"), "product_id"], "item")
