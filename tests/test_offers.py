"""Test recommended offers against brute-force scoring of every customer-product pair."""

import random

import numpy as np
import pyarrow as pa

from tests.expected import assert_same_rows
from tillworks.models import offers


def brute_force(baskets, products):
    purchase_matrix = np.array(
        [[product in basket for product in products] for basket in baskets.values()],
        np.int64,
    )
    popularity_order = np.argsort(-purchase_matrix.sum(axis=0), kind="stable")
    purchase_matrix = purchase_matrix[:, popularity_order]
    buyer_counts = purchase_matrix.sum(axis=0)
    cooccurrences = purchase_matrix.T @ purchase_matrix
    expected_counts = buyer_counts[:, None] * (buyer_counts / len(baskets))
    excess_counts = cooccurrences - expected_counts - 2 * np.sqrt(expected_counts) - 1
    affinities = np.floor(1e6 * excess_counts / (buyer_counts[:, None] + 10)) * (
        excess_counts > 0
    )
    scores = purchase_matrix @ affinities / 1e6 + 0.001 / (np.arange(len(products)) + 1)
    for customer, purchased, customer_scores in zip(baskets, purchase_matrix, scores):
        top_items = [
            item
            for item in np.argsort(-customer_scores, kind="stable")
            if not purchased[item]
        ][:5]
        for rank, item in enumerate(top_items, 1):
            yield customer, rank, products[popularity_order[item]], float(
                customer_scores[item]
            )


def test_tiled_scoring_matches_brute_force(spark, monkeypatch):
    rng = random.Random(0)
    products = [f"P{number:02}" for number in range(70)]
    baskets = {
        f"C{n}": rng.sample(products[n % 6 : 60 : 6], rng.randint(1, 8))
        for n in range(200)
    }
    baskets |= {"nearly all": products[2:], "all": products, "loner": products[-1:]}
    rows = [
        {"customer_id": name, "product_id": product}
        for name, basket in baskets.items()
        for product in basket
    ]
    purchases, catalogue = map(
        spark.createDataFrame,
        (pa.Table.from_pylist(rows), pa.table({"product_id": products})),
    )
    monkeypatch.setattr(offers, "_AFFINITIES_PER_SLICE", 200)
    monkeypatch.setattr(offers, "_VOTES_PER_STEP", 50)

    assert_same_rows(
        offers.recommend_offers(purchases, catalogue, 5).collect(),
        brute_force(baskets, products),
    )
