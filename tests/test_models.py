"""Test that models beat their baselines on holdout orders, avoid data leakage and are deterministic."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from tests import shop
from tests.expected import connect_duckdb
from tillworks.jobs import predictions

CUTOFF = predictions.HOLDOUT_QUARTER_START.isoformat()


def load_dated_orders(source):
    query = r"""SELECT * FROM shop_orders
                WHERE try_cast(regexp_extract(order_date, '^\d{4}-\d\d-\d\d$') AS DATE) IS NOT NULL"""
    return connect_duckdb(source).sql(query).df()


def to_pandas(df):
    return pd.DataFrame(df.collect(), columns=df.columns)


def test_segments_are_compact_and_assign_customers_to_nearest_centroid(
    spark, large_shop
):
    customers = to_pandas(predictions.customer_segments(spark, large_shop))
    features = np.c_[
        np.log1p(customers.order_count),
        np.log1p(customers.revenue.clip(0)),
        customers.recency_days,
    ]
    scaled_features = (features - features.mean(0)) / features.std(0)
    segments = customers.segment.to_numpy()
    centroids = np.array(
        [scaled_features[segments == segment].mean(0) for segment in range(5)]
    )

    assert (
        ((scaled_features[:, None] - centroids) ** 2).sum(2).argmin(1) == segments
    ).mean() >= 0.99
    assert ((scaled_features - centroids[segments]) ** 2).sum() <= 0.35 * (
        scaled_features**2
    ).sum()
    assert list(centroids[:, 1]) == sorted(centroids[:, 1])
    orders = load_dated_orders(large_shop).query(
        "customer_id.notna() and customer_id != ''"
    )
    assert dict(zip(customers.customer_id, customers.order_count)) == Counter(
        orders.customer_id
    )


def test_repeat_purchase_model_meets_auc_and_calibration_thresholds(spark, large_shop):
    customers = to_pandas(predictions.repeat_purchase_model(spark, large_shop))
    positives = customers.bought_again.sum()
    negatives = (~customers.bought_again).sum()
    positive_rank_sum = customers.probability.rank()[customers.bought_again].sum()

    assert (positive_rank_sum - positives * (positives + 1) / 2) / (
        positives * negatives
    ) >= 0.75
    assert abs(customers.probability.mean() - customers.bought_again.mean()) <= 0.1


def test_rating_model_beats_mean_baseline(spark, large_shop):
    orders = to_pandas(predictions.rating_model(spark, large_shop))
    train_mean = (
        load_dated_orders(large_shop).query("order_date < @CUTOFF").rating.mean()
    )
    rated = orders.dropna()

    assert orders.predicted_rating.between(1, 5).all()
    assert np.linalg.norm(
        rated.rating - rated.predicted_rating
    ) <= 0.9 * np.linalg.norm(rated.rating - train_mean)


def test_forecast_meets_mae_thresholds_relative_to_four_week_mean(spark, large_shop):
    daily_df = to_pandas(predictions.daily_revenue_forecast(spark, large_shop))
    recent_orders = load_dated_orders(large_shop).query(
        "'2025-11-06' <= order_date < '2025-12-04'"
    )

    def relative_mae(actual, forecast, baseline):
        return (actual - forecast).abs().mean() / (actual - baseline).abs().mean()

    assert len(daily_df) == 28
    assert (
        relative_mae(
            daily_df.actual_orders, daily_df.forecast_orders, len(recent_orders) / 28
        )
        <= 0.8
    )
    assert (
        relative_mae(
            daily_df.actual_revenue,
            daily_df.forecast_revenue,
            recent_orders.total_amount.sum() / 28,
        )
        <= 1.1
    )


def get_offers_and_purchases(spark, source):
    """Validate each customer's offers and return them with the purchases before and after the cutoff."""
    catalogue = {
        product
        for (product,) in connect_duckdb(source)
        .sql("SELECT product_id FROM shop_products")
        .fetchall()
    }
    catalogue.discard(None)
    history = defaultdict(set)
    holdout = defaultdict(set)
    offers = defaultdict(list)
    for order in load_dated_orders(source).itertuples():
        if order.customer_id and order.product_id in catalogue:
            (history if order.order_date < CUTOFF else holdout)[order.customer_id].add(
                order.product_id
            )
    for row in sorted(predictions.cross_sell_recommendations(spark, source).collect()):
        offers[row.customer_id].append(row)
    assert offers.keys() == {
        customer for customer, purchased in history.items() if purchased != catalogue
    }
    for customer, rows in offers.items():
        candidates = catalogue - history[customer]
        assert [row.offer_rank for row in rows] == list(
            range(1, min(5, len(candidates)) + 1)
        )
        assert len({row.product_id for row in rows} & candidates) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
    return (
        {
            customer: [row.product_id for row in rows]
            for customer, rows in offers.items()
        },
        history,
        holdout,
    )


def test_offer_hit_rate_beats_bestseller_baseline(spark, large_shop):
    offers, history, holdout = get_offers_and_purchases(spark, large_shop)
    bestsellers = [
        product
        for product, _ in Counter(
            p for basket in history.values() for p in basket
        ).most_common()
    ]
    new_purchases = {
        customer: holdout[customer] - history[customer]
        for customer in offers
        if customer in holdout
    }

    hits = sum(
        not products.isdisjoint(offers[customer])
        for customer, products in new_purchases.items()
    )
    baseline = {
        customer: [p for p in bestsellers if p not in history[customer]][:5]
        for customer in new_purchases
    }
    assert hits >= 1.5 * sum(
        not products.isdisjoint(baseline[customer])
        for customer, products in new_purchases.items()
    )


def test_returns_fewer_offers_only_when_candidates_are_exhausted(spark, odd_shop):
    offers, _, _ = get_offers_and_purchases(spark, odd_shop)
    assert min(map(len, offers.values())) < 5


@pytest.mark.parametrize(
    "job, cutoff, outcomes",
    [
        (predictions.repeat_purchase_model, CUTOFF, ["bought_again"]),
        (predictions.cross_sell_recommendations, CUTOFF, []),
        (
            predictions.daily_revenue_forecast,
            "2025-12-04",
            ["actual_orders", "actual_revenue"],
        ),
        (predictions.customer_segments, "2026-01-01", []),
    ],
)
def test_predictions_are_unchanged_without_holdout_orders(
    spark, odd_shop, tmp_path, job, cutoff, outcomes
):
    tables = shop.generate_dirty_tables()
    history = [
        order
        for order in reversed(tables["shop_orders"])
        if (order["order_date"] or "") < cutoff
    ]
    source = shop.write_tables(
        tmp_path, shop_orders=history, shop_products=tables["shop_products"]
    )
    actual, expected = (
        sorted(job(spark, path).drop(*outcomes).collect())
        for path in (source, odd_shop)
    )
    assert actual == expected


def test_holdout_ratings_do_not_leak_into_rating_model(spark, odd_shop, tmp_path):
    orders = shop.generate_dirty_tables()["shop_orders"]
    perturbed_orders = [
        {**order, "rating": 1.0} if (order["order_date"] or "") >= CUTOFF else order
        for order in orders
    ]
    original, perturbed = (
        sorted(predictions.rating_model(spark, source).drop("rating").collect())
        for source in (
            odd_shop,
            shop.write_tables(tmp_path, shop_orders=perturbed_orders),
        )
    )
    assert original == perturbed and all(
        1 <= row.predicted_rating <= 5 for row in original
    )


@pytest.mark.parametrize("days", [[], ["2025-09-30"], ["2024-01-01"], ["2025-10-02"]])
def test_models_handle_zero_or_one_order(spark, tmp_path, days):
    orders = [
        {"order_id": "O1", "customer_id": "C1", "product_id": "P1", "order_date": day}
        for day in days
    ]
    source = shop.write_tables(
        tmp_path,
        shop_orders=orders,
        shop_products=[{"product_id": "P1"}, {"product_id": "P2"}],
    )
    n_train = sum(day < CUTOFF for day in days)

    assert [
        row.segment for row in predictions.customer_segments(spark, source).collect()
    ] == [0] * len(days)
    assert (
        predictions.repeat_purchase_model(spark, source)
        .where("probability BETWEEN 0 AND 1")
        .count()
        == n_train
    )
    assert [
        row.product_id
        for row in predictions.cross_sell_recommendations(spark, source).collect()
    ] == ["P2"] * n_train
    assert (
        predictions.rating_model(spark, source).where("predicted_rating = 3").count()
        == len(days) - n_train
    )
    assert (
        predictions.daily_revenue_forecast(spark, source)
        .where("forecast_revenue = 0")
        .count()
        == 28
    )
