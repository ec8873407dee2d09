"""Predict an order's rating as the global mean plus delivery, product and customer effects.

Each effect is the mean residual after the preceding effects, shrunk towards 0 for groups with few
ratings (the baseline predictor of Koren, "Factor in the Neighbors", 2010). Fitting takes one
aggregation per effect, so the model scales to one parameter per customer.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    greatest,
    isnotnull,
    least,
    lit,
)

from tillworks.functions.dates import parse_day
from tillworks.functions.numbers import (
    exact_sum,
    nan_to_null,
    null_to_zero,
    safe_divide,
    value_count,
)
from tillworks.operators.joins import lookup
from tillworks.plans.sales import get_dated_orders, deduplicate_source
from tillworks.storage import materialize

LOWEST_RATING, HIGHEST_RATING = 1.0, 5.0

# Maps each effect's grouping keys to its prior weight: the rating count at which the effect is shrunk by half.
_EFFECT_REGULARIZATION = {
    ("order_status", "delivery_days"): 10,
    ("product_id",): 2,
    ("customer_id",): 3,
}
_NOT_DELIVERED = -1


def predict_ratings(orders: DataFrame, cutoff: date) -> DataFrame:
    """Train on rated orders before `cutoff` and predict ratings for all orders on or after it."""
    features = materialize(_build_features(orders))
    is_train = col("order_date") < cutoff
    mean = (
        features.where(is_train)
        .agg(safe_divide(exact_sum("rating"), value_count("rating")))
        .first()[0]
    )
    estimates = features.withColumn(
        "estimate", lit((LOWEST_RATING + HIGHEST_RATING) / 2 if mean is None else mean)
    )
    for keys, prior_weight in _EFFECT_REGULARIZATION.items():
        residual = col("rating") - col("estimate")
        effect = safe_divide(
            exact_sum(residual), value_count(residual) + prior_weight
        ).alias("effect")
        effects = materialize(
            estimates.where(is_train & isnotnull("rating")).groupBy(*keys).agg(effect)
        )
        adjusted = lookup(estimates, effects, keys).withColumn(
            "estimate", col("estimate") + null_to_zero("effect")
        )
        estimates = adjusted.drop("effect")
    clipped_rating = least(
        greatest("estimate", lit(LOWEST_RATING)), lit(HIGHEST_RATING)
    )
    return estimates.where(~is_train).select(
        "order_id", "rating", clipped_rating.alias("predicted_rating")
    )


def _build_features(orders: DataFrame) -> DataFrame:
    passthrough_cols = ("order_date", "customer_id", "product_id", "order_status")
    deduped = get_dated_orders(
        deduplicate_source(
            orders, "order_id", *passthrough_cols, "delivery_date", "rating"
        )
    )
    delivery_days = coalesce(
        datediff(parse_day("delivery_date"), "order_date"), lit(_NOT_DELIVERED)
    )
    return deduped.select(
        "order_id",
        *passthrough_cols,
        delivery_days.alias("delivery_days"),
        nan_to_null("rating").alias("rating")
    )
