"""Repeat purchase propensity, using logistic regression on each customer's order history.

To avoid leakage from the prediction period, training is shifted back by one period: labels come from
the preceding period, and features from the history before that.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    lit,
    log1p,
    when,
)

from tillworks.models.training import fit_deterministically
from tillworks.plans.sales import get_customer_orders
from tillworks.storage import materialize

_RECENT_DAYS = (90, 365)
_DEFAULT_PROBABILITY = 0.5


def predict_repeat_probabilities(
    orders: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Predict the probability that each customer with orders before `cutoff` reorders in the next `horizon_days`."""
    horizon = timedelta(horizon_days)
    orders_by_customer = get_customer_orders(orders).groupBy("customer_id")
    customers = materialize(
        orders_by_customer.agg(
            count_if(col("order_date") < cutoff).alias("past_orders"),
            _has_order_between(cutoff, cutoff + horizon).alias("bought_again"),
            _history_features(cutoff).alias("history"),
            _has_order_between(cutoff - horizon, cutoff).cast("double").alias("label"),
            _history_features(cutoff - horizon).alias("earlier_history"),
        ).where("past_orders > 0")
    )
    output_cols = ["customer_id", "past_orders", "bought_again"]
    examples = customers.where("earlier_history IS NOT NULL").select(
        "customer_id",
        "label",
        array_to_vector(col("earlier_history")).alias("features"),
    )
    model = fit_deterministically(
        LogisticRegression(regParam=0.005, maxIter=50, tol=1e-5),
        examples,
        "customer_id",
    )
    if model is None:
        return customers.select(
            *output_cols, lit(_DEFAULT_PROBABILITY).alias("probability")
        )
    scored = model.transform(
        customers.withColumn("features", array_to_vector(col("history")))
    )
    # Round off floating-point noise that depends on task completion order.
    return scored.select(
        *output_cols,
        F.round(vector_to_array(col("probability"))[1], 6).alias("probability")
    )


def _has_order_between(start: date, end: date) -> Column:
    return bool_or((col("order_date") >= start) & (col("order_date") < end))


def _history_features(as_of_date: date) -> Column:
    """Aggregate a customer's frequency, recency and tenure from orders before `as_of_date`; null if there are none."""
    age = when(col("order_date") < as_of_date, datediff(lit(as_of_date), "order_date"))
    frequencies = [count(age), *(count_if(age <= days) for days in _RECENT_DAYS)]
    return when(
        count(age) > 0,
        array(*map(log1p, frequencies), F.min(age) / 365, log1p(F.max(age))),
    )
