"""Jobs that train models on the sales data.

Jobs with a `cutoff` train only on orders before that date, leaving later orders as a holdout set for
evaluation. Set it to tomorrow to train on all orders.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillworks.models import forecast, offers, ratings, repeat_purchase, segments
from tillworks.plans.cross_sell import get_distinct_purchases
from tillworks.plans.sales import get_dated_orders
from tillworks.sources.schemas import PRODUCTS
from tillworks.sources.tables import read_orders, read_table

HOLDOUT_QUARTER_START = date(2025, 10, 1)
HOLDOUT_WEEKS_START = date(2025, 12, 4)


def customer_segments(spark: SparkSession, source: str, *, count: int = 5) -> DataFrame:
    """Segment customers by recency, order frequency and revenue (RFM) to target offers."""
    return segments.assign_segments(
        segments.build_customer_profiles(read_orders(spark, source)), count
    )


def repeat_purchase_model(
    spark: SparkSession,
    source: str,
    *,
    cutoff: date = HOLDOUT_QUARTER_START,
    horizon_days: int = 92
) -> DataFrame:
    """Predict each customer's repeat purchase probability within `horizon_days` to target retention offers."""
    return repeat_purchase.predict_repeat_probabilities(
        read_orders(spark, source), cutoff, horizon_days
    )


def cross_sell_recommendations(
    spark: SparkSession,
    source: str,
    *,
    cutoff: date = HOLDOUT_QUARTER_START,
    count: int = 5
) -> DataFrame:
    """Recommend the products each customer is most likely to buy and has not yet purchased."""
    products = read_table(spark, source, PRODUCTS)
    history = get_dated_orders(read_orders(spark, source)).where(
        col("order_date") < cutoff
    )
    return offers.recommend_offers(
        get_distinct_purchases(history, products), products, count
    )


def rating_model(
    spark: SparkSession, source: str, *, cutoff: date = HOLDOUT_QUARTER_START
) -> DataFrame:
    """Predict a rating for every order, including unrated orders."""
    return ratings.predict_ratings(read_orders(spark, source), cutoff)


def daily_revenue_forecast(
    spark: SparkSession,
    source: str,
    *,
    cutoff: date = HOLDOUT_WEEKS_START,
    days: int = 28
) -> DataFrame:
    """Forecast daily orders and revenue, alongside actuals where available."""
    return forecast.forecast_daily_sales(read_orders(spark, source), cutoff, days)
