"""Customer purchase behavior analytics for marketing campaigns."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.plans import cross_sell, customers, dashboard, sketches
from tillworks.policy import HIGH_VALUE_THRESHOLD
from tillworks.sources.schemas import CUSTOMERS, PRODUCTS
from tillworks.sources.tables import read_orders, read_table


def customer_opportunities(
    spark: SparkSession, source: str, *, count: int = 25
) -> DataFrame:
    """List the top customers by revenue, each with a suggested action."""
    return dashboard.find_top_opportunities(read_orders(spark, source), count)


def customer_actions(spark: SparkSession, source: str) -> DataFrame:
    """Suggest a loyalty, cross-sell or retention offer for every customer."""
    return dashboard.suggest_actions(read_orders(spark, source))


def customer_spend_window(spark: SparkSession, source: str) -> DataFrame:
    """Compute rolling 30-day and cumulative spend per customer and order date."""
    return customers.compute_rolling_spend(read_orders(spark, source))


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly customer retention for each first-order cohort."""
    return customers.compute_cohorts(read_orders(spark, source))


def approx_active_customers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct buyers per month and state, with subtotals and a grand total."""
    return sketches.estimate_active_customers(read_orders(spark, source))


def high_value_follow_up(
    spark: SparkSession, source: str, *, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """For each high-value order, report when the customer next ordered and their spend within 30 days."""
    return customers.compute_follow_ups(read_orders(spark, source), threshold)


def cross_sell_pairs(
    spark: SparkSession, source: str, *, partners: int = 5, min_shared_buyers: int = 2
) -> DataFrame:
    """Find the top co-purchased products for each product, with confidence and lift."""
    purchases = cross_sell.get_distinct_purchases(
        read_orders(spark, source), read_table(spark, source, PRODUCTS)
    )
    return cross_sell.find_product_partners(purchases, partners, min_shared_buyers)


def linked_customer_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Cluster accounts transitively linked by a shared email or phone to report revenue per person."""
    return customers.cluster_linked_accounts(
        read_table(spark, source, CUSTOMERS), read_orders(spark, source)
    )
