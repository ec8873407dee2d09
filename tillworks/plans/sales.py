"""Shared views of the source files for downstream analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct

from tillworks.functions.dates import month_start, parse_day
from tillworks.functions.identifiers import sale_event_id
from tillworks.functions.numbers import exact_sum_or_zero, finite_or_null
from tillworks.functions.text import first_non_empty, is_non_empty, label
from tillworks.operators.dedupe import first_per_key
from tillworks.operators.joins import semi_join, lookup
from tillworks.operators.projection import with_column_computed_once
from tillworks.policy import DEFAULT_TIER
from tillworks.sources.schemas import FILE_ROW


def deduplicate_source(
    df: DataFrame, key: str, *columns: str, **aggregates: Column
) -> DataFrame:
    """Keep the first row in file order per non-null `key`, with `columns` or all columns if none are given."""
    projected = df.select(key, FILE_ROW, *columns) if columns else df
    return first_per_key(
        projected.where(col(key).isNotNull()), [key], [FILE_ROW], **aggregates
    ).drop(FILE_ROW)


def get_matched_sales(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return orders that match a known customer and product. Duplicate dimension ids never cause fan-out."""
    return semi_join(
        semi_join(orders, products, "product_id"), customers, "customer_id"
    )


def aggregate_matched_sales(
    orders: DataFrame, customers: DataFrame, products: DataFrame, *aggregates: Column
) -> DataFrame:
    """Aggregate the orders that `get_matched_sales` would return, per customer.

    The customer join runs after the aggregation, when even a skewed key is a single row and the
    data is already partitioned by the join key.
    """
    per_customer = (
        semi_join(orders, products, "product_id")
        .groupBy("customer_id")
        .agg(*aggregates)
    )
    return per_customer.join(customers.select("customer_id").distinct(), "customer_id")


def get_dated_orders(orders: DataFrame) -> DataFrame:
    """Parse `order_date`, drop orders without a valid date and add `order_month`."""
    dated = with_column_computed_once(
        orders, "order_date", parse_day("order_date")
    ).where("order_date IS NOT NULL")
    return dated.withColumn("order_month", month_start("order_date"))


def get_customer_orders(orders: DataFrame) -> DataFrame:
    """Return orders with a valid date and a non-empty `customer_id`."""
    return get_dated_orders(orders.where(is_non_empty("customer_id")))


def get_high_value_orders(orders: DataFrame, threshold: float) -> DataFrame:
    """Deduplicate orders, keep those with an amount of at least `threshold` and add their sale `event_id`."""
    deduplicated = deduplicate_source(
        orders, "order_id", "customer_id", "order_date", "total_amount"
    )
    high_value = deduplicated.where(finite_or_null("total_amount") >= threshold)
    return high_value.select(sale_event_id("order_id").alias("event_id"), "*")


def with_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product's `category`, defaulting to `Unknown` for a blank category or an unmatched product."""
    categories = deduplicate_source(products, "product_id", "category")
    return lookup(sales, categories, "product_id").withColumn(
        "category", label("category")
    )


def get_customer_tiers(customers: DataFrame) -> DataFrame:
    """Return each customer's `tier`, using `DEFAULT_TIER` where it is blank."""
    deduplicated = deduplicate_source(customers, "customer_id", "customer_tier")
    return deduplicated.select(
        "customer_id", label("customer_tier", default=DEFAULT_TIER).alias("tier")
    )


def order_totals() -> list[Column]:
    """Return aggregate expressions for `order_count` and the exact `revenue`."""
    return [
        count("*").alias("order_count"),
        exact_sum_or_zero("total_amount").alias("revenue"),
    ]


def buyer_count() -> Column:
    """Return an aggregate expression for the exact distinct count of non-null, non-empty customer ids."""
    return count_distinct(first_non_empty("customer_id"))
