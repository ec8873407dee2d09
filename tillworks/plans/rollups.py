"""Revenue rollups per customer or product."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    expr,
    pmod,
    xxhash64,
)

from tillworks.functions.numbers import (
    exact_sum,
    null_to_zero,
    safe_divide,
    value_count,
)
from tillworks.operators.dedupe import sum_per_key
from tillworks.operators.joins import lookup, materialize_join_side
from tillworks.operators.ranking import top_rows
from tillworks.plans.sales import (
    buyer_count,
    deduplicate_source,
    aggregate_matched_sales,
)
from tillworks.sources.schemas import FILE_ROW

MEASURES = [
    "txn_count",
    "revenue_total",
    "revenue_mean",
    "quantity_total",
    "rating_mean",
]


def _partial_aggregates() -> list[Column]:
    """Return the aggregates the measures derive from. They are additive, so partial results can be summed."""
    return [
        count("*").alias("txn_count"),
        exact_sum("total_amount").alias("amount_sum"),
        value_count("total_amount").alias("amount_count"),
        F.sum("quantity").alias("quantity_total"),
        exact_sum("rating").alias("rating_sum"),
        value_count("rating").alias("rating_count"),
    ]


def _measure_columns() -> list[Column | str]:
    return [
        "txn_count",
        col("amount_sum").cast("double").alias("revenue_total"),
        safe_divide("amount_sum", "amount_count").alias("revenue_mean"),
        "quantity_total",
        safe_divide("rating_sum", "rating_count").alias("rating_mean"),
    ]


def rollup(sales: DataFrame, key: str = "customer_id") -> DataFrame:
    """Compute the five measures per key. A measure with no input values is null."""
    return (
        sales.groupBy(key).agg(*_partial_aggregates()).select(key, *_measure_columns())
    )


def customer_rollup(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the per-customer rollup of orders that match a known customer and product."""
    return aggregate_matched_sales(
        orders, customers, products, *_partial_aggregates()
    ).select("customer_id", *_measure_columns())


def compute_service_rollup(orders: DataFrame) -> DataFrame:
    """Compute the per-customer rollup of all orders, filling null measures with 0."""
    return rollup(orders).fillna(0, MEASURES)


def preview_rollup(rollup_df: DataFrame, rows: int) -> DataFrame:
    return top_rows(rollup_df, [asc_nulls_last("customer_id")], rows, "row_no")


def compute_product_rollup(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the measures and buyer count for every catalogue product, including those with no sales."""
    sums = orders.groupBy("product_id").agg(
        buyer_count().alias("buyer_count"), *_partial_aggregates()
    )
    product_measures = sums.select("product_id", "buyer_count", *_measure_columns())
    product_dim = deduplicate_source(products, "product_id", "category", "brand")
    return product_dim.join(product_measures, "product_id", "left").fillna(
        0, ["buyer_count", "txn_count"]
    )


def compute_salted_rollup(orders: DataFrame, num_buckets: int) -> DataFrame:
    """Roll up all orders per customer, salting skewed keys that hold more than 1 / `num_buckets` of the rows.

    Fewer than `num_buckets` keys can exceed that threshold, which bounds the broadcast size.
    """
    key_counts = materialize_join_side(
        orders.groupBy("customer_id").agg(count("*").alias("txn_count"))
    )
    bucket_size = max(
        1,
        -(-key_counts.agg(null_to_zero(F.sum("txn_count"))).first()[0] // num_buckets),
    )
    salt_count = expr(f"(txn_count + {bucket_size - 1}) div {bucket_size}").alias(
        "pieces"
    )
    skewed_keys = key_counts.select("customer_id", salt_count).where("pieces > 1")
    salted = lookup(
        orders, broadcast(skewed_keys), "customer_id", nulls_match=True
    ).withColumn("piece", null_to_zero(pmod(xxhash64(FILE_ROW), "pieces")))
    partial_sums = (
        salted.groupBy("customer_id", "piece").agg(*_partial_aggregates()).drop("piece")
    )
    return sum_per_key(partial_sums, ["customer_id"]).select(
        "customer_id", *_measure_columns(), salt_count
    )
