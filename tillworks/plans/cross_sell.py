"""Cross-sell analysis of products bought by the same customers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from tillworks.functions.text import is_non_empty
from tillworks.operators.cooccurrence import find_top_partners
from tillworks.operators.joins import semi_join, lookup, materialize_join_side
from tillworks.operators.ordering import number_rows
from tillworks.storage import materialize


def get_distinct_purchases(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Materialize the distinct (customer, product) pairs with a non-empty customer id and a known product."""
    purchases = orders.where(is_non_empty("customer_id")).select(
        "customer_id", "product_id"
    )
    return materialize(semi_join(purchases, products, "product_id").distinct())


def find_product_partners(
    purchases: DataFrame, max_partners: int, min_shared_buyers: int
) -> DataFrame:
    """Return each product's top partners by shared buyer count, with confidence and lift."""
    buyer_counts = purchases.groupBy("product_id").agg(count("*").alias("buyers"))
    items = materialize_join_side(number_rows(buyer_counts, [], ["product_id"], "item"))
    holdings = lookup(purchases, items, "product_id").select(
        col("customer_id").alias("owner"), "item"
    )
    top_pairs = find_top_partners(
        holdings, purchases.count(), items.count(), max_partners, min_shared_buyers
    )
    enriched = lookup(
        lookup(top_pairs, items, "item"),
        items.toDF("partner_id", "partner_buyers", "partner"),
        "partner",
    )
    confidence = col("shared") / col("buyers")
    customer_count = purchases.agg(count_distinct("customer_id")).scalar()
    return enriched.select(
        "product_id",
        "partner_rank",
        "partner_id",
        col("shared").alias("shared_buyers"),
        confidence.alias("confidence"),
        (confidence * customer_count / col("partner_buyers")).alias("lift"),
    )
