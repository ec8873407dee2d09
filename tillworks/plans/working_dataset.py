"""The denormalized working dataset: orders joined to the customer and product dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from tillworks.functions.dates import is_malformed_date, parse_day
from tillworks.functions.numbers import replace_nans_with_null
from tillworks.operators.joins import lookup
from tillworks.plans.quality import repeated_ids
from tillworks.plans.sales import deduplicate_source
from tillworks.sources.schemas import CUSTOMERS, FILE_ROW, PRODUCTS

DATE_COLUMNS = ("order_date", "delivery_date", "date_of_birth", "registration_date")

# These customer columns are prefixed to distinguish them from order columns.
_MASTER_COLUMNS = ("age", "age_group", "city", "state", "total_orders", "total_spent")


def usable_sales(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return joined, typed orders that match a known customer and product and have no malformed dates."""
    valid = (
        _with_rejection_reason(orders, customers, products)
        .where("reason IS NULL")
        .drop(FILE_ROW, "reason")
    )
    return replace_nans_with_null(valid).withColumns(
        {name: parse_day(name) for name in DATE_COLUMNS}
    )


def get_rejected_sales(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return orders that fail validation, with their original values and the first rejection `reason`."""
    return (
        _with_rejection_reason(orders, customers, products)
        .where("reason IS NOT NULL")
        .select("reason", *orders.columns)
    )


def _with_rejection_reason(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    customer_dim = deduplicate_source(customers, "customer_id").withColumnsRenamed(
        {name: f"customer_master_{name}" for name in _MASTER_COLUMNS}
    )
    product_dim = deduplicate_source(products, "product_id")
    joined = lookup(
        orders, customer_dim.withColumn("has_customer", lit(True)), "customer_id"
    )
    joined = lookup(
        joined, product_dim.withColumn("has_product", lit(True)), "product_id"
    )
    reason = coalesce(
        when(isnull("has_customer"), "unknown_customer"),
        when(isnull("has_product"), "unknown_product"),
        *(when(is_malformed_date(name), f"bad_{name}") for name in DATE_COLUMNS),
    )
    return joined.withColumn("reason", reason).drop("has_customer", "has_product")


def count_remaining_rows(valid: DataFrame, rejected: DataFrame) -> DataFrame:
    """Count the orders remaining after each join and after date validation."""
    reasons = rejected.select("reason").union(valid.select(lit(None)))
    return reasons.selectExpr(
        "count(*) AS rows_before_join",
        "count(*) - count_if(reason = 'unknown_customer') AS rows_after_customer_join",
        "count(*) - count_if(reason IN ('unknown_customer', 'unknown_product')) AS rows_after_product_join",
        "count(*) - count(reason) AS rows_accepted",
        "count(reason) AS rows_quarantined",
    )


def find_duplicate_dimension_ids(
    customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return duplicate customer and product ids, which violate the many-to-one relationship from orders."""
    customer_duplicates, product_duplicates = (
        repeated_ids(df, table).select(
            lit(table.name).alias("table_name"),
            col(table.key).alias("key_value"),
            "row_count",
        )
        for df, table in ((customers, CUSTOMERS), (products, PRODUCTS))
    )
    return customer_duplicates.union(product_duplicates)
