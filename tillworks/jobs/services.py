"""Batch jobs that compute responses for the customer, transaction, revenue and charge services."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillworks.plans import charges, rollups, services
from tillworks.sinks.files import Outputs
from tillworks.sources.conform import conform_to_schema
from tillworks.sources.database import Database, is_database
from tillworks.sources.schemas import (
    CHARGE_REQUESTS,
    CUSTOMERS,
    LISTING_REQUESTS,
    LOOKUP_REQUESTS,
    ORDERS,
)
from tillworks.sources.tables import read_orders, read_table, scan_table
from tillworks.storage import materialize


def service_customer_revenue(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    customer_id: str | None = None,
    schema: str | None = None,
    in_database: bool = False,
    split_column: str | None = None,
    connections: int | None = None,
) -> DataFrame:
    """Compute the service's per-customer sales rollup from a database or folder, filling nulls with zero.

    Writes `service_customer_revenue.csv`, ordered by customer. With `customer_id`, only that
    customer's sales are read. The other options apply to database sources: `schema` contains the sales
    table, and `in_database` pushes the aggregation down. Otherwise, rows are read over `connections`
    parallel connections, range-partitioned on `split_column`.
    """
    if not is_database(source):
        rollup = rollups.compute_service_rollup(scan_table(spark, source, ORDERS))
    elif in_database:
        rollup = (
            Database(spark, source, schema)
            .customer_rollup()
            .fillna(0, rollups.MEASURES)
        )
    else:
        raw_orders = Database(spark, source, schema, split_column, connections).read(
            ORDERS
        )
        rollup = rollups.compute_service_rollup(conform_to_schema(raw_orders, ORDERS))
    rollup = materialize(
        rollup.where(col("customer_id") == customer_id) if customer_id else rollup
    )
    Outputs(spark, output).csv(
        "service_customer_revenue", rollup.orderBy("customer_id")
    )
    return rollup


def revenue_preview(spark: SparkSession, source: str, *, rows: int = 300) -> DataFrame:
    """Return the first rows of the service rollup, ordered by customer id."""
    return rollups.preview_rollup(
        rollups.compute_service_rollup(scan_table(spark, source, ORDERS)), rows
    )


def revenue_report_requests(spark: SparkSession, source: str) -> DataFrame:
    """Build a revenue report for each request, covering one customer or all customers."""
    return services.build_revenue_reports(
        read_table(spark, source, LISTING_REQUESTS), read_orders(spark, source)
    )


def list_transactions(spark: SparkSession, source: str) -> DataFrame:
    """List the first orders for each request, covering one customer or all customers."""
    return services.transaction_listings(
        read_table(spark, source, LISTING_REQUESTS), read_orders(spark, source)
    )


def batch_customer_lookup(spark: SparkSession, source: str) -> DataFrame:
    """Look up batches of customers in request order, flagging unknown ids instead of failing."""
    return services.look_up_customers(
        read_table(spark, source, LOOKUP_REQUESTS), read_table(spark, source, CUSTOMERS)
    )


def customer_entitlements(spark: SparkSession, source: str) -> DataFrame:
    """Look up the tier of each requested customer."""
    return services.look_up_entitlements(
        read_table(spark, source, LOOKUP_REQUESTS), read_table(spark, source, CUSTOMERS)
    )


def charge_ids(spark: SparkSession, source: str) -> DataFrame:
    """Assign each charge request an id derived from its idempotency key, so that retries get the same id."""
    return charges.assign_charge_ids(read_table(spark, source, CHARGE_REQUESTS))
