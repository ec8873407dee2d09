"""Revenue by customer, product, payment mechanism and time, from the sales file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from tillworks.errors import ValidationError
from tillworks.plans import (
    baseline,
    dashboard,
    reconciliation,
    rollups,
    sales,
    sketches,
    trends,
)
from tillworks.policy import HIGH_VALUE_THRESHOLD
from tillworks.session import run_concurrently
from tillworks.sinks.files import Outputs
from tillworks.sources.schemas import PRODUCTS
from tillworks.sources.tables import read_orders, read_shop_tables, read_table
from tillworks.storage import materialize


def customer_revenue(
    spark: SparkSession, source: str, output: str | None = None, *, partitions: int = 4
) -> DataFrame:
    """Compute, validate and write the per-customer rollup of sales with a matching customer and product.

    The rollup is compared with a baseline computed independently in plain SQL; `validation_report.json`
    records the result and the row counts before and after the joins. The rollup is written only if it
    passes, to `customer_revenue.parquet` and `batch_customer_revenue.csv`. It is sorted by customer
    and range-partitioned into `partitions` partitions.
    """
    out = Outputs(spark, output)
    shop_tables = read_shop_tables(spark, source)
    rollup, baseline_totals = run_concurrently(
        spark,
        lambda: materialize(rollups.customer_rollup(*shop_tables)),
        lambda: materialize(baseline.customer_accounts(*shop_tables)),
    )
    validation = reconciliation.validate_batch_rollup(
        reconciliation.union_rollups(
            batch=rollup, baseline=baseline.rollup(baseline_totals)
        )
    )
    join_counts = (
        baseline.count_joined_orders(baseline_totals).select(struct("*")).scalar()
    )
    (report,) = out.report(
        "validation_report", validation.withColumn("joins", join_counts)
    ).collect()
    if report.result != "PASS":
        raise ValidationError(
            f"The rollup differs from its baseline: {report.asDict(recursive=True)}"
        )
    sorted_rollup = rollup.repartitionByRange(
        partitions, "customer_id"
    ).sortWithinPartitions("customer_id")
    stored_rollup, _ = run_concurrently(
        spark,
        lambda: out.parquet("customer_revenue", sorted_rollup),
        lambda: out.csv("batch_customer_revenue", sorted_rollup),
    )
    return stored_rollup


def product_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate sales per product, with buyer count and category, including unsold products."""
    return rollups.compute_product_rollup(
        read_orders(spark, source), read_table(spark, source, PRODUCTS)
    )


def sales_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Compute sales KPIs: revenue, orders, average order value, customers and the top payment mechanism."""
    return dashboard.compute_kpis(read_orders(spark, source))


def payment_mechanism_share(spark: SparkSession, source: str) -> DataFrame:
    """Compute order count, revenue, revenue share and average order value per payment mechanism."""
    return dashboard.compute_mechanism_share(read_orders(spark, source))


def revenue_subtotals(spark: SparkSession, source: str) -> DataFrame:
    """Compute revenue by state, category and payment mechanism, with all subtotals for drill-down."""
    return dashboard.compute_subtotals(
        read_orders(spark, source), read_table(spark, source, PRODUCTS)
    )


def high_value_orders(
    spark: SparkSession, source: str, *, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """List the high-value orders in the sales file, to verify or backfill streaming alerts."""
    return sales.get_high_value_orders(read_orders(spark, source), threshold)


def approx_amount_quantiles(
    spark: SparkSession, source: str, *, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate order amount percentiles per payment mechanism and overall, to tune the alert threshold."""
    return sketches.estimate_amount_quantiles(read_orders(spark, source), percentiles)


def daily_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Compute revenue, orders and buyers for every calendar day, including days with no sales."""
    return trends.compute_daily_totals(read_orders(spark, source))


def monthly_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Compute revenue and orders per month, with growth and the running total."""
    return trends.compute_monthly_totals(read_orders(spark, source))


def category_trend(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly revenue, revenue share and growth for each category."""
    return trends.compute_monthly_category_totals(
        read_orders(spark, source), read_table(spark, source, PRODUCTS)
    )


def top_products_by_month(
    spark: SparkSession, source: str, *, products: int = 10
) -> DataFrame:
    """List each month's top products by revenue, with their rank in the previous month."""
    return trends.rank_monthly_top_products(
        read_orders(spark, source), read_table(spark, source, PRODUCTS), products
    )
