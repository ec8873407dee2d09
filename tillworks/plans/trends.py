"""Revenue trends. Window functions run over daily or monthly totals, so the date range bounds their input."""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    length,
    lit,
    sequence,
    substring,
    when,
)

from tillworks.errors import JobError
from tillworks.functions.dates import parse_day
from tillworks.functions.numbers import (
    exact_sum_or_zero,
    null_to_zero,
    percent_of,
    safe_divide,
    cast_decimals_to_double,
)
from tillworks.operators.joins import lookup
from tillworks.operators.ordering import number_rows
from tillworks.plans.dashboard import revenue_sort_order
from tillworks.plans.sales import (
    buyer_count,
    get_dated_orders,
    deduplicate_source,
    order_totals,
    with_category,
)

UNKNOWN_MONTH = "unknown"


def _growth_pct(*partition_cols: str) -> Column:
    """Return month-over-month `revenue` growth in percent, or null if the previous calendar month is missing."""
    window = Window.partitionBy(*partition_cols).orderBy("order_month")
    is_consecutive = lag("order_month").over(window) == add_months("order_month", -1)
    previous_revenue = when(is_consecutive, lag("revenue").over(window))
    return percent_of(col("revenue") - previous_revenue, previous_revenue).alias(
        "growth_pct"
    )


def compute_daily_totals(orders: DataFrame) -> DataFrame:
    """Return totals for every day from the first order to the last, plus a null-date row for any undated orders."""
    daily = orders.groupBy(parse_day("order_date").alias("order_date")).agg(
        count("*").alias("order_count"),
        buyer_count().alias("customer_count"),
        exact_sum_or_zero("total_amount").cast("double").alias("revenue"),
        F.sum("quantity").alias("quantity_total"),
    )
    # Fill date gaps by exploding each row into one row per day until the next date with orders.
    span = coalesce(
        datediff(lead("order_date").over(Window.orderBy("order_date")), "order_date"),
        lit(1),
    )
    date_spine = daily.withColumn("span", span).withColumn(
        "step", explode(sequence(lit(0), col("span") - 1))
    )
    return date_spine.select(
        date_add("order_date", "step").alias("order_date"),
        *(
            null_to_zero(when(col("step") == 0, col(name))).alias(name)
            for name in daily.columns[1:]
        ),
    )


def compute_monthly_totals(orders: DataFrame) -> DataFrame:
    """Return monthly totals with month-over-month growth and cumulative revenue."""
    monthly = (
        get_dated_orders(orders)
        .groupBy("order_month")
        .agg(*order_totals(), buyer_count().alias("customer_count"))
    )
    return cast_decimals_to_double(
        monthly.select(
            "order_month",
            "order_count",
            "customer_count",
            "revenue",
            safe_divide("revenue", "order_count").alias("avg_order_value"),
            _growth_pct(),
            F.sum("revenue")
            .over(Window.orderBy("order_month"))
            .alias("revenue_to_date"),
        )
    )


def compute_monthly_category_totals(
    orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each category's monthly totals, share of monthly revenue and month-over-month growth."""
    sales = with_category(get_dated_orders(orders), products)
    monthly = sales.groupBy("category", "order_month").agg(
        *order_totals(), null_to_zero(F.sum("quantity")).alias("quantity_total")
    )
    share_pct = percent_of(
        "revenue", F.sum("revenue").over(Window.partitionBy("order_month"))
    ).alias("share_pct")
    return cast_decimals_to_double(
        monthly.select(
            "category",
            "order_month",
            "order_count",
            "quantity_total",
            "revenue",
            share_pct,
            _growth_pct("category"),
        )
    )


def rank_monthly_top_products(
    orders: DataFrame, products: DataFrame, top_n: int
) -> DataFrame:
    """Return each month's `top_n` products by revenue, with their previous month's rank among all products."""
    totals = (
        get_dated_orders(orders)
        .groupBy("order_month", "product_id")
        .agg(*order_totals())
    )
    matched = lookup(
        totals,
        deduplicate_source(products, "product_id", "product_name"),
        "product_id",
        "inner",
    )
    ranked = number_rows(
        matched, ["order_month"], revenue_sort_order("product_id"), "place"
    )
    rank = (col("place") + 1).cast("int")
    next_month = add_months("order_month", 1).alias("order_month")
    previous_ranks = ranked.select(
        next_month, "product_id", rank.alias("previous_rank")
    )
    return (
        ranked.where(col("place") < top_n)
        .join(previous_ranks, ["order_month", "product_id"], "left")
        .select(
            "order_month",
            rank.alias("revenue_rank"),
            "product_id",
            "product_name",
            "order_count",
            col("revenue").cast("double"),
            "previous_rank",
        )
    )


def with_month_label(orders: DataFrame) -> DataFrame:
    """Add `order_month` as a yyyy-MM string, or `unknown` if the order date is missing or invalid."""
    month = when(
        parse_day("order_date").isNotNull(), substring("order_date", 1, len("yyyy-MM"))
    )
    return orders.withColumn("order_month", month.otherwise(UNKNOWN_MONTH))


def get_latest_month(orders: DataFrame) -> str | None:
    """Return the latest `order_month` other than `unknown`, or None if there is none."""
    return (
        orders.where(col("order_month") != UNKNOWN_MONTH)
        .agg(F.max("order_month"))
        .first()[0]
    )


def validate_month(month: str) -> str:
    if month != UNKNOWN_MONTH and not re.fullmatch(r"\d{4}-\d\d", month):
        raise JobError(f"A month is written yyyy-MM, not {month!r}.")
    return month


def build_month_inventory(stored_orders: DataFrame) -> DataFrame:
    """Return summary statistics for each month of a stored order table."""
    return stored_orders.groupBy("order_month").agg(
        count("*").alias("row_count"),
        F.min("order_id").alias("first_order_id"),
        F.max("order_id").alias("last_order_id"),
        exact_sum_or_zero("total_amount").cast("double").alias("revenue"),
        null_to_zero(F.sum(length("review_text"))).alias("review_chars"),
    )
