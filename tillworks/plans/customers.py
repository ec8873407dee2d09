"""Customer spending trends and identity resolution across accounts.

Orders are pre-aggregated by customer and day or month before any window function, so even the
largest customer contributes at most one row per calendar day to a window partition.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lead,
    lit,
    lower,
    months_between,
    regexp_replace,
    trim,
    unix_date,
    when,
)

from tillworks.functions.numbers import (
    exact_sum_or_zero,
    null_to_zero,
    cast_decimals_to_double,
    replace_nans_with_null,
)
from tillworks.operators.components import connected_components
from tillworks.operators.joins import lookup
from tillworks.plans.sales import get_customer_orders, deduplicate_source, order_totals
from tillworks.storage import materialize

WINDOW_DAYS = 30


def _aggregate_customer_days(sales: DataFrame) -> DataFrame:
    daily_totals = sales.groupBy("customer_id", "order_date").agg(*order_totals())
    return daily_totals.withColumn("day_number", unix_date("order_date"))


def _customer_day_window() -> WindowSpec:
    return Window.partitionBy("customer_id").orderBy("day_number")


def compute_rolling_spend(orders: DataFrame) -> DataFrame:
    """Compute daily, trailing 30-day and cumulative spend per customer and order date."""
    trailing_window = _customer_day_window().rangeBetween(1 - WINDOW_DAYS, 0)
    return cast_decimals_to_double(
        _aggregate_customer_days(get_customer_orders(orders)).select(
            "customer_id",
            "order_date",
            col("order_count").alias("day_orders"),
            col("revenue").alias("day_revenue"),
            F.sum("order_count").over(trailing_window).alias("orders_30d"),
            F.sum("revenue").over(trailing_window).alias("revenue_30d"),
            F.sum("revenue").over(_customer_day_window()).alias("revenue_to_date"),
        )
    )


def compute_follow_ups(orders: DataFrame, threshold: float) -> DataFrame:
    """Return orders of at least `threshold` with the customer's next order date and totals for the next 30 days."""
    deduped = deduplicate_source(
        orders, "order_id", "customer_id", "order_date", "total_amount"
    )
    sales = get_customer_orders(replace_nans_with_null(deduped)).drop("order_month")
    forward_window = _customer_day_window().rangeBetween(1, WINDOW_DAYS)
    follow_ups = _aggregate_customer_days(sales).select(
        "customer_id",
        "order_date",
        lead("order_date").over(_customer_day_window()).alias("next_order_date"),
        null_to_zero(F.sum("order_count").over(forward_window)).alias(
            "orders_next_30d"
        ),
        null_to_zero(F.sum("revenue").over(forward_window))
        .cast("double")
        .alias("revenue_next_30d"),
    )
    return lookup(
        sales.where(col("total_amount") >= threshold),
        follow_ups,
        ["customer_id", "order_date"],
    )


def compute_cohorts(orders: DataFrame) -> DataFrame:
    """Compute active customers, retention and revenue by first-order month and months elapsed."""
    monthly_totals = (
        get_customer_orders(orders)
        .groupBy("customer_id", "order_month")
        .agg(*order_totals())
    )
    activity = monthly_totals.withColumn(
        "cohort_month", F.min("order_month").over(Window.partitionBy("customer_id"))
    )
    months_since = (
        months_between("order_month", "cohort_month").cast("int").alias("months_since")
    )
    cohort_totals = activity.groupBy("cohort_month", months_since).agg(
        count("*").alias("active_customers"),
        F.sum("revenue").cast("double").alias("revenue"),
    )
    # Every customer is active in the cohort's first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_totals.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") * 100 / cohort_size).alias("retention_pct"),
        "revenue",
    )


def _build_account_edges(accounts: DataFrame) -> DataFrame:
    """Link each account to the lowest customer id with the same email or phone, with one edge per shared contact."""
    email = lower(trim("email"))
    phone_digits = regexp_replace("phone", "[^0-9]", "")
    contact_keys = array(
        when(email != "", concat(lit("email:"), email)),
        when(phone_digits.rlike("[1-9]"), concat(lit("phone:"), phone_digits)),
    )
    contacts = accounts.select(
        "customer_id", explode(contact_keys).alias("contact")
    ).where("contact IS NOT NULL")
    per_contact = contacts.groupBy("contact").agg(
        F.min("customer_id").alias("first_holder"), count("*").alias("n")
    )
    return lookup(contacts, per_contact.where("n > 1"), "contact", "inner").select(
        "customer_id", "first_holder"
    )


def cluster_linked_accounts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Cluster accounts by shared contact details and return each with its cluster's id, size and revenue."""
    accounts = materialize(
        deduplicate_source(customers, "customer_id", "email", "phone")
    )
    components = connected_components(_build_account_edges(accounts)).withColumnRenamed(
        "node", "customer_id"
    )
    revenue = orders.groupBy("customer_id").agg(
        exact_sum_or_zero("total_amount").alias("revenue")
    )
    members = materialize(
        accounts.join(components, "customer_id", "left")
        .join(revenue, "customer_id", "left")
        .select(
            "customer_id",
            coalesce("root", "customer_id").alias("cluster_id"),
            "revenue",
        )
    )
    clusters = members.groupBy("cluster_id").agg(
        count("*").alias("cluster_size"),
        null_to_zero(F.sum("revenue")).cast("double").alias("cluster_revenue"),
    )
    return lookup(members.drop("revenue"), clusters, "cluster_id")
