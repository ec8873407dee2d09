"""Sales dashboard KPIs, payment mechanism breakdowns and suggested customer actions."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    create_map,
    inline,
    lit,
    struct,
    try_element_at,
    when,
)

from tillworks import policy
from tillworks.functions.numbers import (
    null_to_zero,
    safe_divide,
    round_to_cents,
    cast_decimals_to_double,
)
from tillworks.functions.text import first_non_empty, folded, label
from tillworks.operators.projection import with_global_aggregates
from tillworks.operators.ranking import top_rows
from tillworks.plans.sales import order_totals, with_category
from tillworks.session import compute_task_count

_SUBTOTAL_ORDERS_PER_TASK = 100_000


def revenue_sort_order(tiebreaker_col: str) -> list[Column]:
    """Return a sort order by descending revenue, rounded to cents, then by `tiebreaker_col`."""
    return [round_to_cents("revenue").desc(), col(tiebreaker_col)]


def _label_orders(orders: DataFrame) -> DataFrame:
    return orders.select(
        label("customer_id").alias("customer_id"),
        label("payment_mode").alias("mechanism"),
        "total_amount",
    )


def _aggregate_with_global_totals(orders: DataFrame, key: str) -> DataFrame:
    totals = _label_orders(orders).groupBy(key).agg(*order_totals())
    return with_global_aggregates(
        totals, all_orders=F.sum("order_count"), all_revenue=F.sum("revenue")
    )


def compute_kpis(orders: DataFrame) -> DataFrame:
    """Return one row of KPIs, aggregating by customer and by mechanism in a single scan."""
    grouped = _label_orders(orders).groupingSets(
        [["customer_id"], ["mechanism"]], "customer_id", "mechanism"
    )
    is_mechanism_row = col("mechanism").isNotNull()
    rank_key = struct(
        (-round_to_cents("revenue")).alias("shortfall"), "mechanism", "revenue"
    )
    kpis = grouped.agg(*order_totals()).agg(
        null_to_zero(F.sum(when(is_mechanism_row, col("revenue")))).alias("revenue"),
        null_to_zero(F.sum(when(is_mechanism_row, col("order_count")))).alias(
            "order_count"
        ),
        count("customer_id").alias("customer_count"),
        F.min(when(is_mechanism_row, rank_key)).alias("top"),
    )
    return cast_decimals_to_double(
        kpis.select(
            "revenue",
            "order_count",
            null_to_zero(safe_divide("revenue", "order_count")).alias(
                "avg_order_value"
            ),
            "customer_count",
            col("top.mechanism").alias("top_mechanism"),
            null_to_zero("top.revenue").alias("top_mechanism_revenue"),
        )
    )


def compute_mechanism_share(orders: DataFrame) -> DataFrame:
    """Compute order count, revenue and revenue share per payment mechanism."""
    labels = create_map(
        *(lit(text) for pair in policy.PAYMENT_LABELS.items() for text in pair)
    )
    return _aggregate_with_global_totals(orders, "mechanism").select(
        "mechanism",
        coalesce(try_element_at(labels, folded("mechanism")), "mechanism").alias(
            "display_label"
        ),
        "order_count",
        col("revenue").cast("double"),
        null_to_zero(safe_divide("revenue", "all_revenue") * 100).alias("share_pct"),
        safe_divide("revenue", "order_count").alias("avg_order_value"),
    )


def suggest_actions(orders: DataFrame) -> DataFrame:
    """Return each customer's totals and the first applicable campaign action."""
    # Cross-multiply to compare the averages exactly; rounding in a division could hide a tie.
    meets_average = col("revenue") * col("all_orders") >= col("all_revenue") * col(
        "order_count"
    )
    action = (
        when(col("order_count") >= policy.VIP_ORDERS, policy.VIP_ACTION)
        .when(meets_average, policy.CROSS_SELL_ACTION)
        .otherwise(policy.RETENTION_ACTION)
    )
    return _aggregate_with_global_totals(orders, "customer_id").select(
        "customer_id",
        "order_count",
        col("revenue").cast("double"),
        safe_divide("revenue", "order_count").alias("avg_order_value"),
        safe_divide("all_revenue", "all_orders").alias("overall_avg_order_value"),
        action.alias("suggested_action"),
    )


def find_top_opportunities(orders: DataFrame, max_customers: int) -> DataFrame:
    """Return the top customers by revenue, each with a suggested action."""
    actions = suggest_actions(orders).drop("overall_avg_order_value")
    return top_rows(
        actions, revenue_sort_order("customer_id"), max_customers, "revenue_rank"
    )


def compute_subtotals(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute a cube of totals over state, category and mechanism; null represents all values.

    Orders are pre-aggregated per customer to reduce the input to the 8x expansion, then repartitioned
    by customer, with a partition count that scales with order volume. Each task can then count its
    distinct customers locally, so the expanded rows are never shuffled.
    """
    dimensions = ["state", "category", "mechanism"]
    sales = with_category(orders, products).withColumns(
        {
            "state": label("state"),
            "mechanism": label("payment_mode"),
            "customer_id": first_non_empty("customer_id"),
        }
    )
    per_customer = sales.groupBy(*dimensions, "customer_id").agg(*order_totals())
    num_tasks = compute_task_count(
        orders.sparkSession, orders.count(), _SUBTOTAL_ORDERS_PER_TASK
    )
    grouping_sets = product(
        *((col(name), lit(None).cast("string").alias(name)) for name in dimensions)
    )
    cube_keys = inline(
        array(*(struct(*grouping_set) for grouping_set in grouping_sets))
    )
    expanded = per_customer.repartition(num_tasks, "customer_id").select(
        cube_keys, "customer_id", "order_count", "revenue"
    )
    sums = [F.sum(name).alias(name) for name in ("order_count", "revenue")]
    subtotals = expanded.groupBy(*dimensions, "customer_id").agg(*sums)
    return cast_decimals_to_double(
        subtotals.groupBy(*dimensions).agg(
            *sums, count("customer_id").alias("customer_count")
        )
    )
