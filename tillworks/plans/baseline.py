"""Reference customer rollup in plain SQL with decimal sums. Shares no code with the implementation it validates."""

from pyspark.sql import DataFrame

# The null-safe product join lets Spark split partitions skewed by bestsellers; see `operators.joins`.
CUSTOMER_ACCOUNTS_SQL = """
    WITH catalogue AS (
        SELECT DISTINCT product_id AS listed_id, true AS listed FROM {products} WHERE product_id IS NOT NULL
    ), master AS (
        SELECT DISTINCT customer_id, true AS known FROM {customers}
    ), totals AS (
        SELECT customer_id,
               count(*) AS all_orders,
               count(listed) AS txn_count,
               sum(CAST(nanvl(total_amount, NULL) AS DECIMAL(28, 6))) FILTER (WHERE listed) AS amount_sum,
               count(nanvl(total_amount, NULL)) FILTER (WHERE listed) AS amount_count,
               sum(quantity) FILTER (WHERE listed) AS quantity_total,
               avg(nanvl(rating, NULL)) FILTER (WHERE listed) AS rating_mean
        FROM {orders}
        LEFT JOIN catalogue ON product_id <=> listed_id
        GROUP BY customer_id
    )
    SELECT * FROM totals LEFT JOIN master USING (customer_id)
"""


def customer_accounts(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate orders per customer id into a `known` flag, `all_orders` and totals for catalogue products."""
    return orders.sparkSession.sql(
        CUSTOMER_ACCOUNTS_SQL, orders=orders, customers=customers, products=products
    )


def rollup(accounts: DataFrame) -> DataFrame:
    return accounts.where("known AND txn_count > 0").selectExpr(
        "customer_id",
        "txn_count",
        "double(amount_sum) AS revenue_total",
        "double(amount_sum) / nullif(amount_count, 0) AS revenue_mean",
        "quantity_total",
        "rating_mean",
    )


def count_joined_orders(accounts: DataFrame) -> DataFrame:
    """Return one row with the order counts before and after each dimension join."""
    return accounts.selectExpr(
        "sum(all_orders) AS rows_before_join",
        "sum(all_orders) FILTER (WHERE known) AS rows_after_customer_join",
        "sum(txn_count) FILTER (WHERE known) AS rows_after_product_join",
    ).fillna(0)
