"""Data quality checks for keys and totals across the source files.

Orders are aggregated by key before any join, so a hot or heavily duplicated key is one row on
each side and no check has to materialize the join it analyzes.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    lit,
    when,
)

from tillworks.functions.dates import parse_day
from tillworks.functions.identifiers import fingerprint
from tillworks.functions.numbers import (
    exact_sum_or_zero,
    finite_or_null,
    nan_to_null,
    null_to_zero,
    round_to_cents,
    replace_nans_with_null,
)
from tillworks.functions.text import folded
from tillworks.operators.joins import anti_join, lookup
from tillworks.plans.sales import deduplicate_source, order_totals
from tillworks.policy import AMOUNT_TOLERANCE
from tillworks.sources.schemas import CUSTOMERS, FILE_ROW, ORDERS, PRODUCTS, Table


def verdict(passed: Column, failure_status: str = "FAIL") -> Column:
    return when(passed, "PASS").otherwise(failure_status)


def _count_rows_per_id(df: DataFrame, key_col: str, count_col: str) -> DataFrame:
    return (
        df.where(col(key_col).isNotNull())
        .groupBy(key_col)
        .agg(count("*").alias(count_col))
    )


def repeated_ids(df: DataFrame, table: Table) -> DataFrame:
    """Return the duplicate non-null IDs in a source file, with their `row_count`."""
    return _count_rows_per_id(df, table.key, "row_count").where("row_count > 1")


def check_join_cardinality(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row summarizing the row loss and fan-out that inner joins to both dimensions would cause."""
    key_counts = orders.groupBy("customer_id", "product_id").agg(
        count("*").alias("orders")
    )
    key_counts = lookup(
        key_counts,
        _count_rows_per_id(customers, "customer_id", "customers"),
        "customer_id",
    )
    key_counts = lookup(
        key_counts, _count_rows_per_id(products, "product_id", "products"), "product_id"
    )
    join_counts = key_counts.selectExpr(
        "sum(orders) AS rows_before_join",
        "sum(orders * customers) AS rows_after_customer_join",
        "sum(orders * customers * products) AS rows_after_product_join",
        "sum(orders * (coalesce(customers * products, 0) - 1)) AS row_difference",
        "sum(orders) FILTER (WHERE customers IS NULL) AS customer_orphans",
        "sum(orders) FILTER (WHERE products IS NULL) AS product_orphans",
    )
    report = join_counts.fillna(0).withColumns(
        {
            "repeated_customer_ids": repeated_ids(customers, CUSTOMERS)
            .agg(count("*"))
            .scalar(),
            "repeated_product_ids": repeated_ids(products, PRODUCTS)
            .agg(count("*"))
            .scalar(),
        }
    )
    violation_count = expr(
        "customer_orphans + product_orphans + repeated_customer_ids + repeated_product_ids"
    )
    return report.withColumn("result", verdict(violation_count == 0))


def find_duplicate_keys(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each duplicate primary key with its distinct row count and the number of rows it would add to a join."""
    duplicate_dfs = [
        _count_key_versions(orders, ORDERS).withColumn(
            "surplus_join_rows", lit(0).cast("long")
        )
    ]
    for df, table in ((customers, CUSTOMERS), (products, PRODUCTS)):
        reference_counts = _count_rows_per_id(
            orders, table.key, "uses"
        ).withColumnRenamed(table.key, "key_value")
        version_counts = _count_key_versions(df, table).join(
            reference_counts, "key_value", "left"
        )
        duplicate_dfs.append(
            version_counts.withColumn(
                "surplus_join_rows", (col("row_count") - 1) * null_to_zero("uses")
            ).drop("uses")
        )
    return reduce(DataFrame.unionByName, duplicate_dfs)


def _count_key_versions(df: DataFrame, table: Table) -> DataFrame:
    fingerprints = replace_nans_with_null(df).select(
        col(table.key).alias("key_value"),
        FILE_ROW,
        fingerprint(*table.columns).alias("version"),
    )
    grouped_by_key = fingerprints.where("key_value IS NOT NULL").groupBy("key_value")
    key_counts = grouped_by_key.agg(
        count("*").alias("row_count"),
        count_distinct("version").alias("versions"),
        F.min(FILE_ROW).alias("first_file_row"),
    )
    return key_counts.where("row_count > 1").select(
        lit(table.name).alias("table_name"), "*"
    )


def find_orphan_keys(
    orders: DataFrame, dimension: DataFrame, join_key: str
) -> DataFrame:
    """Find foreign key values missing from the dimension, suggesting an ID that differs only in case or whitespace."""
    key_totals = orders.groupBy(join_key).agg(
        count("*").alias("order_rows"),
        exact_sum_or_zero("total_amount").cast("double").alias("revenue"),
    )
    orphans = anti_join(key_totals, dimension, join_key).withColumn(
        "folded_id", folded(join_key)
    )
    suggestions = dimension.groupBy(folded(join_key).alias("folded_id")).agg(
        F.min(join_key).alias("suggested_id")
    )
    return lookup(orphans, suggestions, "folded_id").select(
        lit(join_key).alias("fk_column"),
        col(join_key).alias("key_value"),
        "order_rows",
        "revenue",
        "suggested_id",
    )


def deduplicate_customers(customers: DataFrame) -> DataFrame:
    """Keep the first row per customer, parse its date columns and add the source row count."""
    deduplicated_df = replace_nans_with_null(
        deduplicate_source(customers, "customer_id", source_rows=count("*"))
    )
    return deduplicated_df.withColumns(
        {name: parse_day(name) for name in ("date_of_birth", "registration_date")}
    )


def compute_master_drift(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Reconcile the totals and state in the customer master against the actual orders."""
    customer_master = deduplicate_source(
        customers, "customer_id", "state", "total_orders", "total_spent"
    )
    totals_by_state = orders.groupBy(
        "customer_id", col("state").alias("order_state")
    ).agg(*order_totals())
    out_of_state_count = when(col("order_state") != col("state"), col("order_count"))
    reconciliation = (
        customer_master.join(totals_by_state, "customer_id", "left")
        .groupBy("customer_id")
        .agg(
            F.max("total_orders").alias("claimed_orders"),
            F.max(nan_to_null("total_spent")).alias("claimed_spent"),
            null_to_zero(F.sum("order_count")).alias("actual_orders"),
            null_to_zero(F.sum("revenue")).alias("actual_spent"),
            null_to_zero(F.sum(out_of_state_count)).alias("orders_in_other_state"),
        )
    )
    totals_match = expr("claimed_orders = actual_orders") & (
        round_to_cents("claimed_spent") == round_to_cents("actual_spent")
    )
    return reconciliation.select(
        "customer_id",
        "claimed_orders",
        "claimed_spent",
        "actual_orders",
        col("actual_spent").cast("double"),
        coalesce(totals_match, lit(False)).alias("totals_agree"),
        "orders_in_other_state",
    )


def check_row_counts(table_counts: DataFrame) -> DataFrame:
    """Compare `row_count` with `expected_rows` for a small set of tables. A null count marks an unreadable table."""
    comparison = table_counts.withColumn(
        "count_matches", expr("row_count <=> expected_rows")
    )
    all_readable = bool_and(isnotnull("row_count")).over(Window.partitionBy())
    all_match = bool_and("count_matches").over(Window.partitionBy())
    return comparison.withColumn(
        "result", when(all_readable, verdict(all_match, "CHECK")).otherwise("FAIL")
    )


def check_copy(source_df: DataFrame, target_df: DataFrame, table: Table) -> DataFrame:
    """Return one row indicating whether the source and target contain exactly the same rows, including duplicates."""
    row_hash = fingerprint(*source_df.columns).alias("row")
    combined_df = source_df.select(row_hash, lit(False).alias("copied")).union(
        target_df.select(row_hash, lit(True))
    )
    counts = combined_df.groupBy("row").agg(
        expr("count_if(NOT copied) AS source"), expr("count_if(copied) AS copy")
    )
    return counts.selectExpr(
        f"'{table.name}' AS table_name",
        "coalesce(sum(source), 0) AS source_rows",
        "coalesce(sum(copy), 0) AS copied_rows",
        "count_if(source != copy) = 0 AS identical",
    )


def audit_amounts(orders: DataFrame) -> DataFrame:
    """Add each order's recomputed `expected_amount` and its first failed check as `finding` (null if all pass)."""
    total_amount = finite_or_null("total_amount")
    order_value = finite_or_null("order_value")
    subtotal = col("quantity") * finite_or_null("unit_price")
    expected_amount = (
        subtotal + finite_or_null("shipping_cost") - finite_or_null("coupon_discount")
    )
    finding = (
        when(total_amount.isNull(), "no_amount")
        .when(expected_amount.isNull() | order_value.isNull(), "not_checkable")
        .when(F.abs(order_value - subtotal) > AMOUNT_TOLERANCE, "value_differs")
        .when(F.abs(total_amount - expected_amount) > AMOUNT_TOLERANCE, "total_differs")
    )
    return orders.withColumns({"finding": finding, "expected_amount": expected_amount})


def summarize_amount_findings(audited_orders: DataFrame) -> DataFrame:
    """Aggregate the output of `audit_amounts` to one row per `file_row`, with its occurrence count."""
    detail_cols = (
        "order_id",
        "finding",
        finite_or_null("total_amount").alias("total_amount"),
        "expected_amount",
    )
    return audited_orders.groupBy(FILE_ROW, *detail_cols).agg(
        count("*").alias("copies")
    )
