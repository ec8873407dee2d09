"""Data skew analysis for candidate partition keys and partitioning strategies."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    median,
    pmod,
    stack,
    struct,
    substring,
)

from tillworks.functions.columns import ColumnOrName
from tillworks.functions.numbers import null_to_zero, safe_divide
from tillworks.operators.ordering import running_sum


def _count_rows_per_key(
    df: DataFrame, candidate_keys: Mapping[str, Sequence[ColumnOrName]]
) -> DataFrame:
    """Count rows per value of each candidate key (one or two string columns) in a single scan."""
    null_padding = lit(None).cast("string")
    stack_args = [
        arg
        for name, key_cols in candidate_keys.items()
        for arg in (lit(name), *key_cols, null_padding)[:3]
    ]
    unpivoted_df = df.select(
        stack(lit(len(candidate_keys)), *stack_args).alias(
            "key_name", "value", "second_value"
        )
    )
    return unpivoted_df.groupBy(*unpivoted_df.columns).agg(count("*").alias("rows"))


def _size_statistics() -> list[Column]:
    # An exact median needs one counter per distinct group size, and n rows yield fewer than sqrt(2n) distinct sizes.
    return [
        count("*").alias("distinct_keys"),
        F.min("rows").alias("min_rows"),
        median("rows").alias("median_rows"),
        F.max("rows").alias("max_rows"),
    ]


def profile_keys(sales: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return row count statistics and the most frequent value for each candidate key column."""
    sort_key = struct(-col("rows"), isnull("value"), "value")
    key_counts = _count_rows_per_key(sales, {key: [key] for key in key_cols})
    return key_counts.groupBy("key_name").agg(
        *_size_statistics(),
        avg("rows").alias("mean_rows"),
        (F.max("rows") / F.min("rows")).alias("skew_ratio"),
        F.min(sort_key)["value"].alias("largest_key"),
    )


def profile_composite_keys(orders: DataFrame) -> DataFrame:
    """Compare the skew of `customer_id` with that of three two-column composite keys."""
    candidate_keys = {
        "customer": ["customer_id"],
        "customer_month": ["customer_id", substring("order_date", 1, len("yyyy-MM"))],
        "customer_product": ["customer_id", "product_id"],
        "state_payment": ["state", "payment_mode"],
    }
    largest_share = (F.max("rows") * 100 / F.sum("rows")).alias("largest_share_pct")
    return (
        _count_rows_per_key(orders, candidate_keys)
        .groupBy("key_name")
        .agg(*_size_statistics(), largest_share)
    )


def compute_hash_partition_balance(
    customer_counts: DataFrame, partition_counts: Sequence[int]
) -> DataFrame:
    """Compute the partition sizes that `repartition(n, "customer_id")` would produce, using each customer's `count`."""
    partition_count_col = explode(lit(list(partition_counts))).alias("partition_count")
    assignments = customer_counts.select(
        "customer_id", "count", partition_count_col
    ).select(
        "partition_count",
        pmod(F.hash("customer_id"), "partition_count").alias("partition_index"),
        "count",
    )
    zero_counts = (
        customer_counts.sparkSession.range(1, numPartitions=1)
        .select(partition_count_col)
        .selectExpr(
            "partition_count", "explode(sequence(0, partition_count - 1))", "0L"
        )
    )
    sizes = (
        assignments.union(zero_counts)
        .groupBy("partition_count", "partition_index")
        .agg(F.sum("count").alias("actual_count"))
    )
    mean_size = F.sum("actual_count").over(Window.partitionBy("partition_count")) / col(
        "partition_count"
    )
    return sizes.select(
        "partition_count",
        "partition_index",
        bround(mean_size, 2).alias("predicted_even_count"),
        "actual_count",
        bround(null_to_zero(safe_divide("actual_count", mean_size)), 4).alias(
            "ratio_to_even"
        ),
    )


def compute_key_ranges(orders: DataFrame, num_ranges: int) -> DataFrame:
    """Split customer IDs into contiguous ranges with roughly equal row counts. No ID spans multiple ranges."""
    customer_counts = (
        orders.where("customer_id IS NOT NULL").groupBy("customer_id").count()
    )
    cumulative_counts = running_sum(
        customer_counts, [], ["customer_id"], "count", "rows_so_far"
    )
    total_rows = orders.agg(count("customer_id")).scalar()
    range_index = expr(
        f"CAST({num_ranges} * (rows_so_far - count) div all_rows AS INT)"
    ).alias("range_index")
    return (
        cumulative_counts.withColumn("all_rows", total_rows)
        .groupBy(range_index)
        .agg(
            F.min("customer_id").alias("first_key"),
            F.max("customer_id").alias("last_key"),
            count("*").alias("key_count"),
            F.sum("count").alias("row_count"),
            (F.sum("count") * num_ranges / F.max("all_rows")).alias("ratio_to_even"),
        )
    )
