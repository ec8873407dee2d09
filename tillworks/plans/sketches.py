"""Approximate aggregations using fixed-size, mergeable sketches. Each scans once and shuffles only sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_arrays,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tillworks.functions.numbers import (
    nan_to_null,
    null_to_zero,
    replace_nans_with_null,
)
from tillworks.functions.text import label
from tillworks.plans.sales import get_customer_orders
from tillworks.sources.schemas import Table

# 2**14 HyperLogLog (HLL) registers give a standard error of 0.8%.
_DISTINCT_PRECISION = 14
# Keeps the KLL sketch's rank error below 0.1%.
_QUANTILE_SKETCH_SIZE = 4_096
# The count error per key is at most about 3.5 / _KEYS_TRACKED of the total record count.
_KEYS_TRACKED = 4_096
# Sketches are merged in two levels, so no single task receives a sketch from every scan task.
_MERGE_GROUPS = 1_024


def _merge_group() -> Column:
    return (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def _distinct_sketch(col_name: str) -> Column:
    # Hash first to support any data type and to count empty strings, which the sketch would skip.
    return hll_sketch_agg(
        when(isnotnull(col_name), xxhash64(col_name)), _DISTINCT_PRECISION
    )


def find_hot_keys(log: DataFrame, min_fraction: float) -> DataFrame:
    """Find keys with at least `min_fraction` of the records. Keys below half that fraction are never returned."""
    top_k = int(2 / min_fraction)
    max_tracked = max(_KEYS_TRACKED, 10 * top_k)
    partials = log.groupBy(_merge_group()).agg(
        expr(f"approx_top_k_accumulate(msg_key, {max_tracked}) AS sketch"),
        count("*").alias("records"),
    )
    # Group by a constant so that an empty log, which has no sketch to merge, yields no row.
    merged = partials.groupBy(lit(True)).agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k}) AS top"
        ),
        F.sum("records").alias("total_records"),
    )
    estimates = merged.select(
        inline("top").alias("msg_key", "estimated_records"), "total_records"
    )
    return estimates.where(
        col("estimated_records") >= col("total_records") * (0.75 * min_fraction)
    )


def estimate_column_cardinality(df: DataFrame, table: Table) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count, treating NaN as null."""
    aggs = (
        struct(count(name).alias("rows"), _distinct_sketch(name).alias("sketch"))
        for name in table.columns
    )
    partials = (
        replace_nans_with_null(df)
        .groupBy(_merge_group())
        .agg(*aggs)
        .toDF("merge_group", *table.columns)
    )
    estimates = (
        struct(
            lit(name).alias("column_name"),
            null_to_zero(F.sum(f"{name}.rows")).alias("filled_rows"),
            hll_sketch_estimate(hll_union_agg(f"{name}.sketch")).alias(
                "estimated_distinct"
            ),
        )
        for name in table.columns
    )
    summary = partials.agg(array(*estimates).alias("columns"))
    return summary.select(lit(table.name).alias("table_name"), inline("columns"))


def estimate_active_customers(orders: DataFrame) -> DataFrame:
    """Estimate distinct buyers per month and state. Cube totals (null keys) merge the partial sketches."""
    partials = (
        get_customer_orders(orders)
        .groupBy("order_month", label("state").alias("state"), _merge_group())
        .agg(
            count("*").alias("order_count"),
            _distinct_sketch("customer_id").alias("buyers"),
        )
    )
    return partials.cube("order_month", "state").agg(
        F.sum("order_count").alias("order_count"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("estimated_customers"),
    )


def estimate_amount_quantiles(
    orders: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate order amount percentiles per payment method and overall (null `mechanism`)."""
    amounts = orders.select(
        label("payment_mode").alias("mechanism"),
        nan_to_null("total_amount").alias("amount"),
    )
    grouped = amounts.where("amount IS NOT NULL").groupBy("mechanism", _merge_group())
    sketch = kll_sketch_agg_double("amount", _QUANTILE_SKETCH_SIZE)
    merged = kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE)
    quantiles = kll_sketch_get_quantile_double(
        merged, lit([percentile / 100 for percentile in percentiles])
    )
    estimates = (
        grouped.agg(count("*").alias("amounts"), sketch.alias("sketch"))
        .rollup("mechanism")
        .agg(F.sum("amounts").alias("amount_count"), quantiles.alias("quantiles"))
    )
    by_percentile = map_from_arrays(lit(list(percentiles)), "quantiles")
    return estimates.select(
        "*", explode(by_percentile).alias("percentile", "estimated_amount")
    ).select("mechanism", "percentile", "amount_count", "estimated_amount")
