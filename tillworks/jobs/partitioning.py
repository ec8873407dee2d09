"""Jobs that evaluate partition keys, partition layouts and skew mitigation for the sales data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, inline, lit

from tillworks.functions.columns import collect_sorted_structs
from tillworks.plans import layout, rollups
from tillworks.plans.sales import get_matched_sales, aggregate_matched_sales
from tillworks.sinks.files import Outputs
from tillworks.sources.tables import read_orders, read_shop_tables

CANDIDATE_KEYS = ("customer_id", "product_id", "state")
# The rollup groups by customer, so this key is preferred even if another distributes rows more evenly.
CHOSEN_KEY = "customer_id"


def partition_key_profile(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compare the skew of customer, product and state as partition keys for the joined sales.

    Writes the candidates and the chosen key to `partition_strategy.json`.
    """
    profile = layout.profile_keys(
        get_matched_sales(*read_shop_tables(spark, source)), CANDIDATE_KEYS
    )
    strategy = profile.agg(
        lit(CHOSEN_KEY).alias("chosen_key"),
        collect_sorted_structs(*profile.columns).alias("candidates"),
    )
    return (
        Outputs(spark, output)
        .report("partition_strategy", strategy)
        .select(inline("candidates"))
    )


def composite_key_profile(spark: SparkSession, source: str) -> DataFrame:
    """Check whether a two-column composite key distributes sales more evenly than customer id alone."""
    return layout.profile_composite_keys(read_orders(spark, source))


def partition_balance(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    partition_counts: Sequence[int] = (2, 4, 8)
) -> DataFrame:
    """Measure how evenly hashing by customer would spread the joined sales. Writes `partition_sizes.csv`."""
    sales_per_customer = aggregate_matched_sales(
        *read_shop_tables(spark, source), count("*").alias("count")
    )
    return Outputs(spark, output).csv(
        "partition_sizes",
        layout.compute_hash_partition_balance(sales_per_customer, partition_counts),
    )


def range_partition_plan(
    spark: SparkSession, source: str, *, ranges: int = 8
) -> DataFrame:
    """Compute customer id ranges with roughly equal sales counts, as an alternative to hash partitioning."""
    return layout.compute_key_ranges(read_orders(spark, source), ranges)


def skew_split_rollup(
    spark: SparkSession, source: str, *, shares: int = 64
) -> DataFrame:
    """Aggregate revenue with skewed customer keys salted, and report the number of salt buckets for each."""
    return rollups.compute_salted_rollup(read_orders(spark, source), shares)
