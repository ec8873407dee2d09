"""Top-N selection, globally or per group, without sorting an entire group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number, spark_partition_id

from tillworks.operators.ordering import Order, number_rows

_SALT_BUCKETS = 512


def top_rows(df: DataFrame, order: Order, n: int, rank_col: str) -> DataFrame:
    """Return the first `n` rows by `order`, ranked from 1. Each task emits only its local top `n`."""
    return (
        df.orderBy(*order)
        .limit(n)
        .select(row_number().over(Window.orderBy(*order)).alias(rank_col), "*")
    )


def top_per_group(
    df: DataFrame, group: Sequence[str], order: Order, n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows per group by `order`, ranked from 1. Spark limits each group before the shuffle."""
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*group).orderBy(*order))
    )
    return ranked.where(col(rank_col) <= n)


def limit_per_group(
    df: DataFrame, group: Sequence[str], order: Order, limit_col: str, index_col: str
) -> DataFrame:
    """Return each group's first rows by `order`, up to the limit in `limit_col`, indexed from 0.

    Supports large groups and large limits. Each group is salted into buckets, the limit is applied
    per bucket, and the remaining rows are numbered using range partitioning.
    """
    window = Window.partitionBy(*group, "_heat").orderBy(*order)
    salted = df.withColumn("_heat", spark_partition_id() % _SALT_BUCKETS).withColumn(
        "_place", row_number().over(window)
    )
    candidates = salted.where(col("_place") <= col(limit_col)).select(*df.columns)
    return number_rows(candidates, group, order, index_col).where(
        col(index_col) < col(limit_col)
    )
