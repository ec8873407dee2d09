"""Deduplicate or aggregate to one row per key, regardless of input order."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, min_by, struct


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the first row per key by `order`, plus any named aggregates over all rows for that key.

    Uses an aggregation, so each task reduces a key to one row before the shuffle.
    """
    return _select_row_per_key(min_by, df, keys, order, totals)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the last row per key by `order`. See `first_per_key`."""
    return _select_row_per_key(max_by, df, keys, order, totals)


def sum_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial sums by summing every non-key column, preserving its data type."""
    sums = (
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in df.dtypes
        if name not in keys
    )
    return df.groupBy(*keys).agg(*sums)


def _select_row_per_key(
    agg_func: Callable[..., Column],
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: dict[str, Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    grouped = df.groupBy(*keys).agg(
        agg_func(struct(*value_cols), struct(*order)).alias("_row"),
        *(agg_expr.alias(name) for name, agg_expr in totals.items()),
    )
    return grouped.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns), *totals
    )
