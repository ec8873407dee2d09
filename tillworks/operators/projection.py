"""Projection helpers for cases that a plain `withColumn` does not cover."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, struct


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of downstream use.

    Predicate pushdown inlines a projected expression into every filter, which would parse a payload
    multiple times. Wrapping it in a generator prevents those filters from being pushed down.
    """
    return df.withColumn(name, explode(array(expr)))


def with_global_aggregates(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Add aggregates over all of `df` to each row.

    Uses a single scalar subquery to avoid shuffling the rows. An unpartitioned window would move
    them all to one task.
    """
    subquery = df.agg(
        struct(*(expr.alias(name) for name, expr in aggregates.items()))
    ).scalar()
    return df.withColumn("_overall", subquery).select(*df.columns, "_overall.*")
