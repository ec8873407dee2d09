"""Profile the source files, producing rows of (table_name, metric, column_name, value)."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    create_map,
    expr,
    inline,
    lit,
    struct,
)

from tillworks.functions.columns import collect_sorted_structs
from tillworks.functions.dates import parse_day
from tillworks.functions.identifiers import fingerprint
from tillworks.functions.numbers import null_to_zero, replace_nans_with_null
from tillworks.operators.joins import anti_join
from tillworks.policy import MINIMUM_SALES
from tillworks.sources.schemas import CUSTOMERS, ORDERS, PRODUCTS, SOURCE_FILES, Table


def _metric_struct(
    name: str,
    column_name: str = "",
    value: Column | None = None,
    day: Column | None = None,
) -> Column:
    return struct(
        lit(name).alias("metric"),
        lit(column_name).alias("column_name"),
        lit(value).cast("long").alias("metric_value"),
        lit(day).cast("date").alias("metric_date"),
    )


def _aggregate_metrics(
    df: DataFrame, table: Table, metrics: Sequence[Column]
) -> DataFrame:
    return df.agg(array(*metrics).alias("metrics")).select(
        lit(table.name).alias("table_name"), inline("metrics")
    )


def _compute_row_metrics(df: DataFrame, table: Table) -> DataFrame:
    """Compute size, duplicate and null counts in one scan, shuffling only a fingerprint and null bitmask per row."""
    column_names = list(table.columns)
    null_bitmask = expr(
        " + ".join(
            f"IF({name} IS NULL, {1 << bit}L, 0L)"
            for bit, name in enumerate(column_names)
        )
    )
    fingerprint_counts = (
        replace_nans_with_null(df)
        .groupBy(fingerprint(*column_names), null_bitmask.alias("null_bits"))
        .count()
    )
    row_count = null_to_zero(F.sum("count"))
    metrics = [
        _metric_struct("rows", value=row_count),
        _metric_struct("columns", value=lit(len(column_names))),
        _metric_struct("duplicate_rows", value=row_count - count("*")),
    ]
    metrics += [
        _metric_struct(
            "nulls", name, expr(f"coalesce(sum(count * getbit(null_bits, {bit})), 0)")
        )
        for bit, name in enumerate(column_names)
    ]
    if table is ORDERS:
        metrics.append(_metric_struct("volume_ok", value=row_count >= MINIMUM_SALES))
    return _aggregate_metrics(fingerprint_counts, table, metrics)


def _compute_key_metrics(df: DataFrame, table: Table) -> DataFrame:
    return _aggregate_metrics(
        df,
        table,
        [
            _metric_struct(
                "repeated_keys", table.key, count(table.key) - count_distinct(table.key)
            )
        ],
    )


def _compute_orphan_metrics(
    orders: DataFrame, dimension: DataFrame, join_key: str
) -> DataFrame:
    orphans = anti_join(orders.groupBy(join_key).count(), dimension, join_key)
    return _aggregate_metrics(
        orphans,
        ORDERS,
        [_metric_struct("orphan_rows", join_key, null_to_zero(F.sum("count")))],
    )


def _compute_date_metrics(orders: DataFrame) -> DataFrame:
    metrics = [
        _metric_struct("unparseable", "order_date", count("*") - count("day")),
        _metric_struct("min_date", "order_date", day=F.min("day")),
        _metric_struct("max_date", "order_date", day=F.max("day")),
    ]
    return _aggregate_metrics(
        orders.select(parse_day("order_date").alias("day")), ORDERS, metrics
    )


def profile_tables(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Profile each table's size, nulls and duplicate rows and keys, plus orphan rows and the date range for orders."""
    metric_dfs = [
        compute_metrics(df, table)
        for df, table in (
            (orders, ORDERS),
            (customers, CUSTOMERS),
            (products, PRODUCTS),
        )
        for compute_metrics in (_compute_row_metrics, _compute_key_metrics)
    ]
    metric_dfs += [
        _compute_orphan_metrics(orders, customers, "customer_id"),
        _compute_orphan_metrics(orders, products, "product_id"),
        _compute_date_metrics(orders),
    ]
    return reduce(DataFrame.union, metric_dfs)


def build_profile_report(metrics: DataFrame) -> DataFrame:
    """Build one report row per source file with its metrics, declared primary key and column types."""
    schemas = create_map(
        *(
            arg
            for table in SOURCE_FILES
            for arg in (lit(table.name), _schema_struct(table))
        )
    )
    table_metrics = metrics.groupBy("table_name").agg(
        collect_sorted_structs(*metrics.columns[1:]).alias("metrics")
    )
    return table_metrics.withColumn("layout", schemas[col("table_name")]).select(
        "table_name", "layout.*", "metrics"
    )


def _schema_struct(table: Table) -> Column:
    map_args = ", ".join(
        f"'{name}', '{data_type}'" for name, data_type in table.columns.items()
    )
    return struct(
        lit(table.key).alias("primary_key"),
        expr(f"map({map_args})").alias("column_types"),
    )
