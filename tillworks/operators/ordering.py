"""Row numbers and running aggregates over groups that are too large for one task.

A plain window sends an entire group to a single task. These operators split each group into consecutive
blocks, scan each block independently, and scan only one summary row per block across the group.
"""

import json
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    from_json,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from tillworks.functions.columns import ColumnOrName
from tillworks.functions.numbers import null_to_zero
from tillworks.operators.joins import lookup, materialize_join_side
from tillworks.operators.projection import with_column_computed_once
from tillworks.storage import materialize

Order = Sequence[ColumnOrName]

_SAMPLES_PER_RANGE = 50
# At about 1 KB per row, a range of this size sorts in memory without spilling.
_WIDE_ROWS_PER_RANGE = 150_000
# Only a heavily duplicated key pushes a range to this multiple of the mean size.
_RANGE_SKEW_FACTOR = 8


def _preceding_blocks_window(group: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*group)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _range_partition(df: DataFrame, group: Sequence[str], order: Order) -> DataFrame:
    """Split `df` into sorted range partitions (`_block`), with consecutive row ids within each (`_place`).

    Range bounds are sampled and vary between executions, so the result is materialized.
    """
    sorted_df = df.repartitionByRange(*group, *order).sortWithinPartitions(
        *group, *order
    )
    return materialize(
        sorted_df.withColumns(
            {"_block": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )


def number_rows(
    df: DataFrame, group: Sequence[str], order: Order, name: str
) -> DataFrame:
    """Assign consecutive zero-based row numbers per group, for any `order`. Shuffles `df` once."""
    partitioned = _range_partition(df, group, order)
    blocks = partitioned.groupBy(*group, "_block").agg(
        count("*").alias("_rows"), F.min("_place").alias("_first")
    )
    rows_before = null_to_zero(F.sum("_rows").over(_preceding_blocks_window(group)))
    offsets = blocks.select(
        *group, "_block", (rows_before - col("_first")).alias("_shift")
    )
    joined = lookup(
        partitioned,
        materialize_join_side(offsets),
        [*group, "_block"],
        nulls_match=True,
    )
    return joined.select(*df.columns, (col("_place") + col("_shift")).alias(name))


def number_wide_rows(
    df: DataFrame, keys_df: DataFrame, group: str, order: Sequence[str], name: str
) -> DataFrame:
    """Like `number_rows`, but for rows that are expensive to compute or store: evaluates and shuffles `df` once.

    `keys_df` is a cheaper DataFrame with the same rows in the `group` (low-cardinality, non-null) and `order`
    (ascending) columns. Range bounds and sizes are computed from it alone. Bounds cannot separate rows
    with identical keys, so this falls back to `number_rows` if duplicates heavily skew a range.
    """
    sort_key = struct(group, *order)
    total_rows = keys_df.count()
    num_ranges = max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        total_rows // _WIDE_ROWS_PER_RANGE,
    )
    sample = keys_df.sample(
        min(1.0, _SAMPLES_PER_RANGE * num_ranges / max(total_rows, 1)), seed=0
    ).select(sort_key.alias("key"))
    split_keys = F.filter(
        sort_array(collect_list("key")),
        lambda _, index: (index + 1) % _SAMPLES_PER_RANGE == 0,
    )
    (bounds_json,) = sample.agg(to_json(F.slice(split_keys, 1, num_ranges - 1))).first()
    bounds = from_json(lit(bounds_json), ArrayType(sample.schema[0].dataType))

    def with_block(rows: DataFrame) -> DataFrame:
        """Set `_block` to the number of bounds at or below each row's key, using binary search."""
        rows = with_column_computed_once(rows, "_key", sort_key).withColumn(
            "_block", lit(0)
        )
        block_id = col("_block")
        for step in (
            1 << bit for bit in reversed(range((num_ranges - 1).bit_length()))
        ):
            should_advance = get(bounds, block_id + (step - 1)) <= col("_key")
            rows = rows.withColumn(
                "_block", when(should_advance, block_id + step).otherwise(block_id)
            )
        return rows

    sizes = sorted(with_block(keys_df).groupBy("_block", group).count().collect())
    if any(
        size > _RANGE_SKEW_FACTOR * max(total_rows / num_ranges, _SAMPLES_PER_RANGE)
        for _, _, size in sizes
    ):
        indexed_df = df.withColumn("_copy", monotonically_increasing_id())
        return number_rows(indexed_df, [group], [*order, "_copy"], name).drop("_copy")
    offsets = [{} for _ in range(num_ranges)]
    running_counts = Counter()
    for block_index, group_value, size in sizes:
        offsets[block_index][group_value] = running_counts[group_value]
        running_counts[group_value] += size
    block_offsets = from_json(lit(json.dumps(offsets)), "array<map<string,bigint>>")[
        col("_block")
    ]
    offset = block_offsets[col(group).cast("string")]
    local_row_number = row_number().over(
        Window.partitionBy("_block", group).orderBy(*order)
    )
    partitioned = with_block(df).repartitionById(num_ranges, "_block")
    return partitioned.select(*df.columns, (offset + local_row_number - 1).alias(name))


def running_sum(
    df: DataFrame,
    group: Sequence[str],
    order: Order,
    value: ColumnOrName,
    name: str,
    block: Column | None = None,
) -> DataFrame:
    """Compute the cumulative sum of `value` per group, including the current row.

    `block` must be non-decreasing along `order`, with a bounded number of rows per block. If it is
    omitted, blocks are assigned by range partitioning, which materializes a copy of `df`.
    """
    scanned = _scan(df, group, order, F.sum, value, block)
    return scanned.select(
        *df.columns,
        (null_to_zero("_before_block") + null_to_zero("_in_block")).alias(name),
    )


def running_max(
    df: DataFrame,
    group: Sequence[str],
    order: Order,
    value: ColumnOrName,
    name: str,
    block: Column | None = None,
) -> DataFrame:
    """Compute the cumulative maximum of `value` per group. See `running_sum`."""
    scanned = _scan(df, group, order, F.max, value, block)
    return scanned.select(
        *df.columns, greatest("_before_block", "_in_block").alias(name)
    )


def _scan(
    df: DataFrame,
    group: Sequence[str],
    order: Order,
    agg_func: Callable[[ColumnOrName], Column],
    value: ColumnOrName,
    block: Column | None,
) -> DataFrame:
    """Add the aggregate over all preceding blocks and the running aggregate within the current block."""
    partitioned = (
        _range_partition(df, group, order)
        if block is None
        else df.withColumn("_block", block)
    )
    blocks = partitioned.groupBy(*group, "_block").agg(agg_func(value).alias("_total"))
    # Struct fields compare null-safely, and sharing one key lets the window and join use a single shuffle.
    key = struct(*group, "_block").alias("_key")
    prefix_aggs = blocks.select(
        key,
        agg_func("_total").over(_preceding_blocks_window(group)).alias("_before_block"),
    )
    window = (
        Window.partitionBy("_key")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.select("*", key)
        .withColumn("_in_block", agg_func(value).over(window))
        .join(prefix_aggs, "_key", "left")
    )
