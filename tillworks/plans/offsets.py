"""Log end offsets, committed offsets and consumer group lag."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_union,
    call_function,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    least,
    lit,
    map_from_entries,
    map_values,
    sqrt,
    struct,
    try_element_at,
)

from tillworks.functions.numbers import null_to_zero
from tillworks.sources.literals import create_literal_df
from tillworks.sources.schemas import GROUP_POSITION_SCHEMA

Offsets = Mapping[int, int]

_MAX_OFFSETS_PER_BLOCK = 2**17
_OFFSETS_PER_PART = 2**22


def offset_block(records: DataFrame, offset: str) -> Column:
    """Return a block index that groups a partition's consecutive offsets into blocks of bounded size.

    Block size grows with the square root of the record count to keep both the size and number of blocks small.
    """
    block_size = records.agg(
        least(ceil(sqrt(count("*"))), lit(_MAX_OFFSETS_PER_BLOCK))
    ).scalar()
    return call_function("div", col(offset), block_size)


def end_offsets(log: DataFrame) -> DataFrame:
    """Return the next offset to be written for each non-empty partition."""
    return log.groupBy("log_partition").agg(
        (F.max("log_offset") + 1).alias("end_offset")
    )


def get_min_offsets(records: DataFrame) -> Offsets:
    return dict(records.groupBy("log_partition").min("log_offset").collect())


def offset_part() -> Column:
    """Map a log offset to a table part so that newer records go to higher-numbered parts."""
    return expr(f"log_offset div {_OFFSETS_PER_PART}")


def get_offsets_by_group(
    group_offsets: DataFrame, groups: Sequence[str]
) -> dict[str, Offsets]:
    """Return each requested group's committed offsets, omitting partitions with no commit."""
    offsets_by_group = {group: {} for group in groups}
    for row in group_offsets.where(col("consumer_group").isin(*groups)).collect():
        offsets_by_group[row.consumer_group][row.log_partition] = row.committed_offset
    return offsets_by_group


def get_group_offsets(group_offsets: DataFrame, group: str) -> Offsets:
    return get_offsets_by_group(group_offsets, [group])[group]


def get_min_committed_offsets(group_offsets: DataFrame) -> Offsets:
    """Return the minimum committed offset per partition across all groups.

    A missing commit implies offset 0, so partitions that any group has not committed are omitted.
    """
    group_count = count_distinct("consumer_group")
    min_offsets = group_offsets.groupBy("log_partition").agg(
        F.min("committed_offset"), group_count.alias("groups")
    )
    return dict(
        min_offsets.where(col("groups") == group_offsets.agg(group_count).scalar())
        .drop("groups")
        .collect()
    )


def build_offsets_table(spark: SparkSession, group: str, offsets: Offsets) -> DataFrame:
    """Convert a group's offsets to a DataFrame with the `group_offsets` table schema."""
    return create_literal_df(
        spark, [(group, *entry) for entry in offsets.items()], GROUP_POSITION_SCHEMA
    )


def is_at_or_after_offsets(start: Offsets) -> Column:
    """Build a pushdown predicate for records at or after `start`, excluding unlisted partitions."""
    predicates = [
        f"log_partition = {partition:d} AND log_offset >= {offset:d}L"
        for partition, offset in start.items()
    ]
    return expr(" OR ".join(predicates) or "false")


def is_unread(committed_offsets: Offsets) -> Column:
    """Build a predicate for a group's unconsumed records. Partitions with no commit start at offset 0."""
    never_committed = ~col("log_partition").isin(list(committed_offsets))
    return is_at_or_after_offsets(committed_offsets) | (
        never_committed & (col("log_offset") >= 0)
    )


def compute_consumer_lag(
    log: DataFrame, group_offsets: DataFrame, groups: Sequence[str] = ()
) -> DataFrame:
    """Compute consumer lag per group and partition in a single scan of the log's offsets.

    Records are pre-aggregated into ranges between committed offsets, so each is counted once and only
    the range counts are joined to the groups. `groups` are included even if they have no committed offsets.
    """
    entry = struct("consumer_group", "committed_offset")
    commits = group_offsets.groupBy("log_partition").agg(
        map_from_entries(collect_set(entry)).alias("committed")
    )
    bounds_map = map_from_entries(
        collect_list(struct("log_partition", array_distinct(map_values("committed"))))
    )
    partition_bounds = try_element_at(
        commits.agg(bounds_map).scalar(), col("log_partition")
    )
    range_start = null_to_zero(
        array_max(F.filter("cuts", lambda bound: bound <= col("log_offset")))
    ).alias("begins_at")
    range_counts = (
        log.withColumn("cuts", partition_bounds)
        .select("log_partition", "log_offset", range_start)
        .groupBy("log_partition", "begins_at")
        .agg(count("*").alias("records"), F.max("log_offset").alias("last"))
        .groupBy("log_partition")
        .agg(
            collect_list(struct("begins_at", "records")).alias("stretches"),
            F.max("last").alias("last"),
        )
    )
    group_names = group_offsets.agg(
        array_union(collect_set("consumer_group"), lit(list(groups)))
    ).scalar()
    positions = range_counts.join(commits, "log_partition", "full").withColumn(
        "groups", group_names
    )
    return (
        positions.withColumn("consumer_group", explode("groups"))
        .withColumn(
            "committed_offset",
            null_to_zero(try_element_at("committed", col("consumer_group"))),
        )
        .selectExpr(
            "consumer_group",
            "log_partition",
            "coalesce(last + 1, 0) AS end_offset",
            "committed_offset",
            "end_offset - committed_offset AS offset_lag",
            "coalesce(reduce(stretches, 0L, (n, it) -> n + if(it.begins_at < committed_offset, 0, it.records)), 0)"
            " AS pending_records",
        )
    )
