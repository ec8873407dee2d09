"""Consumer group offset rewinds and the events they roll back."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillworks.functions.dates import parse_time
from tillworks.functions.numbers import null_to_zero
from tillworks.plans.events import (
    POSITION_COLUMNS,
    event_sums,
    deduplicate_deliveries,
    with_payload_fields,
)
from tillworks.plans.offsets import Offsets, is_unread

_GROUP_PARTITION = ["consumer_group", "log_partition"]


def get_readable_records(log: DataFrame) -> DataFrame:
    """Return the fields needed for a rewind from every readable record, including redeliveries."""
    parsed = with_payload_fields(log, ["event_id", "event_time", "total_amount"]).where(
        "readable"
    )
    return parsed.select(
        *POSITION_COLUMNS,
        "event_id",
        parse_time("event_time").alias("event_time"),
        "total_amount",
    )


def filter_since(records: DataFrame, start_time: datetime) -> DataFrame:
    return records.where(
        col("event_time") >= lit(start_time.isoformat()).cast("timestamp_ntz")
    )


def summarize_rewound_events(
    records: DataFrame, consumer_group: str, start: Offsets, committed: Offsets
) -> DataFrame:
    """Aggregate events from `start` up to `committed` per partition, after deduplicating across the whole log."""
    events = deduplicate_deliveries(records.drop("event_time")).where(
        is_unread(start) & ~is_unread(committed)
    )
    return events.groupBy(
        lit(consumer_group).alias("consumer_group"), "log_partition"
    ).agg(*event_sums())


def build_rewind_report(
    lag_after: DataFrame, offsets_before: DataFrame, rewound_totals: DataFrame
) -> DataFrame:
    """Report each consumer group's offset per partition before and after a rewind."""
    previous_offsets = offsets_before.withColumnRenamed("committed_offset", "before")
    joined = lag_after.join(previous_offsets, _GROUP_PARTITION, "left").join(
        rewound_totals, _GROUP_PARTITION, "left"
    )
    return joined.select(
        *_GROUP_PARTITION,
        null_to_zero("before").alias("offset_before"),
        col("committed_offset").alias("offset_after"),
        "pending_records",
        null_to_zero("event_count").alias("undone_events"),
        null_to_zero("revenue").cast("double").alias("undone_revenue"),
    )
