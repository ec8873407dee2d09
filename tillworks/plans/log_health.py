"""Health metrics and integrity checks for the event log."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    lit,
    octet_length,
    struct,
    substring,
    when,
)

from tillworks.functions.columns import collect_sorted_structs
from tillworks.functions.dates import epoch_seconds, parse_time
from tillworks.functions.identifiers import fingerprint, log_partition_of
from tillworks.functions.numbers import (
    EXACT_DECIMAL_TYPE,
    exact_sum_or_zero,
    null_to_zero,
    safe_divide,
)
from tillworks.operators.ordering import running_max
from tillworks.plans.events import (
    POSITION_COLUMNS,
    parse_sale_events,
    filter_timestamped_events,
    with_payload_fields,
)
from tillworks.plans.offsets import offset_block
from tillworks.storage import materialize

# Exclusive upper bound of each lateness band, in seconds.
LATENESS_BANDS = {
    "on_time": 1,
    "under_hour": 3_600,
    "under_day": 86_400,
    "under_week": 604_800,
}
OVERFLOW_BAND = "week_or_more"


def compute_partition_sizes(log: DataFrame, num_partitions: int) -> DataFrame:
    """Compute each partition's size, share and deviation from the mean, including empty partitions."""
    record_sizes = log.selectExpr(
        "log_partition", "1 AS records", "octet_length(payload) AS bytes"
    )
    zero_counts = log.sparkSession.range(num_partitions, numPartitions=1).selectExpr(
        "CAST(id AS INT)", "0", "0"
    )
    totals = (
        record_sizes.union(zero_counts)
        .groupBy("log_partition")
        .agg(
            F.sum("records").alias("record_count"),
            F.sum("bytes").alias("payload_bytes"),
        )
    )
    record_count = col("record_count")
    global_window = Window.partitionBy()
    mean_count = avg(record_count).over(global_window)
    min_nonzero_count = F.min(when(record_count > 0, record_count)).over(global_window)
    return totals.withColumns(
        {
            "share_pct": null_to_zero(
                safe_divide(record_count * 100, F.sum(record_count).over(global_window))
            ),
            "deviation_pct": null_to_zero(
                safe_divide((record_count - mean_count) * 100, mean_count)
            ),
            "skew_ratio": null_to_zero(
                safe_divide(F.max(record_count).over(global_window), min_nonzero_count)
            ),
        }
    )


def summarize_partition_sizes(records: DataFrame) -> DataFrame:
    """Return one row with the total event count, per-partition counts and max/min skew ratio."""
    partition_sizes = records.groupBy("log_partition").agg(F.count("*").alias("events"))
    return partition_sizes.agg(
        null_to_zero(F.sum("events")).alias("event_count"),
        collect_sorted_structs("log_partition", "events").alias("partitions"),
        null_to_zero(safe_divide(F.max("events"), F.min("events"))).alias("skew_ratio"),
    )


def check_integrity(log: DataFrame, num_partitions: int) -> DataFrame:
    """Check each partition for offset gaps, misrouted keys, malformed payloads and missing event IDs."""
    violation_counts = {
        "missing_offsets": expr("max(log_offset) - min(log_offset) + 1 - count(*)"),
        "misrouted": count_if(
            log_partition_of("msg_key", num_partitions) != col("log_partition")
        ),
        "unreadable": expr("count_if(NOT readable)"),
        "without_event_id": expr("count_if(readable AND event_id IS NULL)"),
    }
    return (
        with_payload_fields(log, ["event_id"])
        .groupBy("log_partition")
        .agg(
            F.count("*").alias("record_count"),
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
            *(count.alias(name) for name, count in violation_counts.items()),
        )
        .withColumn(
            "passed", expr(" AND ".join(f"{name} = 0" for name in violation_counts))
        )
    )


def find_redeliveries(log: DataFrame) -> DataFrame:
    """Find event IDs delivered more than once and the excess revenue from their duplicates."""
    records_with_id = with_payload_fields(log, ["event_id", "total_amount"]).where(
        "event_id IS NOT NULL"
    )
    delivery_stats = (
        records_with_id.withColumn("version", fingerprint("payload"))
        .groupBy("event_id")
        .agg(
            F.count("*").alias("deliveries"),
            F.min(struct(*POSITION_COLUMNS, "total_amount")).alias("first"),
            count_distinct("version").alias("payload_versions"),
            exact_sum_or_zero("total_amount").alias("revenue"),
        )
    )
    surplus_revenue = col("revenue") - null_to_zero(
        col("first.total_amount").try_cast(EXACT_DECIMAL_TYPE)
    )
    return delivery_stats.where("deliveries > 1").select(
        "event_id",
        "deliveries",
        col("first.log_partition").alias("first_partition"),
        col("first.log_offset").alias("first_offset"),
        "payload_versions",
        surplus_revenue.cast("double").alias("surplus_revenue"),
    )


def compute_lateness(log: DataFrame) -> DataFrame:
    """Count events per partition and lateness band, relative to the partition's running maximum event time."""
    timestamped_events = filter_timestamped_events(
        parse_sale_events(log, ["event_time"])
    )
    events = materialize(
        timestamped_events.select(
            *POSITION_COLUMNS, epoch_seconds("event_time").alias("second")
        )
    )
    block = offset_block(events, "log_offset")
    running_max_df = running_max(
        events, ["log_partition"], ["log_offset"], "second", "reached", block
    )
    lateness = col("reached") - col("second")
    band = coalesce(
        *(when(lateness < limit, name) for name, limit in LATENESS_BANDS.items()),
        lit(OVERFLOW_BAND),
    )
    return running_max_df.groupBy("log_partition", band.alias("band")).agg(
        F.count("*").alias("event_count"), F.max(lateness).alias("max_lateness_seconds")
    )


def with_event_month(log: DataFrame) -> DataFrame:
    """Add `event_month` as yyyy-MM, or `unknown` if the payload is malformed or has no valid event time."""
    month = when(
        parse_time("event_time").isNotNull(), substring("event_time", 1, 7)
    ).otherwise("unknown")
    return with_payload_fields(log, ["event_time"]).select(
        *log.columns, month.alias("event_month")
    )


def build_store_inventory(**stores: DataFrame) -> DataFrame:
    """Summarize record counts, offset ranges and payload sizes by store, partition and `event_month`."""
    records = reduce(
        DataFrame.unionByName,
        (df.withColumn("store", lit(name)) for name, df in stores.items()),
    )
    return records.groupBy("store", "log_partition", "event_month").agg(
        F.count("*").alias("record_count"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
        F.sum(octet_length("payload")).alias("payload_bytes"),
    )
