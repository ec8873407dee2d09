"""Batch jobs that write, read and inspect the sale event log."""

import time
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillworks.operators.joins import materialize_join_side
from tillworks.plans import events, log_health, offsets, producer, replay, sketches
from tillworks.plans.events import POSITION_COLUMNS
from tillworks.policy import LOG_PARTITIONS
from tillworks.session import run_concurrently
from tillworks.sinks.files import Outputs, VersionedTables
from tillworks.sources.event_log import TIERED_LOG, EventLog, TieredLog
from tillworks.sources.group_offsets import read_group_offsets
from tillworks.sources.tables import read_orders, read_shop_tables
from tillworks.storage import materialize, get_disk_usage

_PRODUCED_FIELDS = (
    *("event_id", "event_type", "event_time", "order_id", "customer_id", "mechanism"),
    *(
        "total_amount",
        "quantity",
        "rating",
        "state_customer",
        "city_customer",
        "category",
        "brand",
    ),
)
# This many events take about 200 MB as uncompressed JSON Lines.
_MAX_PLAIN_EVENTS = 250_000


def produce_sale_events(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    partitions: int = LOG_PARTITIONS,
    file_format: str = "json",
    most_plain_events: int = _MAX_PLAIN_EVENTS,
) -> DataFrame:
    """Convert the sales file into enriched, keyed, time-ordered events in a new log.

    Writes `sale_log.json` (or `.parquet`), overwriting any existing log, and records per-partition
    counts and elapsed time in `producer_summary.json`. Returns the events read back from the log. Use
    `append_new_sales` to append to a log instead.

    Uncompressed JSON Lines are about 30 times the size of the sales in Parquet, so the log files are
    gzipped when the event count exceeds `most_plain_events`. Their content is unchanged.
    """
    out = Outputs(spark, output)
    start_time = time.monotonic()
    orders, customers, products = read_shop_tables(spark, source)
    sale_events = producer.build_enriched_events(
        orders, customers, products, partitions
    )
    log = EventLog.create(
        producer.serialize_events(sale_events),
        out.folder,
        file_format,
        orders.count() > most_plain_events,
    )
    metrics = {
        "log_bytes": lit(get_disk_usage(spark, log.path)[1]),
        "elapsed_seconds": lit(time.monotonic() - start_time),
    }
    out.report(
        "producer_summary",
        log_health.summarize_partition_sizes(
            producer.with_log_partition(orders, partitions)
        ).withColumns(metrics),
    )
    return events.with_payload_fields(log.read(), _PRODUCED_FIELDS).drop(
        "payload", "readable"
    )


def append_new_sales(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    partitions: int = LOG_PARTITIONS,
) -> DataFrame:
    """Append the sales missing from the log, continuing each partition's offsets, and return them.

    Appends to the log in the output folder, which is initialized as a copy of the source log. The job
    is idempotent: a second run appends nothing.
    """
    out = Outputs(spark, output)
    log = existing_log = EventLog.written_in(spark, out.folder)
    if log is None:
        existing_log = EventLog.open(spark, source)
        log = EventLog.create(existing_log.read(), out.folder, "parquet")
    missing_events = producer.build_backfill_events(
        read_orders(spark, source), existing_log.read(), partitions
    )
    appended = log.append(producer.serialize_events(missing_events))
    return events.with_payload_fields(
        appended, ["event_id", "order_id", "total_amount"]
    ).drop("payload", "readable")


def repartition_log(
    spark: SparkSession, source: str, output: str | None = None, *, partitions: int = 16
) -> DataFrame:
    """Repartition the log, preserving per-key order, and map old partitions and offsets to new ones.

    Writes the new log to `sale_log.parquet`.
    """
    repartitioned = producer.rerouted(EventLog.open(spark, source).read(), partitions)
    EventLog.create(repartitioned, Outputs(spark, output).folder, "parquet")
    return repartitioned.selectExpr(
        "log_partition AS new_partition",
        "log_offset AS new_offset",
        "old_partition",
        "old_offset",
        "msg_key",
    )


def archive_consumed_log(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Archive the records read by every consumer group, working on a stored copy of the log.

    The copy is stored in `tiered_log` and picks up records appended to the source log since the last run.
    Reading the output folder as a source still returns the full history. Consumer group offsets are
    unchanged. Returns a summary of the archive and live tiers per partition and month.
    """
    log = EventLog.open(spark, source)
    store = VersionedTables(spark, log.within(Outputs(spark, output).path(TIERED_LOG)))
    min_offsets = offsets.get_min_committed_offsets(read_group_offsets(log, source))
    live, needs_commit = log.read(), True
    if store.numbers():
        new_records = live.where(
            offsets.is_unread(dict(store.latest("ends").collect()))
        )
        live = store.latest("live").drop("event_month").union(new_records)
        needs_commit = not (
            new_records.isEmpty()
            and live.where(~offsets.is_unread(min_offsets)).isEmpty()
        )
    if needs_commit:
        with store.commit() as version:
            live_with_month = log_health.with_event_month(live)
            consumed = live_with_month.where(~offsets.is_unread(min_offsets)).hint(
                "rebalance", "event_month"
            )
            archived, retained = run_concurrently(
                spark,
                lambda: version.parquet("archive", consumed, split_by="event_month"),
                lambda: version.parquet(
                    "live", live_with_month.where(offsets.is_unread(min_offsets))
                ),
            )
            end_offsets = offsets.end_offsets(archived.unionByName(retained))
            end_offsets = (
                end_offsets.union(store.latest("ends"))
                if store.numbers()
                else end_offsets
            )
            version.parquet(
                "ends",
                end_offsets.groupBy("log_partition").agg(
                    F.max("end_offset").alias("end_offset")
                ),
            )
    return log_health.build_store_inventory(**TieredLog.at(spark, store.folder).tiers())


def parse_log_events(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse raw log records into typed rows and quarantine malformed records.

    Writes `log_events.parquet` and `log_quarantine.parquet`. Returns a row for every record.
    """
    out = Outputs(spark, output)
    log = EventLog.open(spark, source).read()
    parsed = out.parquet("log_events", events.parse_typed_records(log))
    # Anti-join on partition and offset to find malformed records without parsing the payloads again.
    malformed_positions = materialize_join_side(
        log.select(*POSITION_COLUMNS).join(parsed, POSITION_COLUMNS, "left_anti")
    )
    malformed = out.parquet(
        "log_quarantine", log.join(malformed_positions, POSITION_COLUMNS, "left_semi")
    )
    return parsed.unionByName(
        malformed.select(*POSITION_COLUMNS, lit(False).alias("readable")),
        allowMissingColumns=True,
    )


def dedupe_log_events(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate the log's sale events in batch mode, keeping one delivery per event."""
    fields = [
        "event_time",
        "order_id",
        "customer_id",
        "product_id",
        *events.NUMBER_FIELDS,
    ]
    return events.parse_sale_events(EventLog.open(spark, source).read(), fields)


def read_log_from_offsets(
    spark: SparkSession, source: str, *, group: str = "backfill"
) -> DataFrame:
    """Read a consumer group's unconsumed records without advancing its offsets."""
    log = EventLog.open(spark, source)
    return log.read().where(
        offsets.is_unread(
            offsets.get_group_offsets(read_group_offsets(log, source), group)
        )
    )


def replay_from_cutoff(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    start_time: datetime | None = None,
    skipped_share: float = 0.8,
) -> DataFrame:
    """Replay events at or after `start_time` (by default the latest 20%), regardless of log position.

    Writes the start time and the counts to `partial_replay_report.json`.
    """
    log = EventLog.open(spark, source).read()
    history = materialize(
        events.filter_timestamped_events(
            events.parse_sale_events(log, ["customer_id", "event_time", "total_amount"])
        )
    )
    history_with_cutoff = replay.with_replay_start(history, start_time, skipped_share)
    Outputs(spark, output).report(
        "partial_replay_report", replay.summarize_replay(history_with_cutoff)
    )
    return history_with_cutoff.where("event_time >= replay_from").drop("event_day")


def consumer_lag(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute lag per consumer group and partition. Writes `consumer_lag.csv`."""
    log = EventLog.open(spark, source)
    return Outputs(spark, output).csv(
        "consumer_lag",
        offsets.compute_consumer_lag(log.read(), read_group_offsets(log, source)),
    )


def log_partition_skew(
    spark: SparkSession, source: str, *, partitions: int = LOG_PARTITIONS
) -> DataFrame:
    """Report each log partition's size and share, and the skew across partitions."""
    return log_health.compute_partition_sizes(
        EventLog.open(spark, source).read(), partitions
    )


def approx_hot_keys(
    spark: SparkSession, source: str, *, share: float = 0.01
) -> DataFrame:
    """Find hot keys that account for at least `share` of the log, without counting every key."""
    return sketches.find_hot_keys(EventLog.open(spark, source).read(), share)


def log_integrity_check(
    spark: SparkSession, source: str, *, partitions: int = LOG_PARTITIONS
) -> DataFrame:
    """Check the log's invariants: stable key partitioning, contiguous offsets, and parseable events with ids."""
    return log_health.check_integrity(EventLog.open(spark, source).read(), partitions)


def redelivered_events(spark: SparkSession, source: str) -> DataFrame:
    """List the events delivered to the log more than once, and whether the duplicates differ."""
    return log_health.find_redeliveries(EventLog.open(spark, source).read())


def late_event_report(spark: SparkSession, source: str) -> DataFrame:
    """Measure the lateness of out-of-order events to help choose a streaming watermark delay."""
    return log_health.compute_lateness(EventLog.open(spark, source).read())
