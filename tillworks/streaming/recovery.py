"""Crash recovery and replay checks that verify a consumer can safely restart or reprocess the log."""

import time
from contextlib import suppress
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, xxhash64

from tillworks import storage
from tillworks.functions.numbers import cast_decimals_to_double
from tillworks.operators.dedupe import sum_per_key
from tillworks.plans.offsets import Offsets, is_unread
from tillworks.session import run_concurrently
from tillworks.sinks.batch_tables import BatchFolders
from tillworks.sources.event_log import EventLog
from tillworks.sources.file_stream import default_batch_bytes
from tillworks.streaming.runner import BEFORE_FIRST_BATCH, process_available_batches
from tillworks.streaming.totals import CustomerTotals

_NUM_SHARDS = 2


class _SimulatedCrash(Exception):
    """Raised to stop a stream after a batch is written but before it is committed."""


def copy_with_restart(
    log: EventLog,
    folder: str,
    start: Offsets,
    crash_after_records: int = 0,
    files_per_batch: int | None = None,
) -> tuple[DataFrame, float]:
    """Copy every record to an audit table, simulating one crash between a write and its commit.

    The table is seeded with the records before the `start` offsets. The consumer crashes after writing
    the batch that brings its record count to at least `crash_after_records`, then restarts from its
    checkpoint. Returns the table and the seconds taken to reach the end of the log after the restart.
    """
    folder = log.within(folder)
    audit_table = BatchFolders(log.spark, f"{folder}/entries")
    stream = log.stream(files_per_batch)
    backlog_df, records_written = stream.rows.where(is_unread(start)), 0

    def write_and_maybe_crash(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal records_written
        records_written += audit_table.write(batch_df, batch_id).count()
        if records_written >= crash_after_records:
            raise _SimulatedCrash(
                "The recovery drill stops the consumer here on purpose."
            )

    audit_table.write(log.read().where(~is_unread(start)), BEFORE_FIRST_BATCH)
    with suppress(_SimulatedCrash):
        process_available_batches(
            backlog_df, stream.tasks, folder, write_and_maybe_crash
        )
    restart_time = time.monotonic()
    process_available_batches(backlog_df, stream.tasks, folder, audit_table.write)
    return audit_table.read(), time.monotonic() - restart_time


class _ShardTotals(CustomerTotals):
    """Customer totals for one shard of the events. All duplicates of an event hash to the same shard."""

    def __init__(self, log: EventLog, number: int):
        super().__init__(log, storage.new_scratch_path(log.spark, "replay"))
        self.number = number

    def share(self) -> Column:
        shard_key = coalesce("event_id", col("log_offset").cast("string"))
        return pmod(xxhash64(shard_key), lit(_NUM_SHARDS)) == self.number


def verify_replay_determinism(log: EventLog) -> DataFrame:
    """Replay the full log twice and return per-customer totals, flagging whether the replays match.

    Both replays read the log directly and write to new folders. The second uses half as many files per
    batch and also shards the events, so the input is split differently even if the log has few files.
    """
    file_count, total_bytes = storage.get_disk_usage(log.spark, log.path)
    files_per_batch = max(
        1,
        file_count
        // (2 * (total_bytes // default_batch_bytes(log.spark, total_bytes) + 1)),
    )
    baseline_df, *shard_dfs = run_concurrently(
        log.spark,
        CustomerTotals(log, storage.new_scratch_path(log.spark, "replay")).catch_up,
        *(
            partial(_compute_shard_totals, log, shard_id, files_per_batch)
            for shard_id in range(_NUM_SHARDS)
        ),
    )
    comparison_df = cast_decimals_to_double(
        sum_per_key(reduce(DataFrame.union, shard_dfs), ["customer_id"])
    )
    comparison_df = comparison_df.toDF("second_id", "second_count", "second_revenue")
    return baseline_df.join(
        comparison_df, expr("customer_id <=> second_id"), "full"
    ).selectExpr(
        "coalesce(customer_id, second_id) AS customer_id",
        "event_count",
        "revenue",
        "event_count <=> second_count AND revenue <=> second_revenue AS replays_identical",
    )


def _compute_shard_totals(
    log: EventLog, number: int, files_per_batch: int
) -> DataFrame:
    consumer = _ShardTotals(log, number)
    consumer.catch_up(files_per_batch)
    return consumer.totals.read()
