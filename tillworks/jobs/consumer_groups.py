"""Jobs to run, monitor, rewind and repair consumer groups, and to verify crash recovery and replay."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillworks.errors import ValidationError
from tillworks.plans import events, offsets, progress, reconciliation, replay, rewind
from tillworks.policy import HIGH_VALUE_THRESHOLD
from tillworks.sinks.files import Outputs
from tillworks.sources.event_log import EventLog
from tillworks.sources.group_offsets import read_group_offsets, with_log_generation
from tillworks.storage import materialize
from tillworks.streaming import recovery
from tillworks.streaming.groups import AUDIT, GROUP_NAMES, REVENUE, ShopGroups
from tillworks.streaming.monitor import LagMonitor
from tillworks.streaming.refresh import StoredRollup


def run_consumer_groups(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    reset: bool = False,
    threshold: float = HIGH_VALUE_THRESHOLD,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Resume the revenue, audit and alert groups from their offsets and summarize what each consumed.

    Group outputs are stored under `groups`. Writes the updated `group_offsets.parquet`, `consumer_lag.csv`
    and `consumer_summary.json`, which also includes throughput. With `reset`, the groups restart
    from offset 0.
    """
    out = Outputs(spark, output)
    log = EventLog.open(spark, source)
    groups = ShopGroups(log, out, read_group_offsets(log, source), threshold)
    for name in GROUP_NAMES if reset else ():
        groups.restart(name, {})
    groups.catch_up(files_per_batch)
    summary = progress.summarize_run(
        GROUP_NAMES, groups.samples(), groups.publish_positions()
    )
    return out.report("consumer_summary", summary).drop("records_per_second")


def stream_progress_monitor(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    max_lag: int = 1_000,
    interval_seconds: float = 60,
    threshold: float = HIGH_VALUE_THRESHOLD,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run the consumer groups while sampling their lag and throughput and recording alerts.

    Samples are written to `lag_samples` as they are taken, even if a group hangs or fails, and include
    externally managed groups. A group with a backlog that makes no progress between two samples is
    marked `stalled`, so `interval_seconds` should exceed the micro-batch duration. Writes all
    samples collected so far to `consumer_progress.json`.
    """
    out = Outputs(spark, output)
    log = EventLog.open(spark, source)
    read_committed_offsets = partial(read_group_offsets, log, source)
    monitor = LagMonitor(
        ShopGroups(log, out, read_committed_offsets(), threshold),
        read_committed_offsets,
        max_lag,
    )
    monitor.watch(interval_seconds, files_per_batch)
    return out.report("consumer_progress", monitor.samples.read())


def rewind_consumer_group(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    group: str = REVENUE,
    to_time: datetime = datetime(2025, 1, 1),
    to_offsets: Sequence[int] = (),
    reset: bool = False,
) -> DataFrame:
    """Rewind one consumer group to reprocess events, leaving the other groups unchanged.

    Each partition is rewound to the first record at or after `to_time`, to `to_offsets` (one per partition,
    starting at partition 0), or to offset 0 with `reset`. Offsets never move forward. Current offsets come from
    the output directory if groups have run there, otherwise from the source. Writes the updated
    `group_offsets.parquet` and returns each group's old and new offsets, with the events and revenue rolled back.
    """
    out = Outputs(spark, output)
    log = EventLog.open(spark, source)
    groups = ShopGroups(log, out, read_group_offsets(log, f"{out.folder},{source}"))
    offsets_before = materialize(groups.positions())
    records = materialize(rewind.get_readable_records(log.read()))
    committed_offsets = offsets.get_group_offsets(offsets_before, group)
    if reset:
        target_offsets = dict.fromkeys(committed_offsets, 0)
    else:
        target_offsets = dict(enumerate(to_offsets)) or offsets.get_min_offsets(
            rewind.filter_since(records, to_time)
        )
    start_offsets = {
        partition: min(offset, target_offsets.get(partition, offset))
        for partition, offset in committed_offsets.items()
    }
    if group in GROUP_NAMES and start_offsets != committed_offsets:
        groups.restart(group, start_offsets)
    updated_offsets = offsets_before.where(col("consumer_group") != group).union(
        offsets.build_offsets_table(spark, group, start_offsets)
    )
    offsets_after = out.parquet(
        "group_offsets", with_log_generation(updated_offsets, log)
    )
    rewound_totals = rewind.summarize_rewound_events(
        records, group, start_offsets, committed_offsets
    )
    return materialize(
        rewind.build_rewind_report(
            offsets.compute_consumer_lag(log.read(), offsets_after, [group]),
            offsets_before,
            rewound_totals,
        )
    )


def repair_stored_rollup(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    check_only: bool = False,
) -> DataFrame:
    """Reconcile all five metrics of the revenue group's stored rollup with the log and repair discrepancies.

    The group must already have run in the output directory. Writes discrepancies to `rollup_damage.parquet`,
    and the largest differences and check result to `rollup_check.json`. To repair the rollup, the group
    replays the full log into a new directory, then switches to that directory and its offsets once it is
    complete. With `check_only`, the group is left unchanged and discrepancies raise an error.
    """
    out = Outputs(spark, output)
    log = EventLog.open(spark, source)
    groups = ShopGroups(log, out, read_group_offsets(log, source))
    stored_sums = groups.stored_sums()
    records = log.read()
    discrepancies = out.parquet(
        "rollup_damage",
        reconciliation.find_rollup_discrepancies(
            stored_sums, events.compute_customer_sums(records)
        ),
    )
    if (
        out.report(
            "rollup_check", reconciliation.summarize_discrepancies(discrepancies)
        )
        .first()
        .result
        != "PASS"
    ):
        if check_only:
            raise ValidationError(
                f"The stored rollup differs from the log; see {out.path('rollup_damage.parquet')}."
            )
        groups.restart(
            REVENUE, dict(offsets.end_offsets(records).collect()), rebuild=True
        )
        groups.publish_positions()
    return discrepancies


def audit_crash_recovery(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    stop_after: int = 0,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Simulate an audit consumer crash between write and commit, restart it, and account for every record.

    The crash occurs in the batch where the written record count reaches `stop_after`. Uses a separate
    audit store in `recovery_drill`. Writes `recovery_report.json`, which also includes the recovery time.
    """
    out = Outputs(spark, output)
    log = EventLog.open(spark, source)
    start_offsets = offsets.get_group_offsets(read_group_offsets(log, source), AUDIT)
    entries, recovery_seconds = recovery.copy_with_restart(
        log, out.path("recovery_drill"), start_offsets, stop_after, files_per_batch
    )
    summary = progress.build_recovery_report(log.read(), entries, AUDIT, start_offsets)
    report = out.report(
        "recovery_report", summary.withColumn("recovery_seconds", lit(recovery_seconds))
    )
    return report.select(*summary.columns)


def replay_full_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rebuild per-customer totals from offset 0 twice and verify that both replays are identical.

    Writes the check result to `replay_report.json`.
    """
    customer_totals = materialize(
        recovery.verify_replay_determinism(EventLog.open(spark, source))
    )
    Outputs(spark, output).report(
        "replay_report", replay.check_determinism(customer_totals)
    )
    return customer_totals


def incremental_revenue_refresh(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored customer rollup with the events past its saved offsets.

    The rollup is stored in `revenue_rollup`. The first run builds it as of the revenue group's offsets.
    """
    log = EventLog.open(spark, source)
    rollup = StoredRollup(log, Outputs(spark, output).path("revenue_rollup"), REVENUE)
    if not rollup.exists():
        rollup.build(
            offsets.get_group_offsets(read_group_offsets(log, source), REVENUE)
        )
    return rollup.refresh()
