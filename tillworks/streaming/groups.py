"""Consumer groups: named consumers that track their progress and publish committed offsets."""

import time
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, localtimestamp

from tillworks import storage
from tillworks.errors import SourceError
from tillworks.plans import progress
from tillworks.plans.events import POSITION_COLUMNS
from tillworks.plans.offsets import (
    Offsets,
    get_group_offsets,
    get_offsets_by_group,
    compute_consumer_lag,
    build_offsets_table,
    is_unread,
)
from tillworks.policy import HIGH_VALUE_THRESHOLD
from tillworks.session import run_concurrently
from tillworks.sinks.batch_tables import BatchFolders
from tillworks.sinks.files import Outputs
from tillworks.sources.event_log import EventLog
from tillworks.sources.group_offsets import with_log_generation
from tillworks.sources.literals import create_literal_df
from tillworks.streaming.consumer import EventBatch, EventConsumer
from tillworks.streaming.journals import AuditTrail, HighValueAlerts, Journal
from tillworks.streaming.totals import CustomerRollup

REVENUE, AUDIT, ALERTS = GROUP_NAMES = ("revenue", "audit", "alerts")


class ConsumerGroup:
    """A named consumer responsible for the records at or after the `start` offsets.

    The consumer's fields must include `total_amount`. Its first run still reads the records before
    `start`, because it needs their event IDs to detect redeliveries, and a rollup needs their totals.
    """

    def __init__(self, name: str, consumer: EventConsumer, start: Offsets):
        self.name = name
        self.consumer = consumer
        self.start = start
        self._progress = BatchFolders(consumer.spark, f"{consumer.folder}/progress")
        # A run is identified by its first batch ID.
        self._run = max(self._progress.batch_ids(), default=-1) + 1

    def catch_up(self, files_per_batch: int | None = None) -> None:
        """Run the consumer to the end of the log, recording progress metrics for each batch."""
        is_in_range, batch_start_time = is_unread(self.start), time.monotonic()

        def process_batch(batch: EventBatch) -> None:
            nonlocal batch_start_time
            self.consumer.apply(batch)
            elapsed_seconds, batch_start_time = (
                time.monotonic() - batch_start_time,
                time.monotonic(),
            )
            sample_inputs = (
                df.where(is_in_range)
                for df in (
                    batch.alongside,
                    batch.changes_since(self._run),
                    batch.unreadable,
                )
            )
            sample = progress.build_batch_sample(*sample_inputs).select(
                lit(self.name).alias("consumer_group"),
                lit(self._run).alias("run"),
                lit(batch.id).alias("batch_id"),
                localtimestamp().alias("sampled_at"),
                lit(elapsed_seconds).alias("seconds"),
                "*",
            )
            self._progress.write(sample, batch.id)

        records = self.consumer.log.stream(files_per_batch)
        positions = self.consumer.alongside(records.rows) or records.rows.where(
            is_in_range
        ).select(*POSITION_COLUMNS)
        self.consumer.consume(records, positions, process_batch)
        self.consumer.result()

    def samples(self) -> DataFrame:
        """Return progress metrics per batch and partition, flagging the current run with `in_this_run`."""
        progress_df = self._progress.read() or create_literal_df(
            self.consumer.spark, [], progress.BATCH_SAMPLE_SCHEMA
        )
        return progress_df.withColumn("in_this_run", col("run") == self._run)


class ShopGroups:
    """Manages the shop's three consumer groups on one log: revenue rollup, audit trail and alerts.

    Groups initially start from the `committed` offsets, in the `epoch=0` directory. Resetting a group's
    offsets creates a new epoch, which takes effect atomically when its `start` table is written. The
    group's previous directory stays active until then and is never modified afterward.
    """

    def __init__(
        self,
        log: EventLog,
        out: Outputs,
        committed: DataFrame,
        threshold: float = HIGH_VALUE_THRESHOLD,
    ):
        self.spark = log.spark
        self.log = log
        self.out = out
        self.threshold = threshold
        self._other_groups = committed.where(~col("consumer_group").isin(*GROUP_NAMES))
        self.groups = {
            name: self._resumed(name, start)
            for name, start in get_offsets_by_group(committed, GROUP_NAMES).items()
        }

    @property
    def rollup(self) -> CustomerRollup:
        return self.groups[REVENUE].consumer

    def stored_sums(self) -> DataFrame:
        """Return the revenue group's stored per-customer totals, or raise `SourceError` if there are none."""
        if (totals := self.rollup.totals.read()) is None:
            raise SourceError(
                f"There is no stored rollup at {self.rollup.totals.path}; run the consumer groups first."
            )
        return totals

    def catch_up(self, files_per_batch: int | None = None) -> None:
        """Run all groups concurrently as separate streaming queries. A failure in one does not stop the others."""
        run_concurrently(
            self.spark,
            *(
                partial(group.catch_up, files_per_batch)
                for group in self.groups.values()
            ),
        )

    def restart(self, name: str, start: Offsets, rebuild: bool = False) -> None:
        """Reset a group's offsets to `start` so that it replays records without double counting.

        A journal retains its entries before `start`; a rollup is rebuilt on the group's next run. With
        `rebuild`, that run happens immediately, before the group's previous output is superseded.
        """
        epoch = max(self._epochs(), default=0) + 1
        group = self._group(name, epoch, start)
        if isinstance(group.consumer, Journal):
            group.consumer.take_over(self.groups[name].consumer)
        if rebuild:
            group.catch_up()
        Outputs(self.spark, group.consumer.folder).parquet(
            "start", build_offsets_table(self.spark, name, start)
        )
        self.groups[name] = group

    def samples(self) -> DataFrame:
        return reduce(
            DataFrame.unionByName, (group.samples() for group in self.groups.values())
        )

    def positions(self) -> DataFrame:
        """Return the current committed offsets of all groups, including those not managed here."""
        start_offset_dfs = (
            build_offsets_table(self.spark, name, group.start)
            for name, group in self.groups.items()
        )
        return progress.compute_committed_offsets(
            reduce(DataFrame.union, start_offset_dfs, self._other_groups),
            self.samples(),
        )

    def publish_positions(self) -> DataFrame:
        """Write `group_offsets.parquet` and `consumer_lag.csv`. Returns the lag table."""
        committed_offsets = self.out.parquet(
            "group_offsets", with_log_generation(self.positions(), self.log)
        )
        return self.out.csv(
            "consumer_lag",
            compute_consumer_lag(self.log.read(), committed_offsets, GROUP_NAMES),
        )

    def _epochs(self) -> list[int]:
        return storage.list_child_numbers(self.spark, self.out.path("groups"), "epoch=")

    def _home(self, name: str, epoch: int) -> str:
        return self.out.path(f"groups/epoch={epoch}/{name}")

    def _resumed(self, name: str, committed: Offsets) -> ConsumerGroup:
        for epoch in reversed(self._epochs()):
            start_offsets_path = (
                f"{self.log.within(self._home(name, epoch))}/start.parquet"
            )
            if storage.exists(self.spark, start_offsets_path):
                return self._group(
                    name,
                    epoch,
                    get_group_offsets(
                        self.spark.read.parquet(start_offsets_path), name
                    ),
                )
        return self._group(name, 0, committed)

    def _group(self, name: str, epoch: int, start: Offsets) -> ConsumerGroup:
        consumer_factories = {
            REVENUE: CustomerRollup,
            AUDIT: partial(AuditTrail, start=start),
            ALERTS: partial(HighValueAlerts, threshold=self.threshold, start=start),
        }
        return ConsumerGroup(
            name, consumer_factories[name](self.log, self._home(name, epoch)), start
        )
