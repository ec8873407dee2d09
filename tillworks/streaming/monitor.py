"""Samples the lag of running consumer groups externally, so that stalled groups are also reported."""

import threading
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillworks.plans import progress
from tillworks.plans.offsets import Offsets, compute_consumer_lag, is_unread
from tillworks.session import run_concurrently
from tillworks.sinks.batch_tables import BatchFolders
from tillworks.sources.literals import create_literal_df
from tillworks.storage import materialize
from tillworks.streaming.groups import GROUP_NAMES, ConsumerGroup, ShopGroups

_SAMPLE_SCHEMA = (
    "consumer_group string, sample_no int, sampled_at timestamp_ntz, end_offset bigint, "
    "committed_offset bigint, pending_records bigint, offsets_per_second double, alarm string"
)


class LagMonitor:
    """Appends each lag sample and its alarms to the Parquet table `lag_samples` as soon as it is taken.

    `read_committed_offsets` reads the table to which external consumer groups commit their offsets.
    """

    def __init__(
        self,
        groups: ShopGroups,
        read_committed_offsets: Callable[[], DataFrame],
        max_lag: int,
    ):
        self.groups = groups
        self.committed = read_committed_offsets
        self.max_lag = max_lag
        self.samples = BatchFolders(
            groups.spark,
            groups.log.within(groups.out.path("lag_samples")),
            _SAMPLE_SCHEMA,
        )
        self._ends: Offsets = {}

    def watch(
        self, interval_seconds: float, files_per_batch: int | None = None
    ) -> None:
        """Run the shop's groups. Sample all groups beforehand and at each interval, and only the shop's at the end."""
        running_groups = set(GROUP_NAMES)
        failed_groups = []
        all_finished = threading.Event()

        def run_group(group: ConsumerGroup) -> None:
            try:
                group.catch_up(files_per_batch)
            except Exception:
                failed_groups.append(group.name)
                raise
            finally:
                running_groups.remove(group.name)
                if not running_groups:
                    all_finished.set()

        def poll_lag() -> None:
            while not all_finished.wait(interval_seconds):
                self.sample(failed_groups)
            self.sample(failed_groups, own_only=True)

        self.sample()
        run_concurrently(
            self.groups.spark,
            *(partial(run_group, group) for group in self.groups.groups.values()),
            poll_lag
        )

    def sample(self, failed_groups: Sequence[str] = (), own_only: bool = False) -> None:
        is_shop_group = col("consumer_group").isin(*GROUP_NAMES)
        offsets_df = self.groups.positions().where(is_shop_group)
        offsets_df = materialize(
            offsets_df
            if own_only
            else offsets_df.union(self.committed().where(~is_shop_group))
        )
        lag_df = materialize(
            compute_consumer_lag(self._tail_of_log(offsets_df), offsets_df, GROUP_NAMES)
        )
        self._ends = dict(
            lag_df.select("log_partition", "end_offset").distinct().collect()
        )
        history_df = self.samples.read() or create_literal_df(
            self.groups.spark, [], _SAMPLE_SCHEMA
        )
        self.samples.write(
            progress.build_lag_sample(lag_df, history_df, self.max_lag, failed_groups),
            len(self.samples.batch_ids()),
        )

    def _tail_of_log(self, offsets_df: DataFrame) -> DataFrame:
        """Read each partition from its lowest committed offset, always including the last record previously sampled."""
        committed_offsets = {
            (row.consumer_group, row.log_partition): row.committed_offset
            for row in offsets_df.collect()
        }
        group_names = {*GROUP_NAMES, *(name for name, _ in committed_offsets)}
        min_offsets = {
            partition: min(
                committed_offsets.get((name, partition), 0) for name in group_names
            )
            for partition in self._ends
        }
        start_offsets = {
            partition: min(min_offsets[partition], end_offset - 1)
            for partition, end_offset in self._ends.items()
        }
        return self.groups.log.read().where(is_unread(start_offsets))
