"""Close each day's totals after a grace period and track late-arriving sales separately.

A partition closes a day at its first event dated after that day's grace period, so the cutoff depends
only on offsets and event times. Spark's watermark advances between micro-batches, so using it would
make the totals depend on batch size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, unix_date, when

from tillworks.functions.numbers import exact_sum_or_zero, cast_decimals_to_double
from tillworks.operators.joins import lookup
from tillworks.plans.events import POSITION_COLUMNS, filter_timestamped_events
from tillworks.plans.offsets import is_at_or_after_offsets, get_min_offsets, offset_part
from tillworks.session import run_concurrently
from tillworks.sinks.batch_tables import (
    BatchFolders,
    UpsertTable,
    RunningTotalsTable,
    month_part,
)
from tillworks.sources.event_log import EventLog
from tillworks.streaming.consumer import EventBatch, EventConsumer

_PARTITION_DAY_KEYS = ["log_partition", "event_day"]


class DailyClose(EventConsumer):
    """Maintains daily on-time and late `totals`, along with a table of `late_events`.

    Lateness is derived solely from `openings`, the first offset of each day in each partition,
    which avoids sorting a partition's events.
    """

    fields = ("event_time", "order_id", "total_amount")

    def __init__(self, log: EventLog, folder: str, grace_days: int):
        super().__init__(log, folder)
        self.grace_days = grace_days
        self.openings = BatchFolders(self.spark, f"{self.folder}/openings")
        self.totals = RunningTotalsTable(
            self.spark,
            f"{self.folder}/totals",
            ["event_day"],
            month_part(col("event_day")),
        )
        self.late_events = UpsertTable(
            self.spark, f"{self.folder}/late_events", POSITION_COLUMNS, offset_part()
        )

    def apply(self, batch: EventBatch) -> None:
        if batch.is_first:
            events = filter_timestamped_events(batch.added)
            self._book(
                self._judged(
                    events,
                    self.openings.write(_get_opening_offsets(events), batch.id),
                    1,
                ),
                batch.id,
            )
            return
        # Reclassify all events at or after the batch's minimum offsets. When files arrive in
        # offset order, this covers only the current batch.
        is_affected = is_at_or_after_offsets(get_min_offsets(batch.changes))
        events_before = filter_timestamped_events(
            batch.events_before.where(is_affected)
        )
        events_after = filter_timestamped_events(batch.events_after.where(is_affected))
        previous_offsets = self.openings.latest(before=batch.id)
        candidate_offsets = previous_offsets.where(~is_affected).unionByName(
            events_after.select(*previous_offsets.columns)
        )
        opening_offsets = self.openings.write(
            _get_opening_offsets(candidate_offsets), batch.id
        )
        self._book(
            self._judged(events_after, opening_offsets, 1).unionByName(
                self._judged(events_before, previous_offsets, -1)
            ),
            batch.id,
        )

    def result(self) -> DataFrame:
        self.late_events.compact()
        return cast_decimals_to_double(self.totals.compact()).drop("event_count")

    def _judged(
        self, events: DataFrame, opening_offsets: DataFrame, weight: int
    ) -> DataFrame:
        day_desc_window = Window.partitionBy("log_partition").orderBy(
            -unix_date("event_day")
        )
        after_grace_window = day_desc_window.rangeBetween(
            Window.unboundedPreceding, -self.grace_days - 1
        )
        closing_offsets = opening_offsets.select(
            *_PARTITION_DAY_KEYS,
            F.min("log_offset").over(after_grace_window).alias("closed_at"),
        )
        is_late = expr("closed_at IS NOT NULL AND closed_at < log_offset").alias(
            "is_late"
        )
        return lookup(events, closing_offsets, _PARTITION_DAY_KEYS).select(
            *events.columns, is_late, lit(weight).alias("weight")
        )

    def _book(self, classified_events: DataFrame, batch_id: int) -> None:
        agg_exprs = [F.sum("weight").alias("event_count")]
        for status, condition in (
            ("on_time", ~col("is_late")),
            ("late", col("is_late")),
        ):
            weight = when(condition, col("weight")).otherwise(0)
            agg_exprs.append(F.sum(weight).alias(f"{status}_count"))
            agg_exprs.append(
                exact_sum_or_zero(weight * col("total_amount")).alias(
                    f"{status}_revenue"
                )
            )
        late_events, retracted_events = (
            classified_events.where(f"is_late AND weight = {sign}").drop(
                "is_late", "weight"
            )
            for sign in (1, -1)
        )
        run_concurrently(
            self.spark,
            lambda: self.totals.add(
                classified_events.groupBy("event_day").agg(*agg_exprs), batch_id
            ),
            lambda: self.late_events.upsert(
                late_events, batch_id, delete=retracted_events
            ),
        )


def _get_opening_offsets(events: DataFrame) -> DataFrame:
    return events.groupBy(*_PARTITION_DAY_KEYS).agg(
        F.min("log_offset").alias("log_offset")
    )
