"""Base classes for consumers that count each sale event exactly once.

Events are deduplicated by keeping the delivery with the lowest (partition, offset). A streaming
aggregation holds that delivery in the state store, so the cost of a micro-batch depends on its size
rather than on the history, and duplicates are reduced before the shuffle. There is no watermark,
because an event may be redelivered or arrive late after any delay.

Partitions are read in parallel, so the lowest delivery sometimes arrives after a duplicate has been
processed. That duplicate is then *retracted* (see `EventBatch.withdrawn`), which makes every result
independent of micro-batch boundaries.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, unix_micros, when

from tillworks.functions.text import null_to_empty
from tillworks.operators.joins import semi_join, anti_join, materialize_join_side
from tillworks.plans.events import (
    POSITION_COLUMNS,
    deduplicate_deliveries,
    with_payload_fields,
)
from tillworks.sinks.batch_tables import BatchFolders
from tillworks.sources.event_log import EventLog
from tillworks.sources.file_stream import FileStream
from tillworks.streaming.runner import process_available_batches


def new_deliveries(
    records: DataFrame,
    fields: Sequence[str],
    needs_fields: Column,
    record_filter: Column,
) -> DataFrame:
    """Stream the records matching `record_filter` that have the lowest position seen so far for their event.

    `displaces` flags an event that also appeared in an earlier batch, at `first_seen`. Malformed records
    pass through with their raw `payload`. Events that do not match `needs_fields` have null `fields`.
    """
    # The current timestamp is constant within a micro-batch and stays the same when the batch is replayed.
    current_batch_time = unix_micros(current_timestamp())
    parsed_df = with_payload_fields(records, ["event_id", *fields]).where(record_filter)
    deliveries = parsed_df.select(
        *POSITION_COLUMNS,
        "event_id",
        *(when(needs_fields, col(name)).alias(name) for name in fields),
        when(~col("readable"), null_to_empty("payload")).alias("payload"),
        current_batch_time.alias("batch_time"),
    )
    deduplicated_df = deduplicate_deliveries(
        deliveries, first_seen=F.min("batch_time")
    ).where(col("batch_time") == current_batch_time)
    return deduplicated_df.withColumn(
        "displaces", col("first_seen") != col("batch_time")
    ).drop("batch_time")


def _to_events(deliveries: DataFrame) -> DataFrame:
    return deliveries.where("payload IS NULL").drop(
        "payload", "first_seen", "displaces"
    )


def exclude_withdrawn(events: DataFrame, retractions: DataFrame | None) -> DataFrame:
    return (
        events
        if retractions is None
        else anti_join(events, retractions, POSITION_COLUMNS)
    )


class EventBatch:
    """The changes that one micro-batch makes to the set of deduplicated events.

    `added` contains the events inserted by this batch, and `withdrawn` the earlier deliveries it retracts.
    In the common case of no retractions, `withdrawn` is None and the history is not read.
    `alongside` contains the batch's rows from the consumer's secondary stream, if any.
    """

    def __init__(
        self,
        batch_id: int,
        deliveries: BatchFolders,
        retractions: BatchFolders,
        secondary_df: DataFrame | None,
    ):
        self.id, self.alongside = batch_id, secondary_df
        self._deliveries = deliveries
        self._withdrawals = retractions
        self._new = deliveries.batch(batch_id)
        self.is_first = not deliveries.holds(batch_id - 1)
        self.added = _to_events(self._new)
        self.withdrawn = self._store_withdrawn()

    def _store_withdrawn(self) -> DataFrame | None:
        replacements = self._new.where("displaces")
        first_seen_times = (
            []
            if self.is_first
            else [
                timestamp
                for (timestamp,) in replacements.select("first_seen")
                .distinct()
                .collect()
            ]
        )
        if not first_seen_times:
            return None
        # Predicate pushdown lets the scan skip stored batches that do not contain these events.
        previous_events = self._counting(
            self._deliveries.read(before=self.id).where(
                col("first_seen").isin(first_seen_times)
            )
        )
        retracted_events = semi_join(
            previous_events,
            materialize_join_side(replacements.select("event_id")),
            "event_id",
        )
        return self._withdrawals.write(retracted_events, self.id)

    def _counting(self, previous_deliveries: DataFrame) -> DataFrame:
        return exclude_withdrawn(
            _to_events(previous_deliveries), self._withdrawals.read(before=self.id)
        )

    def changes_since(self, batch_id: int) -> DataFrame:
        """Return `changes`, excluding retractions of events added before batch `batch_id`."""
        if self.withdrawn is None:
            return self.changes
        return semi_join(
            self.changes,
            self._deliveries.read(after=batch_id - 1, before=self.id + 1),
            POSITION_COLUMNS,
        )

    @cached_property
    def changes(self) -> DataFrame:
        """The batch's changelog: added events with `weight` 1 and retracted events with `weight` -1."""
        added_events = self.added.withColumn("weight", lit(1))
        return (
            added_events
            if self.withdrawn is None
            else added_events.unionByName(self.withdrawn.withColumn("weight", lit(-1)))
        )

    @property
    def unreadable(self) -> DataFrame:
        return self._new.where("payload IS NOT NULL").select(
            *POSITION_COLUMNS, "payload"
        )

    @property
    def events_before(self) -> DataFrame:
        """All deduplicated events before this batch. Not valid for the first batch."""
        return self._counting(self._deliveries.read(before=self.id))

    @property
    def events_after(self) -> DataFrame:
        """All deduplicated events after this batch is applied."""
        return (
            self.added
            if self.is_first
            else exclude_withdrawn(self.events_before, self.withdrawn).union(self.added)
        )


class EventConsumer(ABC):
    """Incrementally maintains a result from a log, storing its checkpoint, state and tables in `folder`.

    Subclasses declare the payload `fields` they need and implement `apply` and `result`.
    """

    fields: Sequence[str] = ()

    def __init__(self, log: EventLog, folder: str):
        self.spark = log.spark
        self.log = log
        self.folder = log.within(folder)
        self._deliveries = BatchFolders(self.spark, f"{self.folder}/deliveries")
        self.displaced = BatchFolders(self.spark, f"{self.folder}/displaced")

    @abstractmethod
    def apply(self, batch: EventBatch) -> None:
        """Update the stored result. Must be idempotent, since a batch may be replayed after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Finalize the stored result for readers at the end of a run and return it."""

    def wanted(self) -> Column:
        """Return a predicate for events whose fields are needed. State keeps only the ID and position of others."""
        return lit(True)

    def share(self) -> Column:
        """Return a predicate for this consumer's assigned records. It must match all deliveries of an event or none."""
        return lit(True)

    def alongside(self, records: DataFrame) -> DataFrame | None:
        """Return an optional secondary stream, possibly derived from `records`, to include in each batch.

        Its rows bypass the state store. A column that shares a name with an event column must have the same type.
        """
        return None

    def catch_up(self, files_per_batch: int | None = None) -> DataFrame:
        """Consume the log from the last checkpoint and return the result."""
        records = self.log.stream(files_per_batch)
        self.consume(records, self.alongside(records.rows), self.apply)
        return self.result()

    def consume(
        self,
        records: FileStream,
        secondary_stream: DataFrame | None,
        batch_handler: Callable[[EventBatch], None],
    ) -> None:
        """Call `batch_handler` on each unprocessed micro-batch of `records`."""
        deliveries = new_deliveries(
            records.rows, self.fields, self.wanted(), self.share()
        )

        def process_deliveries(
            batch_df: DataFrame, batch_id: int, secondary_df: DataFrame | None = None
        ) -> None:
            self._deliveries.write(batch_df, batch_id)
            batch_handler(
                EventBatch(batch_id, self._deliveries, self.displaced, secondary_df)
            )

        def process_combined_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df.persist()
            try:
                secondary_df = batch_df.where("displaces IS NULL").select(
                    *secondary_stream.columns
                )
                process_deliveries(
                    batch_df.where("displaces IS NOT NULL").select(*deliveries.columns),
                    batch_id,
                    secondary_df,
                )
            finally:
                batch_df.unpersist()

        if secondary_stream is None:
            process_available_batches(
                deliveries, records.tasks, self.folder, process_deliveries
            )
        else:
            process_available_batches(
                deliveries.unionByName(secondary_stream, allowMissingColumns=True),
                records.tasks,
                self.folder,
                process_combined_batch,
            )
