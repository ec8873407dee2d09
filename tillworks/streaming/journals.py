"""Append-only consumers that write one entry per event: the audit trail and the high-value alerts."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, input_file_name, lit

from tillworks.operators.joins import semi_join
from tillworks.plans.events import POSITION_COLUMNS, with_payload_fields
from tillworks.plans.offsets import Offsets, is_unread
from tillworks.session import run_concurrently
from tillworks.sinks.batch_tables import BatchFolders, CsvBatchFolders
from tillworks.sources.event_log import EventLog
from tillworks.streaming.consumer import EventBatch, EventConsumer, exclude_withdrawn
from tillworks.streaming.runner import BEFORE_FIRST_BATCH

_ALERT_SCHEMA = (
    "log_partition int, log_offset bigint, event_id string, "
    "order_id string, customer_id string, total_amount double, event_time string"
)
# Log positions are so small on disk that Spark would otherwise broadcast millions of rows.
_MAX_BROADCAST_POSITIONS = 500_000


class Journal(EventConsumer):
    """Consumer that appends to `entries`, starting at the `start` offsets if it replaces a previous consumer.

    Entries are staged during a run and appended at the end, excluding any superseded within that run,
    so the output is independent of batch size. Entries are immutable: if a later run finds a duplicate
    at a lower log position, it appends a copy of the superseded entry to `withdrawals` as a retraction.
    """

    def __init__(
        self,
        log: EventLog,
        folder: str,
        start: Offsets | None,
        name: str,
        table: Callable[..., BatchFolders],
    ):
        super().__init__(log, folder)
        self.is_due = is_unread(start) if start else lit(True)
        self.entries, self.withdrawals, self._staged = (
            table(self.spark, f"{self.folder}/{table_name}")
            for table_name in (name, "withdrawals", "_staged")
        )

    def take_over(self, previous: "Journal") -> None:
        """Seed this journal with the entries from `previous` that precede the start offsets."""
        if previous.entries.batch_ids() or previous._staged.batch_ids():
            self.entries.write(
                previous.result().where(~self.is_due), BEFORE_FIRST_BATCH
            )

    def result(self) -> DataFrame:
        self._append_withdrawals()
        for batch_id in self._staged.batch_ids(after=self.entries.last_batch_id()):
            superseded_df = self.displaced.read(after=batch_id)
            if superseded_df is None:
                self._staged.hand_over(batch_id, self.entries)
            else:
                self.entries.write(
                    exclude_withdrawn(self._staged.batch(batch_id), superseded_df),
                    batch_id,
                )
        self._staged.discard(before=self.entries.last_batch_id() + 1)
        return exclude_withdrawn(self.entries.read(), self.withdrawals.read())

    def _append_withdrawals(self) -> None:
        last_appended_id = self.entries.last_batch_id()
        entries_df = self.entries.read()
        if entries_df is None:
            return
        last_processed_id = max([last_appended_id, *self.withdrawals.batch_ids()])
        if (superseded_df := self.displaced.read(after=last_processed_id)) is not None:
            self.withdrawals.write(
                semi_join(entries_df, superseded_df, POSITION_COLUMNS),
                self.displaced.last_batch_id(),
            )


class AuditTrail(Journal):
    """Records every event with its raw payload. Malformed records are written to `quarantine`."""

    # Not stored in the entries, but needed for the consumer group's revenue tracking.
    fields = ("total_amount",)

    def __init__(self, log: EventLog, folder: str, start: Offsets | None = None):
        super().__init__(log, folder, start, "entries", BatchFolders)
        self.quarantine = BatchFolders(self.spark, f"{self.folder}/quarantine")
        self._skipped = BatchFolders(self.spark, f"{self.folder}/_skipped")

    def alongside(self, records_df: DataFrame) -> DataFrame:
        # Track file names instead of payloads, which would make the state store and batch cache as large as the log.
        return records_df.where(self.is_due).select(
            *POSITION_COLUMNS, input_file_name().alias("file")
        )

    def apply(self, batch: EventBatch) -> None:
        run_concurrently(
            self.spark,
            lambda: self._staged.write(self._entries_of(batch), batch.id),
            lambda: self.quarantine.write(
                batch.unreadable.where(self.is_due), batch.id
            ),
        )
        self._skipped.discard(before=batch.id + 1)

    def _entries_of(self, batch: EventBatch) -> DataFrame:
        """Return the batch's records that add an event. Payloads are not shuffled if few records are skipped."""
        paths = [
            path for (path,) in batch.alongside.select("file").distinct().collect()
        ]
        skipped_df = batch.alongside.select(*POSITION_COLUMNS).join(
            batch.added.hint("merge"), POSITION_COLUMNS, "left_anti"
        )
        skipped_df = self._skipped.write(skipped_df, batch.id)
        if skipped_df.count() > _MAX_BROADCAST_POSITIONS:
            skipped_df = skipped_df.hint("merge")
        added_df = (
            self.log.read_files(paths)
            .where(self.is_due)
            .join(skipped_df, POSITION_COLUMNS, "left_anti")
        )
        return with_payload_fields(added_df, ["event_id"]).select(
            *POSITION_COLUMNS, "event_id", "payload"
        )


class HighValueAlerts(Journal):
    """Writes one CSV row for each sale whose amount is at least `threshold`."""

    fields = ("order_id", "customer_id", "total_amount", "event_time")

    def __init__(
        self, log: EventLog, folder: str, threshold: float, start: Offsets | None = None
    ):
        super().__init__(
            log, folder, start, "alerts", partial(CsvBatchFolders, schema=_ALERT_SCHEMA)
        )
        self.threshold = threshold

    def apply(self, batch: EventBatch) -> None:
        self._staged.write(
            batch.added.where(self.is_due & (col("total_amount") >= self.threshold)),
            batch.id,
        )
