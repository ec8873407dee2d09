"""Streaming consumers for card charge requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    current_timestamp,
    date_from_unix_date,
    expr,
    floor,
)

from tillworks.plans import charges
from tillworks.plans.charge_matching import (
    SLOT_KEY,
    get_card_sales,
    is_card_sale,
    matches,
    build_request_markers,
)
from tillworks.plans.events import POSITION_COLUMNS
from tillworks.plans.offsets import offset_part
from tillworks.session import run_concurrently
from tillworks.sinks.batch_tables import BatchFolders, UpsertTable, month_part
from tillworks.sources.event_log import EventLog
from tillworks.sources.file_stream import FileStream
from tillworks.streaming.consumer import EventBatch, EventConsumer
from tillworks.streaming.runner import process_available_batches


def update_ledger(requests: FileStream, folder: str) -> DataFrame:
    """Update the ledger in `folder` from a stream of charge requests and return it.

    Attempts are aggregated by key and amount, so a late-arriving request can become the first for
    its key, and conflicts can be detected without rescanning the requests.
    """
    spark = requests.rows.sparkSession
    attempts_table = BatchFolders(spark, f"{folder}/attempts")
    amounts_table = UpsertTable(
        spark, f"{folder}/amounts", ["effective_key", "amount_cents"]
    )
    ledger_table = UpsertTable(spark, f"{folder}/ledger", ["effective_key"])

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_attempts = attempts_table.write(batch_df, batch_id)
        attempt_counts = charges.aggregate_attempts_per_amount(
            new_attempts,
            earlier=amounts_table.read(batch_id, new_attempts.select("effective_key")),
        )
        ledger_table.upsert(
            charges.build_ledger_entries(
                amounts_table.upsert(attempt_counts, batch_id)
            ),
            batch_id,
        )

    process_available_batches(
        _deduplicate_stream(charges.get_charge_attempts(requests.rows)),
        requests.tasks,
        folder,
        upsert_batch,
    )
    amounts_table.compact()
    return ledger_table.compact()


def _deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate by aggregation, since streaming `dropDuplicates` shuffles all copies of a row to one task."""
    grouped = stream_df.withColumn("batch_time", current_timestamp()).groupBy(
        *stream_df.columns
    )
    return (
        grouped.agg(expr("min(batch_time) = max(batch_time) AS is_new"))
        .where("is_new")
        .drop("is_new")
    )


class ChargeMatches(EventConsumer):
    """Matches each card sale to the charge requests received within `window_minutes` after it.

    Spark's stream-stream join would drop data behind the watermark and emit every matching pair.
    Instead, both streams are stored partitioned by month. Each batch recomputes match counts for its
    own sales and for earlier sales within range of its requests, reading only the affected months.
    """

    fields = ("event_time", "order_id", "customer_id", "payment_method", "total_amount")

    def __init__(
        self, log: EventLog, folder: str, requests: FileStream, window_minutes: int
    ):
        super().__init__(log, folder)
        self.requests = requests
        self.window_seconds = window_minutes * 60
        month_partition = month_part(
            date_from_unix_date(floor(col("slot") * self.window_seconds / 86_400))
        )
        self.sales = UpsertTable(
            self.spark,
            f"{self.folder}/card_sales",
            ["slot", *POSITION_COLUMNS],
            month_partition,
        )
        self.marks = UpsertTable(
            self.spark,
            f"{self.folder}/request_marks",
            ["slot", "request_id", "reach"],
            month_partition,
        )
        self.matches = UpsertTable(
            self.spark, f"{self.folder}/matches", POSITION_COLUMNS, offset_part()
        )

    def wanted(self) -> Column:
        return is_card_sale()

    def alongside(self, records: DataFrame) -> DataFrame:
        return build_request_markers(self.requests.rows, self.window_seconds)

    def apply(self, batch: EventBatch) -> None:
        retracted_sales = (
            None
            if batch.withdrawn is None
            else get_card_sales(batch.withdrawn, self.window_seconds)
        )
        sales = self.sales.upsert(
            get_card_sales(batch.added, self.window_seconds),
            batch.id,
            delete=retracted_sales,
        )
        request_markers = self.marks.upsert(batch.alongside.distinct(), batch.id)
        if not batch.is_first:
            sales = sales.union(
                self.sales.read(matching=request_markers.select(*SLOT_KEY))
            ).distinct()
            request_markers = self.marks.read(matching=sales.select(*SLOT_KEY))
        self.matches.upsert(
            matches(sales, request_markers), batch.id, delete=batch.withdrawn
        )

    def result(self) -> DataFrame:
        return run_concurrently(
            self.spark, self.matches.compact, self.sales.compact, self.marks.compact
        )[0]
