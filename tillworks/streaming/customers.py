"""Per-customer streaming consumers: sessionization and loyalty promotions."""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    make_interval,
    session_window,
    struct,
)

from tillworks.functions.dates import epoch_seconds
from tillworks.functions.numbers import (
    EXACT_DECIMAL_TYPE,
    exact_sum_or_zero,
    cast_decimals_to_double,
)
from tillworks.functions.text import is_non_empty
from tillworks.operators.joins import semi_join, anti_join
from tillworks.operators.ranking import top_per_group
from tillworks.plans.events import (
    POSITION_COLUMNS,
    event_sums,
    filter_timestamped_events,
)
from tillworks.sinks.batch_tables import UpsertTable
from tillworks.sources.event_log import EventLog
from tillworks.streaming.consumer import EventBatch, EventConsumer


class CustomerSummaries(EventConsumer):
    """Maintains per-customer summary rows, merging each batch into the rows of the affected customers.

    An event cannot be subtracted from a summary, so when one is retracted, the customer's summary is
    recomputed from their full event history.
    """

    def __init__(self, log: EventLog, folder: str, name: str, keys: Sequence[str]):
        super().__init__(log, folder)
        self.summaries = UpsertTable(
            self.spark, f"{self.folder}/{name}", ["customer_id", *keys]
        )

    @abstractmethod
    def pieces(self, events: DataFrame) -> DataFrame:
        """Convert events, all with a non-empty customer ID, to partial summaries in the summary schema."""

    @abstractmethod
    def merge(self, partial_summaries: DataFrame) -> DataFrame:
        """Merge partial summaries, including any existing summary rows, into updated summary rows."""

    def update_summaries(self, batch: EventBatch) -> DataFrame:
        """Apply the batch and return the updated summary rows of the affected customers."""
        events = batch.added
        reusable_summaries = existing_summaries = self.summaries.read(
            batch.id, batch.changes.select("customer_id")
        )
        if batch.withdrawn is not None:
            reusable_summaries = anti_join(
                existing_summaries, batch.withdrawn, "customer_id"
            )
            events_to_reprocess = semi_join(
                batch.events_after, batch.withdrawn, "customer_id"
            )
            events = anti_join(events, batch.withdrawn, "customer_id").unionByName(
                events_to_reprocess
            )
        partial_summaries = self.pieces(events.where(is_non_empty("customer_id")))
        merged_summaries = self.merge(
            partial_summaries
            if reusable_summaries is None
            else partial_summaries.unionByName(reusable_summaries)
        )
        return self.summaries.upsert(
            merged_summaries, batch.id, delete=existing_summaries
        )


class PurchaseSessions(CustomerSummaries):
    """Sessionizes sales, splitting on inactivity longer than `gap_minutes`. A late sale can merge two sessions."""

    fields = ("event_time", "customer_id", "total_amount")

    def __init__(self, log: EventLog, folder: str, gap_minutes: int):
        super().__init__(log, folder, "sessions", ["session_start"])
        self.gap_seconds = gap_minutes * 60

    def pieces(self, events: DataFrame) -> DataFrame:
        # Sales in the same gap-sized time bucket always share a session. Pre-aggregating by bucket
        # limits skew: even the busiest customer has at most one row per bucket to merge.
        time_bucket = floor(epoch_seconds("event_time") / self.gap_seconds).alias(
            "slot"
        )
        session_bounds = F.min("event_time").alias("session_start"), F.max(
            "event_time"
        ).alias("session_end")
        return (
            filter_timestamped_events(events)
            .groupBy("customer_id", time_bucket)
            .agg(*session_bounds, *event_sums())
            .drop("slot")
        )

    def merge(self, partial_summaries: DataFrame) -> DataFrame:
        window_seconds = (
            epoch_seconds("session_end")
            - epoch_seconds("session_start")
            + self.gap_seconds
        )
        sessions = partial_summaries.groupBy(
            "customer_id",
            session_window("session_start", make_interval(secs=window_seconds)),
        )
        return sessions.agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("event_count").alias("event_count"),
            F.sum("revenue").cast(EXACT_DECIMAL_TYPE).alias("revenue"),
        ).select(*partial_summaries.columns)

    def apply(self, batch: EventBatch) -> None:
        self.update_summaries(batch)

    def result(self) -> DataFrame:
        return cast_decimals_to_double(self.summaries.compact())


class Promotions(CustomerSummaries):
    """Finds the sale, in log order, at which each customer's order count reaches `orders`."""

    fields = ("customer_id", "order_id", "total_amount")

    def __init__(self, log: EventLog, folder: str, orders: int):
        super().__init__(log, folder, "first_orders", POSITION_COLUMNS)
        self.orders = orders
        self.promotions = UpsertTable(
            self.spark, f"{self.folder}/promotions", ["customer_id"]
        )

    def pieces(self, events: DataFrame) -> DataFrame:
        return events.select(*POSITION_COLUMNS, *self.fields)

    def merge(self, partial_summaries: DataFrame) -> DataFrame:
        return top_per_group(
            partial_summaries,
            ["customer_id"],
            POSITION_COLUMNS,
            self.orders,
            "order_no",
        ).drop("order_no")

    def apply(self, batch: EventBatch) -> None:
        first_orders = self.update_summaries(batch).groupBy("customer_id")
        customer_totals = first_orders.agg(
            count("*").alias("orders"),
            F.max(struct(*POSITION_COLUMNS, "order_id")).alias("last"),
            exact_sum_or_zero("total_amount")
            .cast("double")
            .alias("revenue_at_promotion"),
        )
        promoted_customers = customer_totals.where(col("orders") == self.orders)
        promotions = promoted_customers.select(
            "customer_id", "last.*", "revenue_at_promotion"
        )
        self.promotions.upsert(promotions, batch.id, delete=batch.withdrawn)

    def result(self) -> DataFrame:
        self.summaries.compact()
        return self.promotions.compact()
