"""Consumers that maintain running totals. Each micro-batch is aggregated and added to the stored totals."""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillworks.functions.dates import month_start
from tillworks.functions.numbers import exact_sum_or_zero, cast_decimals_to_double
from tillworks.functions.text import label
from tillworks.operators.dedupe import sum_per_key
from tillworks.operators.joins import semi_join, lookup, materialize_join_side
from tillworks.operators.ranking import top_per_group
from tillworks.plans.dashboard import revenue_sort_order
from tillworks.plans.events import (
    MECHANISM_FIELDS,
    POSITION_COLUMNS,
    ROLLUP_FIELDS,
    event_sums,
    rollup_from_sums,
    rollup_sums,
    filter_timestamped_events,
    with_mechanism,
)
from tillworks.plans.offsets import is_at_or_after_offsets, get_min_offsets
from tillworks.plans.sales import get_customer_tiers, with_category
from tillworks.session import run_concurrently
from tillworks.sinks.batch_tables import (
    BatchFolders,
    UpsertTable,
    RunningTotalsTable,
    month_part,
)
from tillworks.sources.event_log import EventLog
from tillworks.streaming.consumer import EventBatch, EventConsumer


class TotalsConsumer(EventConsumer):
    """Maintains `totals` grouped by `keys`. If `by_month` is set, partitions by the month of the first key (a date)."""

    keys: Sequence[str]
    by_month = False

    def __init__(self, log: EventLog, folder: str):
        super().__init__(log, folder)
        self.part = month_part(col(self.keys[0])) if self.by_month else None
        self.totals = RunningTotalsTable(
            self.spark, f"{self.folder}/totals", self.keys, self.part
        )

    @abstractmethod
    def increments(self, changes_df: DataFrame) -> DataFrame:
        """Aggregate weighted events into per-key increments for `event_count` and any other sums."""

    def apply(self, batch: EventBatch) -> None:
        self.totals.add(self.increments(batch.changes), batch.id)

    def result(self) -> DataFrame:
        return cast_decimals_to_double(self.totals.compact())


class CustomerTotals(TotalsConsumer):
    """Event count and revenue per customer."""

    fields = ("customer_id", "total_amount")
    keys = ("customer_id",)

    def increments(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.groupBy(*self.keys).agg(*event_sums(changes_df.weight))


class CustomerRollup(TotalsConsumer):
    """The five rollup metrics per customer. Malformed records are written to `quarantine`."""

    fields = ROLLUP_FIELDS
    keys = ("customer_id",)

    def increments(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.groupBy(*self.keys).agg(*rollup_sums(changes_df.weight))

    def apply(self, batch: EventBatch) -> None:
        run_concurrently(
            self.spark,
            lambda: self.totals.add(self.increments(batch.changes), batch.id),
            lambda: BatchFolders(self.spark, f"{self.folder}/quarantine").write(
                batch.unreadable, batch.id
            ),
        )

    def result(self) -> DataFrame:
        return rollup_from_sums(self.totals.compact())


class PaymentMechanismTotals(TotalsConsumer):
    """Event count and revenue per payment mechanism."""

    fields = (*MECHANISM_FIELDS, "total_amount")
    keys = ("mechanism",)

    def increments(self, changes_df: DataFrame) -> DataFrame:
        return (
            with_mechanism(changes_df)
            .groupBy(*self.keys)
            .agg(*event_sums(changes_df.weight))
        )


class DailyTotals(TotalsConsumer):
    """Daily totals by event time. Late events update their day's totals, with no limit on lateness."""

    fields = ("event_time", "total_amount", "quantity")
    keys = ("event_day",)
    by_month = True

    def __init__(self, log: EventLog, folder: str, threshold: float):
        super().__init__(log, folder)
        self.threshold = threshold

    def increments(self, changes_df: DataFrame) -> DataFrame:
        weight = col("weight")
        grouped_by_day = filter_timestamped_events(changes_df).groupBy(*self.keys)
        return grouped_by_day.agg(
            *event_sums(weight),
            exact_sum_or_zero(weight * col("quantity")).alias("quantity_total"),
            F.sum(
                when(col("total_amount") >= self.threshold, weight).otherwise(0)
            ).alias("high_value_count"),
        )


class SlidingPaymentMechanismTotals(TotalsConsumer):
    """Totals per payment mechanism over sliding windows of `days` days, with a one-day slide interval."""

    fields = ("event_time", *MECHANISM_FIELDS, "total_amount")
    keys = ("window_start", "mechanism")
    by_month = True

    def __init__(self, log: EventLog, folder: str, days: int):
        super().__init__(log, folder)
        self.days = days

    def increments(self, changes_df: DataFrame) -> DataFrame:
        # Pre-aggregate by day so that daily totals, rather than individual events, are replicated across windows.
        daily_df = (
            with_mechanism(filter_timestamped_events(changes_df))
            .groupBy("event_day", "mechanism")
            .agg(*event_sums(col("weight")))
        )
        window = F.window(
            col("event_day").cast("timestamp_ntz"), f"{self.days} days", "1 day"
        )
        windowed_df = daily_df.withColumn("window", window).select(
            col("window.start").cast("date").alias("window_start"),
            "mechanism",
            "event_count",
            "revenue",
        )
        return sum_per_key(windowed_df, self.keys)


class CategoryTotals(TotalsConsumer):
    """Monthly totals per product category and customer tier, using dimension values as of processing time.

    `bookings` stores each event's grouping keys, so that a retraction is subtracted from the original group.
    """

    fields = ("event_time", "customer_id", "product_id", "total_amount")
    keys = ("event_month", "category", "customer_tier")
    by_month = True

    def __init__(
        self, log: EventLog, folder: str, customers: DataFrame, products: DataFrame
    ):
        super().__init__(log, folder)
        self.tiers = get_customer_tiers(customers)
        self.products = products
        self.bookings = BatchFolders(self.spark, f"{self.folder}/bookings")

    def increments(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.groupBy(*self.keys).agg(*event_sums(col("weight")))

    def apply(self, batch: EventBatch) -> None:
        enriched_df = lookup(
            with_category(filter_timestamped_events(batch.added), self.products),
            self.tiers,
            "customer_id",
        )
        keyed_df = enriched_df.withColumns(
            {"event_month": month_start("event_day"), "customer_tier": label("tier")}
        )
        added_df = self.bookings.write(
            keyed_df.select(*POSITION_COLUMNS, *self.keys, "total_amount"), batch.id
        )
        changes_df = added_df.withColumn("weight", lit(1))
        if batch.withdrawn is not None:
            history_df = self.bookings.read(before=batch.id).where(
                is_at_or_after_offsets(get_min_offsets(batch.withdrawn))
            )
            changes_df = changes_df.union(
                semi_join(history_df, batch.withdrawn, POSITION_COLUMNS).withColumn(
                    "weight", lit(-1)
                )
            )
        self.totals.add(self.increments(changes_df), batch.id)


class TopCustomers(TotalsConsumer):
    """The top `count` customers by revenue per month. Each batch re-ranks only the affected months.

    Totals are stored for all customers because a refund can move a lower-ranked customer into the top `count`.
    """

    fields = ("event_time", "customer_id", "total_amount")
    keys = ("event_month", "customer_id")
    by_month = True

    def __init__(self, log: EventLog, folder: str, count: int):
        super().__init__(log, folder)
        self.count = count
        self.leaders = UpsertTable(
            self.spark,
            f"{self.folder}/leaders",
            ["event_month", "revenue_rank"],
            self.part,
        )

    def increments(self, changes_df: DataFrame) -> DataFrame:
        keyed_df = filter_timestamped_events(changes_df).withColumns(
            {
                "event_month": month_start("event_day"),
                "customer_id": label("customer_id"),
            }
        )
        return keyed_df.groupBy(*self.keys).agg(*event_sums(col("weight")))

    def apply(self, batch: EventBatch) -> None:
        increments_df = self.totals.add(self.increments(batch.changes), batch.id)
        affected_months_df = (
            None
            if batch.is_first
            else materialize_join_side(increments_df.select("event_month").distinct())
        )
        totals_df = self.totals.read(matching=affected_months_df)
        ranked_df = top_per_group(
            totals_df,
            ["event_month"],
            revenue_sort_order("customer_id"),
            self.count,
            "revenue_rank",
        )
        top_customers_df = ranked_df.select(
            *self.leaders.keys, "customer_id", "event_count", "revenue"
        )
        self.leaders.upsert(
            cast_decimals_to_double(top_customers_df),
            batch.id,
            delete=self.leaders.read(batch.id, affected_months_df),
        )

    def result(self) -> DataFrame:
        self.totals.compact()
        return self.leaders.compact()
