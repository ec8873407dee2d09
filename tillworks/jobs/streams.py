"""Incremental streaming jobs.

Each job processes the data that has arrived since its last run on the same output folder, then stops.
Its checkpoint, state and tables are stored under `consumers/<name>` in that folder. `files_per_batch`
sets the micro-batch size; results are independent of batch size and restarts.
"""

from pyspark.sql import DataFrame, SparkSession

from tillworks import policy
from tillworks.operators.ranking import top_rows
from tillworks.plans.dashboard import revenue_sort_order
from tillworks.sinks.files import Outputs
from tillworks.sources.event_log import EventLog
from tillworks.sources.file_stream import stream_table
from tillworks.sources.schemas import CHARGE_REQUESTS, CUSTOMERS, PRODUCTS
from tillworks.sources.tables import read_table
from tillworks.streaming import charges, customers, journals, orders, totals
from tillworks.streaming.daily_close import DailyClose


def _home(
    spark: SparkSession, output: str | None, consumer: str, **parameters: float
) -> str:
    """Return a consumer's folder path. Each set of `parameters` gets its own folder to keep results isolated."""
    param_suffix = "".join(
        f"/{name}={value:.15g}" for name, value in parameters.items()
    )
    return Outputs(spark, output).path(f"consumers/{consumer}{param_suffix}")


def stream_customer_revenue(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the per-customer revenue rollup, deduplicating redelivered events.

    Also exports the rollup, ordered by customer, as `stream_customer_revenue.csv`.
    """
    out = Outputs(spark, output)
    consumer = totals.CustomerRollup(
        EventLog.open(spark, source), _home(spark, out.folder, "customer_revenue")
    )
    rollup = consumer.catch_up(files_per_batch)
    out.csv("stream_customer_revenue", rollup.orderBy("customer_id"))
    return rollup


def stream_audit_trail(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append one audit entry, with the raw payload, for every event."""
    consumer = journals.AuditTrail(
        EventLog.open(spark, source), _home(spark, output, "audit_trail")
    )
    return consumer.catch_up(files_per_batch)


def stream_high_value_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    threshold: float = policy.HIGH_VALUE_THRESHOLD,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append one alert to a CSV folder for each sale of at least `threshold`.

    In the rare case that a later run supersedes an alert, the retraction is appended to the CSV folder `withdrawals`.
    """
    folder = _home(spark, output, "high_value", threshold=threshold)
    return journals.HighValueAlerts(
        EventLog.open(spark, source), folder, threshold
    ).catch_up(files_per_batch)


def late_consumer_payment_analytics(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    count: int = 100,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Rank payment mechanisms by revenue, using a new consumer that replays the full event history.

    Writes the ranking as `payment_analytics.csv`.
    """
    out = Outputs(spark, output)
    consumer = totals.PaymentMechanismTotals(
        EventLog.open(spark, source), _home(spark, out.folder, "payment_analytics")
    )
    ranking = top_rows(
        consumer.catch_up(files_per_batch),
        revenue_sort_order("mechanism"),
        count,
        "revenue_rank",
    )
    out.csv("payment_analytics", ranking)
    return ranking


def stream_daily_revenue(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    threshold: float = policy.HIGH_VALUE_THRESHOLD,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain daily revenue and sale counts, updating past days when late events arrive."""
    folder = _home(spark, output, "daily_revenue", threshold=threshold)
    return totals.DailyTotals(EventLog.open(spark, source), folder, threshold).catch_up(
        files_per_batch
    )


def stream_daily_close(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    grace_days: int = 1,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Finalize each day's revenue after `grace_days`, and route later arrivals to a separate output."""
    folder = _home(spark, output, "daily_close", grace_days=grace_days)
    return DailyClose(EventLog.open(spark, source), folder, grace_days).catch_up(
        files_per_batch
    )


def stream_sliding_payment_revenue(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    days: int = 7,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Aggregate revenue per payment mechanism over sliding windows of `days` days with a one-day slide."""
    folder = _home(spark, output, "sliding_payment_revenue", days=days)
    return totals.SlidingPaymentMechanismTotals(
        EventLog.open(spark, source), folder, days
    ).catch_up(files_per_batch)


def stream_category_revenue(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Enrich events with product category and customer tier, and aggregate monthly revenue by those dimensions."""
    dimensions = read_table(spark, source, CUSTOMERS), read_table(
        spark, source, PRODUCTS
    )
    folder = _home(spark, output, "category_revenue")
    return totals.CategoryTotals(
        EventLog.open(spark, source), folder, *dimensions
    ).catch_up(files_per_batch)


def stream_top_customers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    count: int = 25,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each month's top `count` customers by revenue."""
    folder = _home(spark, output, "top_customers", count=count)
    return totals.TopCustomers(EventLog.open(spark, source), folder, count).catch_up(
        files_per_batch
    )


def stream_purchase_sessions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    gap_minutes: int = 30,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Group each customer's sales into sessions that end after `gap_minutes` of inactivity."""
    folder = _home(spark, output, "purchase_sessions", gap_minutes=gap_minutes)
    return customers.PurchaseSessions(
        EventLog.open(spark, source), folder, gap_minutes
    ).catch_up(files_per_batch)


def stream_vip_promotions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Detect the sale that qualifies each customer for the loyalty offer."""
    folder = _home(spark, output, "vip_promotions", orders=policy.VIP_ORDERS)
    return customers.Promotions(
        EventLog.open(spark, source), folder, policy.VIP_ORDERS
    ).catch_up(files_per_batch)


def stream_order_upsert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert events into the current orders table, keeping the most recently delivered record for each order."""
    folder = _home(spark, output, "current_orders")
    return orders.update_current_orders(
        EventLog.open(spark, source), folder, files_per_batch
    )


def stream_charge_ledger(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a ledger with one charge per idempotency key, and count retries with a conflicting amount."""
    requests = stream_table(spark, source, CHARGE_REQUESTS, files_per_batch)
    return charges.update_ledger(requests, _home(spark, output, "charge_ledger"))


def stream_sale_charge_match(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    window_minutes: int = 15,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Match card sales with subsequent charge requests to find sales that were never charged."""
    event_log = EventLog.open(spark, source)
    requests = stream_table(spark, source, CHARGE_REQUESTS, files_per_batch)
    folder = _home(spark, output, "charge_matches", window_minutes=window_minutes)
    return charges.ChargeMatches(event_log, folder, requests, window_minutes).catch_up(
        files_per_batch
    )
