"""Count the charge requests within a time window after each card sale, without a range join.

Time is bucketed into slots of the window's length, so a sale's window covers the rest of its slot and
the start of the next. Each request emits up to two markers: `up_to` matches sales in its own slot up to
the request time, and `onward` matches sales in the previous slot at most one window earlier. A sale's
match count is the sum of two running totals in its slot, which has at most one row per second even for hot keys.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    extract,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from tillworks.functions.dates import epoch_seconds
from tillworks.functions.numbers import null_to_zero
from tillworks.functions.text import is_non_empty
from tillworks.operators.joins import lookup
from tillworks.plans.events import POSITION_COLUMNS, filter_timestamped_events
from tillworks.policy import CARD_MECHANISMS

SLOT_KEY = ["customer_id", "amount_cents", "slot"]


def is_card_sale() -> Column:
    return col("payment_method").isin(*CARD_MECHANISMS)


def _time_slot(second: Column, window_seconds: int) -> Column:
    return floor(second / window_seconds).alias("slot")


def get_card_sales(events: DataFrame, window_seconds: int) -> DataFrame:
    """Return timestamped card sales with their `amount_cents`, time `slot` and epoch `second`."""
    second = epoch_seconds("event_time")
    return filter_timestamped_events(events.where(is_card_sale())).select(
        *POSITION_COLUMNS,
        "order_id",
        "customer_id",
        F.round(col("total_amount") * 100).try_cast("long").alias("amount_cents"),
        _time_slot(second, window_seconds),
        second.alias("second"),
    )


def build_request_markers(requests: DataFrame, window_seconds: int) -> DataFrame:
    """Build markers for requests that have a customer id and an amount. Supports streaming input."""
    window_end = epoch_seconds("received_at")
    has_fractional_second = extract(lit("SECOND"), "received_at") % 1 != 0
    window_start = window_end + has_fractional_second.cast("int") - window_seconds
    spans_previous_slot = _time_slot(window_start, window_seconds) < _time_slot(
        window_end, window_seconds
    )
    bounds = requests.where(
        is_non_empty("customer_id") & isnotnull("amount_cents")
    ).withColumns(
        {"up_to": window_end, "onward": when(spans_previous_slot, window_start)}
    )
    markers = bounds.unpivot(
        ["request_id", "customer_id", "amount_cents"],
        ["up_to", "onward"],
        "reach",
        "second",
    )
    return markers.where("second IS NOT NULL").select(
        "*", _time_slot(col("second"), window_seconds)
    )


def matches(sales: DataFrame, markers: DataFrame) -> DataFrame:
    """Return the count and lowest id of the matching requests for each sale from `get_card_sales`."""
    timeline = markers.distinct().unionByName(
        sales.select(*SLOT_KEY, "second"), allowMissingColumns=True
    )
    up_to, onward = (
        when(col("reach") == direction, col("request_id"))
        for direction in ("up_to", "onward")
    )
    per_second = timeline.groupBy(*SLOT_KEY, "second").agg(
        count(up_to).alias("up_to_count"),
        F.min(up_to).alias("up_to_id"),
        count(onward).alias("onward_count"),
        F.min(onward).alias("onward_id"),
        bool_or(isnull("reach")).alias("has_sale"),
    )
    slot_window = Window.partitionBy(*SLOT_KEY)
    following = slot_window.orderBy(desc("second"))
    preceding = slot_window.orderBy("second")
    match_counts = per_second.select(
        *SLOT_KEY,
        "second",
        "has_sale",
        (
            F.sum("up_to_count").over(following) + F.sum("onward_count").over(preceding)
        ).alias("matching_requests"),
        least(
            F.min("up_to_id").over(following), F.min("onward_id").over(preceding)
        ).alias("first_request_id"),
    )
    return lookup(sales, match_counts.where("has_sale"), [*SLOT_KEY, "second"]).select(
        *POSITION_COLUMNS,
        "order_id",
        null_to_zero("matching_requests").alias("matching_requests"),
        "first_request_id",
    )
