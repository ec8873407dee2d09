"""Event-time start points, coverage summaries and determinism checks for replays."""

from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, struct

from tillworks.functions.numbers import null_to_zero
from tillworks.plans.quality import verdict


def _find_value_at_rank(counts: DataFrame, value_col: str) -> DataFrame:
    """Return the `value_col` bucket containing the zero-based rank `place`, and the rank within that bucket."""
    preceding_count = F.sum("count").over(Window.orderBy(value_col)) - col("count")
    relative_ranks = counts.withColumn("place", col("place") - preceding_count)
    return relative_ranks.where("place >= 0 AND place < count").select(
        value_col, "place"
    )


def find_time_at_quantile(events: DataFrame, quantile: float) -> DataFrame:
    """Return the exact event time at zero-based rank floor(quantile * n) of n events, as at most one row.

    Only aggregated counts are sorted: daily counts locate the day, then that day's per-second
    counts locate the time.
    """
    fraction = Fraction(str(quantile))
    target_rank = expr(
        f"sum(count) OVER () * {fraction.numerator} div {fraction.denominator}"
    )
    day = _find_value_at_rank(
        events.groupBy("event_day").count().withColumn("place", target_rank),
        "event_day",
    )
    day_events = events.withColumn("found", day.select(struct("*")).scalar()).where(
        "event_day = found.event_day"
    )
    counts_per_second = day_events.groupBy("event_time", "found.place").count()
    return _find_value_at_rank(counts_per_second, "event_time").select("event_time")


def with_replay_start(
    events: DataFrame, start_time: datetime | None, skip_fraction: float
) -> DataFrame:
    """Add `replay_from`: `start_time` if given, otherwise the event time at the `skip_fraction` quantile."""
    if start_time is None:
        start_time = (
            find_time_at_quantile(events, skip_fraction)
            .agg(F.max("event_time"))
            .first()[0]
        )
    # Pass the timestamp as a string to avoid time zone conversion.
    return events.withColumn(
        "replay_from", lit(start_time and start_time.isoformat()).cast("timestamp_ntz")
    )


def summarize_replay(events: DataFrame) -> DataFrame:
    """Return one row with a partial replay's start time and its replayed and total event counts."""
    return events.selectExpr(
        "max(replay_from) AS replay_from",
        "count_if(event_time >= replay_from) AS replayed_events",
        "count(*) AS total_events",
    )


def check_determinism(customer_results: DataFrame) -> DataFrame:
    """Return one row with a full replay's counts and whether a second replay matched for every customer."""
    return customer_results.agg(
        null_to_zero(F.sum("event_count")).alias("events"),
        count("*").alias("groups"),
        verdict(count_if(~col("replays_identical")) == 0).alias("result"),
    )
