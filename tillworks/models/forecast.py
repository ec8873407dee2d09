"""Daily sales forecast based on the recent weekly level and day-of-week seasonality.

The level is the median of the last few weeks, so a single holiday week does not skew the forecast.
Weekday shares and average order value are more stable, so they are estimated from the full history,
using exponentially decaying weights with a one-year half-life.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    floor,
    get,
    greatest,
    lit,
    median,
    pmod,
    when,
)

from tillworks.functions.numbers import null_to_zero, safe_divide
from tillworks.plans.sales import get_dated_orders, order_totals
from tillworks.storage import materialize

LEVEL_WEEKS = 4
HALF_LIFE_DAYS = 364


def forecast_daily_sales(orders: DataFrame, first_day: date, days: int) -> DataFrame:
    """Forecast `days` days using the orders before `first_day`, and return forecasts alongside actuals."""
    calendar = orders.sparkSession.range(-7 * LEVEL_WEEKS, days, numPartitions=1).toDF(
        "day"
    )
    day_offset = datediff("order_date", lit(first_day)).alias("day")
    totals = get_dated_orders(orders).groupBy(day_offset).agg(*order_totals())
    series = materialize(
        calendar.join(totals, "day", "full")
        .fillna(0)
        .withColumn("weekday", pmod("day", 7))
    )

    history = series.where("day < 0")
    weekly_orders = history.groupBy(floor(col("day") / 7).alias("week")).agg(
        F.sum("order_count").alias("orders")
    )
    level = (
        weekly_orders.where(col("week") >= -LEVEL_WEEKS).agg(median("orders")).scalar()
    )
    weight = F.pow(lit(2.0), col("day") / HALF_LIFE_DAYS)
    weighted = history.withColumns(
        {name: col(name) * weight for name in ("order_count", "revenue")}
    )
    weekday_counts = (
        F.sum(when(col("weekday") == weekday, col("order_count")))
        for weekday in range(7)
    )
    shares = weighted.agg(
        array(*(safe_divide(count, F.sum("order_count")) for count in weekday_counts))
    ).scalar()
    avg_order_value = weighted.agg(
        greatest(safe_divide(F.sum("revenue"), F.sum("order_count")), lit(0))
    ).scalar()

    expected_orders = null_to_zero(level * get(shares, col("weekday").cast("int")))
    return series.where(col("day").between(0, days - 1)).select(
        date_add(lit(first_day), col("day").cast("int")).alias("order_date"),
        col("order_count").alias("actual_orders"),
        col("revenue").cast("double").alias("actual_revenue"),
        expected_orders.alias("forecast_orders"),
        (expected_orders * avg_order_value).alias("forecast_revenue"),
    )
