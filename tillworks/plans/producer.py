"""Build log records from sales and repartition existing logs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    struct,
    to_json,
    unix_date,
    when,
)

from tillworks.functions.dates import parse_day
from tillworks.functions.identifiers import log_partition_of, sale_event_id
from tillworks.functions.numbers import null_to_zero, replace_nans_with_null
from tillworks.functions.text import label, null_to_empty
from tillworks.operators.dedupe import first_per_key
from tillworks.operators.joins import (
    lookup,
    materialize_join_side,
    suffix_conflicting_columns,
)
from tillworks.operators.ordering import number_wide_rows, running_sum
from tillworks.plans.events import POSITION_COLUMNS, with_payload_fields
from tillworks.plans.offsets import end_offsets, offset_block
from tillworks.plans.sales import deduplicate_source
from tillworks.policy import SALE_EVENT_TYPE
from tillworks.sources.schemas import FILE_ROW
from tillworks.storage import materialize

_ENVELOPE_COLUMNS = [*POSITION_COLUMNS, "msg_key"]
# Sentinel day that sorts orders without a valid date last.
_UNDATED_SORT_KEY = 2**31 - 1


def build_enriched_events(
    orders: DataFrame, customers: DataFrame, products: DataFrame, num_partitions: int
) -> DataFrame:
    """Build one event per order, enriched with the customer's state and city and the product's category and brand."""
    customer_dim = deduplicate_source(customers, "customer_id", "state", "city")
    product_dim = deduplicate_source(products, "product_id", "category", "brand")
    sales = lookup(
        orders,
        suffix_conflicting_columns(customer_dim, orders, "customer_id", "_customer"),
        "customer_id",
    )
    sales = lookup(
        sales,
        suffix_conflicting_columns(product_dim, sales, "product_id", "_product"),
        "product_id",
    )
    return _build_sequenced_events(sales, orders, num_partitions)


def with_log_partition(sales: DataFrame, num_partitions: int) -> DataFrame:
    """Add `log_partition`, using `customer_id` as the partition key."""
    return sales.withColumn(
        "log_partition", log_partition_of(null_to_empty("customer_id"), num_partitions)
    )


def _build_sequenced_events(
    sales: DataFrame, orders: DataFrame, num_partitions: int
) -> DataFrame:
    """Build one event per sale, keyed by customer, with offsets in chronological order within each partition.

    A log partition is far too large for one task, so offsets are assigned range by range. The ranges
    are computed from the unenriched `orders`, so the wide `sales` rows derived from them are shuffled only once.
    """
    day = coalesce(unix_date(parse_day("order_date")), lit(_UNDATED_SORT_KEY))
    wide_df, keys_df = (
        with_log_partition(df, num_partitions).withColumn("day", day)
        for df in (sales, orders)
    )
    sequenced_df = replace_nans_with_null(
        number_wide_rows(
            wide_df,
            keys_df,
            "log_partition",
            ["day", "order_id", FILE_ROW],
            "log_offset",
        )
    )
    time_suffix = when(col("day") != _UNDATED_SORT_KEY, "T00:00:00").otherwise("")
    return sequenced_df.withColumns(
        {
            "msg_key": null_to_empty("customer_id"),
            "event_id": sale_event_id("order_id"),
            "event_type": lit(SALE_EVENT_TYPE),
            "event_time": concat("order_date", time_suffix),
            "payment_method": label("payment_mode"),
            "mechanism": label("payment_mode"),
            "total_amount": null_to_zero("total_amount"),
            "quantity": null_to_zero("quantity").cast("double"),
        }
    ).drop("day", FILE_ROW)


def serialize_events(events: DataFrame) -> DataFrame:
    """Convert events to log records, serializing all non-envelope columns into a JSON payload."""
    payload = struct(
        *(name for name in events.columns if name not in _ENVELOPE_COLUMNS)
    )
    return events.select(
        *_ENVELOPE_COLUMNS,
        to_json(payload, {"ignoreNullFields": "false"}).alias("payload")
    )


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Keep the first row per `order_id`, retaining the `file_row` column."""
    return first_per_key(orders, ["order_id"], [FILE_ROW])


def build_backfill_events(
    orders: DataFrame, log: DataFrame, num_partitions: int
) -> DataFrame:
    """Build events for orders with no parseable log record, starting at each partition's end offset."""
    # Anti-join on IDs first to avoid shuffling wide rows in the usual case where few orders are missing.
    logged_ids = with_payload_fields(log, ["order_id"]).select("order_id").distinct()
    missing_ids = materialize_join_side(
        orders.select("order_id").distinct().join(logged_ids, "order_id", "left_anti")
    )
    missing_orders = materialize(
        deduplicate_orders(lookup(orders, missing_ids, "order_id", "inner"))
    )
    events = lookup(
        _build_sequenced_events(missing_orders, missing_orders, num_partitions),
        materialize_join_side(end_offsets(log)),
        "log_partition",
    )
    return events.withColumn(
        "log_offset", col("log_offset") + null_to_zero("end_offset")
    ).drop("end_offset")


def rerouted(log: DataFrame, num_partitions: int) -> DataFrame:
    """Reassign records to `num_partitions` partitions with new offsets, retaining the old partition and offset."""
    reassigned_df = log.withColumnsRenamed(
        {"log_partition": "old_partition", "log_offset": "old_offset"}
    ).withColumn("log_partition", log_partition_of("msg_key", num_partitions))
    sort_cols = ["old_offset", "old_partition"]
    sequenced_df = running_sum(
        reassigned_df,
        ["log_partition"],
        sort_cols,
        lit(1),
        "log_offset",
        offset_block(log, "old_offset"),
    )
    return sequenced_df.withColumn("log_offset", col("log_offset") - 1)
