"""Maintains a table of current orders by upserting the latest record for each order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tillworks.operators.dedupe import last_per_key
from tillworks.plans.events import POSITION_COLUMNS, with_payload_fields
from tillworks.sinks.batch_tables import UpsertTable
from tillworks.sources.event_log import EventLog
from tillworks.streaming.runner import process_available_batches

_ORDER_FIELDS = ("customer_id", "order_status", "total_amount")


def update_current_orders(
    log: EventLog, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Upsert new log records into the orders table in `folder` and return the table.

    The state store holds the latest record for each order, so an older record that arrives out of
    order is never written to the table.
    """
    stream = log.stream(files_per_batch)
    records_df = with_payload_fields(stream.rows, ["order_id", *_ORDER_FIELDS])
    order_records_df = records_df.where("order_id IS NOT NULL").select(
        "order_id", *POSITION_COLUMNS, *_ORDER_FIELDS
    )
    latest_df = last_per_key(
        order_records_df,
        ["order_id"],
        ["log_offset", "log_partition"],
        deliveries=count("*"),
    )
    folder = log.within(folder)
    orders_table = UpsertTable(log.spark, f"{folder}/orders", ["order_id"])
    process_available_batches(latest_df, stream.tasks, folder, orders_table.upsert)
    return orders_table.compact()
