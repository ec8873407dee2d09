"""Jobs that build output tables from the source files and from incoming order files."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tillworks.errors import ValidationError
from tillworks.operators.joins import anti_join, materialize_join_side
from tillworks.plans import order_files, quality, trends, working_dataset
from tillworks.session import run_concurrently
from tillworks.sinks.batch_tables import UpsertTable
from tillworks.sinks.files import Outputs, VersionedTables
from tillworks.sources.deliveries import read_order_lines
from tillworks.sources.schemas import SOURCE_FILES, Table
from tillworks.sources.tables import read_orders, read_shop_tables, read_table
from tillworks.storage import materialize


def build_working_dataset(
    spark: SparkSession, source: str, output: str | None = None, *, strict: bool = False
) -> DataFrame:
    """Join each sale to its customer and product and write the denormalized, typed working table.

    Writes `working_dataset.parquet`, orders with orphan keys or invalid dates to
    `working_dataset_quarantine.parquet`, duplicate dimension ids to `repeated_ids.parquet`, and row
    counts to `working_dataset_report.json`. With `strict`, any quarantined order or duplicate id
    raises `ValidationError` before the working table is overwritten.
    """
    out = Outputs(spark, output)
    orders, customers, products = read_shop_tables(spark, source)
    valid_sales = working_dataset.usable_sales(orders, customers, products)
    write_table = partial(out.parquet, "working_dataset", valid_sales)
    issue_writers = (
        partial(
            out.parquet,
            "working_dataset_quarantine",
            working_dataset.get_rejected_sales(orders, customers, products),
        ),
        partial(
            out.parquet,
            "repeated_ids",
            working_dataset.find_duplicate_dimension_ids(customers, products),
        ),
    )
    if strict:
        rejected, duplicate_ids = run_concurrently(spark, *issue_writers)
        if not (rejected.isEmpty() and duplicate_ids.isEmpty()):
            message = f"{rejected.count()} orders cannot be used and {duplicate_ids.count()} ids are repeated"
            raise ValidationError(f"{message}; see {out.folder}.")
        stored_sales = write_table()
    else:
        rejected, duplicate_ids, stored_sales = run_concurrently(
            spark, *issue_writers, write_table
        )
    counts = working_dataset.count_remaining_rows(stored_sales, rejected).withColumn(
        "repeated_ids", duplicate_ids.agg(count("*")).scalar()
    )
    out.report("working_dataset_report", counts)
    return stored_sales


def write_orders_by_month(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    only_month: str | None = None,
) -> DataFrame:
    """Write the sales partitioned by month, so that each month can be read and overwritten independently.

    Writes `orders_by_month.parquet` and then refreshes the latest month, which is still open. With
    `only_month` (yyyy-MM), only that partition of an existing table is overwritten. Returns a summary
    of each monthly partition.
    """
    out = Outputs(spark, output)
    table = "orders_by_month"
    orders = trends.with_month_label(read_orders(spark, source))
    if only_month is None:
        # Rebalance so that small partitions get a single file and large ones are split across tasks.
        stored_orders = out.parquet(
            table, orders.hint("rebalance", "order_month"), split_by="order_month"
        )
        month = trends.get_latest_month(stored_orders)
    else:
        month = trends.validate_month(only_month)
    if month is not None:
        stored_orders = out.parquet_split(
            table, orders.where(col("order_month") == month), "order_month", month
        )
    return trends.build_month_inventory(stored_orders)


def export_source_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the three source tables to CSV and verify that they round-trip unchanged."""
    out = Outputs(spark, output)

    def export_table(table: Table) -> DataFrame:
        original = read_table(spark, source, table)
        out.csv(f"export/{table.name}", original)
        return quality.check_copy(
            original, read_table(spark, out.path("export"), table), table
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(export_table, table) for table in SOURCE_FILES)
        ),
    )


def resolve_csv_headers(spark: SparkSession, source: str) -> DataFrame:
    """Report the header-to-column mapping of each incoming order file and whether it is usable."""
    return order_files.resolve_headers(read_order_lines(spark, source))


def lenient_csv_totals(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate the incoming order files by payment mechanism without rejecting any lines."""
    return order_files.compute_lenient_totals(read_order_lines(spark, source))


def ingest_order_csv(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Incrementally ingest order files with varying headers into one typed table.

    Each run adds a version to `order_loads`, with valid lines in `orders.parquet` and the raw text
    of rejected lines in `quarantine.parquet`. Previously ingested files are skipped. Returns every
    line ingested so far with its status.
    """
    loads = VersionedTables(spark, Outputs(spark, output).path("order_loads"))

    def read_ingested_lines() -> DataFrame:
        rejected = loads.accumulated("quarantine").drop("line_text")
        return loads.accumulated("orders").unionByName(
            rejected, allowMissingColumns=True
        )

    lines = read_order_lines(spark, source)
    if loads.numbers():
        lines = anti_join(
            lines,
            materialize_join_side(read_ingested_lines().select("file_name").distinct()),
            "file_name",
        )
    parsed = materialize(order_files.parse_order_lines(lines))
    loads.add(
        orders=order_files.get_accepted_lines(parsed),
        quarantine=order_files.get_rejected_lines(parsed),
    )
    return read_ingested_lines()


def merge_csv_orders(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert incoming order files into the order table, inserting new orders and updating existing amounts.

    The table is stored in `merged_orders`. The first run initializes it from the sales file; later runs
    write only the orders present in the incoming files. Rejected lines go to `merge_quarantine.parquet`.
    """
    out = Outputs(spark, output)
    table = UpsertTable(spark, out.path("merged_orders"), ["order_id"])
    changes = materialize(
        order_files.parse_amount_changes(read_order_lines(spark, source))
    )
    orders = table.read(matching=changes.select("order_id"))
    if orders is None:
        orders = order_files.build_initial_orders(read_orders(spark, source))
    run_concurrently(
        spark,
        partial(
            table.upsert,
            order_files.merged_orders(orders, changes),
            table.next_batch_id(),
        ),
        partial(
            out.parquet, "merge_quarantine", order_files.get_rejected_lines(changes)
        ),
    )
    return table.compact().select(
        "order_id", "customer_id", "total_amount", "change_type", "change_file"
    )
