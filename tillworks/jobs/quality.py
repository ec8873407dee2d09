"""Data quality checks to run on the source files before downstream processing."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tillworks.errors import SPARK_EXCEPTIONS, SourceError, summarize_error
from tillworks.plans import profiling, quality, sketches
from tillworks.session import run_concurrently
from tillworks.sinks.files import Outputs
from tillworks.sources.database import Database, is_database, redact_credentials
from tillworks.sources.literals import create_literal_df
from tillworks.sources.schemas import CUSTOMERS, SOURCE_FILES, Table
from tillworks.sources.tables import (
    read_orders,
    read_shop_tables,
    read_table,
    scan_table,
)
from tillworks.storage import materialize


def profile_source_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Profile the source files: size, nulls, duplicate rows and keys, orphan keys and date range.

    Writes `source_profile.json`, which also lists each file's key and column types.
    """
    metrics = materialize(profiling.profile_tables(*read_shop_tables(spark, source)))
    Outputs(spark, output).report(
        "source_profile", profiling.build_profile_report(metrics)
    )
    return metrics


def approx_column_cardinality(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the cardinality of every source column in one scan to identify candidate keys."""
    estimates = (
        sketches.estimate_column_cardinality(scan_table(spark, source, table), table)
        for table in SOURCE_FILES
    )
    return reduce(DataFrame.union, estimates)


def join_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Check whether joining the sales to customers and products would drop or duplicate rows."""
    return quality.check_join_cardinality(*read_shop_tables(spark, source))


def repeated_key_report(spark: SparkSession, source: str) -> DataFrame:
    """List duplicate primary keys, whether their rows conflict, and the join fan-out they would cause."""
    return quality.find_duplicate_keys(*read_shop_tables(spark, source))


def orphan_keys(spark: SparkSession, source: str) -> DataFrame:
    """List orphan foreign keys in the sales, with the affected revenue and a likely match."""
    orders, customers, products = read_shop_tables(spark, source)
    return quality.find_orphan_keys(orders, customers, "customer_id").union(
        quality.find_orphan_keys(orders, products, "product_id")
    )


def dedupe_customers(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate customers to avoid join fan-out, keeping the first row per id and parsing dates."""
    return quality.deduplicate_customers(read_table(spark, source, CUSTOMERS))


def customer_master_drift(spark: SparkSession, source: str) -> DataFrame:
    """Compare the totals and state in the customer master with those derived from the sales."""
    return quality.compute_master_drift(
        read_orders(spark, source), read_table(spark, source, CUSTOMERS)
    )


def audit_order_amounts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Recompute each order's amount and quarantine orders with a mismatched or unverifiable amount.

    The amount should be quantity times price, plus shipping, minus the coupon. Writes passing rows
    unchanged to `audited_orders.parquet`, and failing rows with their finding to `amount_quarantine.parquet`.
    """
    out = Outputs(spark, output)
    orders = read_orders(spark, source)
    audited = quality.audit_amounts(orders)
    _, quarantined = run_concurrently(
        spark,
        partial(
            out.parquet,
            "audited_orders",
            audited.where("finding IS NULL").select(*orders.columns),
        ),
        partial(out.parquet, "amount_quarantine", audited.where("finding IS NOT NULL")),
    )
    return quality.summarize_amount_findings(quarantined)


def database_count_check(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    expected_customers: int = 40_000,
    expected_products: int = 2_000,
    expected_orders: int = 250_000,
    schema: str | None = None,
) -> DataFrame:
    """Check that the tables in a database or folder have the expected row counts.

    The result is PASS, CHECK if a count differs, or FAIL if a table cannot be read. Writes
    `count_check.json`, which also includes any error message. For a database source, the counts
    are pushed down and run against the tables in `schema`.
    """

    def count_rows(table: Table, expected: int) -> tuple:
        try:
            if is_database(source):
                return (
                    table.name,
                    Database(spark, source, schema).count(table),
                    expected,
                    None,
                )
            return table.name, scan_table(spark, source, table).count(), expected, None
        except (SourceError, *SPARK_EXCEPTIONS) as error:
            return (
                table.name,
                None,
                expected,
                redact_credentials(summarize_error(error)),
            )

    expected_counts = zip(
        SOURCE_FILES, (expected_customers, expected_products, expected_orders)
    )
    rows = run_concurrently(
        spark,
        *(partial(count_rows, table, expected) for table, expected in expected_counts),
    )
    counts = create_literal_df(
        spark,
        rows,
        "table_name string, row_count bigint, expected_rows bigint, error string",
    )
    return (
        Outputs(spark, output)
        .report("count_check", quality.check_row_counts(counts))
        .drop("error")
    )
