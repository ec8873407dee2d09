"""Jobs that compute revenue in multiple ways and reconcile the results."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillworks.jobs import revenue, services, streams
from tillworks.plans import events, producer, reconciliation
from tillworks.policy import LOG_PARTITIONS
from tillworks.session import run_concurrently
from tillworks.sinks.files import Outputs
from tillworks.sources.deliveries import read_exports, read_rollup_files
from tillworks.sources.event_log import EventLog
from tillworks.sources.group_offsets import empty_group_offsets
from tillworks.sources.tables import read_orders, read_shop_tables
from tillworks.storage import materialize
from tillworks.streaming.groups import ShopGroups


def validate_rollup(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate the exported batch rollup against the baseline for each month.

    Writes `export_validation.json`.
    """
    exports = read_exports(spark, source, ["batch", "baseline"])
    return Outputs(spark, output).report(
        "export_validation",
        reconciliation.validate_batch_rollup(exports, ["export_month"]),
    )


def reconcile_three_way(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Reconcile the exported baseline, stream and service rollups pairwise, with a result per month.

    Writes `three_way_reconciliation.json`.
    """
    exports = read_exports(spark, source, reconciliation.THREE_SYSTEMS)
    return Outputs(spark, output).report(
        "three_way_reconciliation", reconciliation.compare_systems_pairwise(exports)
    )


def export_key_membership(spark: SparkSession, source: str) -> DataFrame:
    """Report which customers appear in the exported baseline rollup, the stream rollup, or both."""
    return reconciliation.compare_key_membership(
        read_exports(spark, source, ["baseline", "stream"])
    )


def export_differences(spark: SparkSession, source: str) -> DataFrame:
    """List mismatches between the exports and the baseline by customer and measure, to diagnose a FAIL."""
    return reconciliation.find_baseline_mismatches(
        read_exports(spark, source, ["baseline"])
    )


def order_log_differences(spark: SparkSession, source: str) -> DataFrame:
    """Find orders that are missing from either the sales file or the log, or whose amounts differ."""
    return reconciliation.find_order_mismatches(
        read_orders(spark, source), EventLog.open(spark, source).read()
    )


def reconcile_batch_stream(
    spark: SparkSession, source: str, output: str | None = None, *, stored: bool = False
) -> DataFrame:
    """Reconcile the stream rollup with the batch rollup of the sales file across all five measures.

    The stream rollup is computed from the log. With `stored`, it is read from the revenue consumer
    group's store in the output folder instead, so that corruption in the store is also detected.
    Writes `batch_stream_reconciliation.json`.
    """
    out = Outputs(spark, output)
    log = EventLog.open(spark, source)
    stream_sums = (
        ShopGroups(log, out, empty_group_offsets(log)).stored_sums()
        if stored
        else events.compute_customer_sums(log.read())
    )
    report = reconciliation.compare_batch_to_stream(
        reconciliation.compute_batch_sums(*read_shop_tables(spark, source)), stream_sums
    )
    return out.report("batch_stream_reconciliation", report)


def event_flow_end_to_end(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    resume: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Produce a new event log from the sales file, run the three consumers and validate the results.

    Writes `sale_log.parquet`, the consumers' outputs in `groups`, `consumer_lag.csv` and
    `event_flow_report.json`. With `resume`, an interrupted run continues from its existing log and
    offsets instead of starting over.
    """
    out = Outputs(spark, output)
    orders, customers, products = read_shop_tables(spark, source)
    log = EventLog.written_in(spark, out.folder) if resume else None
    if log is None:
        # The producer reads the orders several times, so materialize them to avoid repeating the shuffle.
        deduped_orders = materialize(producer.deduplicate_orders(orders))
        sale_events = producer.build_enriched_events(
            deduped_orders, customers, products, LOG_PARTITIONS
        )
        log = EventLog.create(
            producer.serialize_events(sale_events), out.folder, "parquet"
        )
    groups = ShopGroups(log, out, empty_group_offsets(log))
    groups.catch_up(files_per_batch)
    batch_sums = reconciliation.compute_batch_sums(orders, customers, products)
    checks = reconciliation.check_pass_conditions(
        batch_sums, groups.rollup.totals.read(), groups.publish_positions()
    )
    return out.report("event_flow_report", checks)


def three_model_revenue_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    compare_only: bool = False,
) -> DataFrame:
    """Compute revenue per customer with the batch, stream and service jobs, and compare the results.

    Each system writes `<system>_customer_revenue.csv`, and the comparison reads those files; with
    `compare_only` they must already exist. Writes each system's totals to `three_model_report.json`.
    """
    out = Outputs(spark, output)
    jobs_by_system = {
        "batch": revenue.customer_revenue,
        "stream": streams.stream_customer_revenue,
        "service": services.service_customer_revenue,
    }
    if not compare_only:
        run_concurrently(
            spark,
            *(
                partial(job, spark, source, out.folder)
                for job in jobs_by_system.values()
            ),
        )
    rollups = read_rollup_files(spark, out.folder, list(jobs_by_system))
    out.report("three_model_report", reconciliation.compute_system_totals(rollups))
    return reconciliation.check_system_agreement(rollups, list(jobs_by_system))
