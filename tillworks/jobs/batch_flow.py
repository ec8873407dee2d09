"""End-to-end batch pipeline, with control totals that account for every order."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillworks.errors import ValidationError
from tillworks.jobs import datasets, partitioning, quality
from tillworks.plans import baseline, layout, reconciliation, rollups
from tillworks.session import run_concurrently
from tillworks.sinks.files import Outputs
from tillworks.sources.schemas import CUSTOMERS, ORDERS, PRODUCTS
from tillworks.sources.tables import is_parquet, read_orders, read_shop_tables


def batch_flow_end_to_end(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    partition_counts: Sequence[int] = (2, 4, 8),
) -> DataFrame:
    """Profile the sources, write the working dataset, and validate its rollup at several partition counts.

    Stages run in order, and any failure aborts the pipeline. Non-Parquet sources are staged in
    `sources` once. In addition to the outputs of `profile_source_files`, `partition_key_profile` and
    `build_working_dataset`, writes `partition_sizes.csv`, each rollup under `rollups`, and
    `flow_validation.json`. Returns the control totals of each stage's stored table.
    """
    out = Outputs(spark, output)
    source = _ensure_parquet_source(spark, source, out)
    profiling_jobs = (quality.profile_source_files, partitioning.partition_key_profile)
    run_concurrently(
        spark, *(partial(job, spark, source, out.folder) for job in profiling_jobs)
    )
    working_df = datasets.build_working_dataset(spark, source, out.folder)
    partition_sizes = layout.compute_hash_partition_balance(
        working_df.groupBy("customer_id").count(), partition_counts
    )
    accounts = baseline.customer_accounts(
        working_df, *read_shop_tables(spark, source)[1:]
    )
    _, baseline_rollup, *results = run_concurrently(
        spark,
        partial(out.csv, "partition_sizes", partition_sizes),
        partial(out.parquet, "rollups/baseline", baseline.rollup(accounts)),
        *(
            partial(_write_partitioned_rollup, partitions, out)
            for partitions in partition_counts
        ),
    )
    parallel_rollups = {
        f"parallel_{partitions}": result
        for partitions, result in zip(partition_counts, results)
    }
    rollup_pairs = {
        stage: reconciliation.union_rollups(batch=result, baseline=baseline_rollup)
        for stage, result in parallel_rollups.items()
    }
    report = out.report(
        "flow_validation",
        reconciliation.validate_batch_rollup(
            reconciliation.union_stages(**rollup_pairs), ["stage"]
        ),
    )
    if failed_stages := [
        row.stage for row in report.where("result != 'PASS'").collect()
    ]:
        raise ValidationError(
            f"The rollups {sorted(failed_stages)} differ from their baseline; see {out.folder}."
        )
    quarantine_df = spark.read.parquet(out.path("working_dataset_quarantine.parquet"))
    orders_by_stage = {
        "source": read_orders(spark, source),
        "working": working_df,
        "quarantine": quarantine_df,
    }
    return reconciliation.compute_control_totals(
        orders_by_stage, {"baseline": baseline_rollup, **parallel_rollups}
    )


def _ensure_parquet_source(spark: SparkSession, source: str, out: Outputs) -> str:
    """Stage non-Parquet tables as Parquet and return the new source, so they are parsed or fetched only once."""
    staging_dirs = []
    for table, df in zip(
        (ORDERS, CUSTOMERS, PRODUCTS), read_shop_tables(spark, source)
    ):
        if not is_parquet(spark, source, table):
            out.parquet(f"sources/{table.name}/{table.name}", df)
            staging_dirs.append(out.path(f"sources/{table.name}"))
    return ",".join([*staging_dirs, source])


def _write_partitioned_rollup(partitions: int, out: Outputs) -> DataFrame:
    """Write the working dataset's customer rollup using exactly `partitions` shuffle partitions.

    The shuffle partition count is set in a separate session. Repartitioning the sales instead would
    bypass map-side partial aggregation and send all rows for a hot customer key to one task.
    """
    session = out.spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    name = f"rollups/parallel_{partitions}"
    working_df = session.read.parquet(out.path("working_dataset.parquet"))
    return out.parquet(name, rollups.rollup(working_df))
