"""Consumer group progress reports, based on metrics sampled per batch and partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    greatest,
    lit,
    localtimestamp,
    max_by,
    octet_length,
    struct,
    timestamp_diff,
    when,
)

from tillworks.functions.numbers import (
    EXACT_DECIMAL_TYPE,
    exact_sum_or_zero,
    null_to_zero,
    safe_divide,
)
from tillworks.operators.dedupe import sum_per_key
from tillworks.plans.events import POSITION_COLUMNS
from tillworks.plans.offsets import Offsets, build_offsets_table, is_unread
from tillworks.sources.literals import create_literal_df

BATCH_SAMPLE_SCHEMA = (
    "consumer_group string, run int, batch_id int, sampled_at timestamp_ntz, seconds double, log_partition int, "
    f"records_read bigint, unreadable bigint, processed bigint, revenue_seen {EXACT_DECIMAL_TYPE}, committed_offset bigint"
)


def build_batch_sample(
    records: DataFrame, changes: DataFrame, malformed_records: DataFrame
) -> DataFrame:
    """Compute a batch's read, malformed and processed counts, revenue and commit offset per partition."""
    combined_df = (
        changes.selectExpr("log_partition", "weight", "weight * total_amount AS amount")
        .unionByName(records.select(*POSITION_COLUMNS), allowMissingColumns=True)
        .unionByName(
            malformed_records.selectExpr("log_partition", "true AS is_unreadable"),
            allowMissingColumns=True,
        )
    )
    return combined_df.groupBy("log_partition").agg(
        count("log_offset").alias("records_read"),
        count("is_unreadable").alias("unreadable"),
        null_to_zero(F.sum("weight")).alias("processed"),
        exact_sum_or_zero("amount").alias("revenue_seen"),
        (F.max("log_offset") + 1).alias("committed_offset"),
    )


def compute_committed_offsets(
    start_offsets: DataFrame, samples: DataFrame
) -> DataFrame:
    """Return the latest committed offset per group and partition, or the start offset if nothing was read."""
    offsets = start_offsets.unionByName(samples.select(*start_offsets.columns))
    return offsets.groupBy("consumer_group", "log_partition").agg(
        F.max("committed_offset").alias("committed_offset")
    )


def summarize_run(
    groups: Sequence[str], samples: DataFrame, lag: DataFrame
) -> DataFrame:
    """Return one row per group with this run's totals, throughput and remaining lag."""
    metric_cols = ["records_read", "unreadable", "processed", "revenue_seen"]
    batch_totals = _sum_per_batch(samples.where("in_this_run"), metric_cols)
    combined_df = (
        create_literal_df(
            samples.sparkSession, [[group] for group in groups], "consumer_group string"
        )
        .unionByName(batch_totals, allowMissingColumns=True)
        .unionByName(
            lag.where(col("consumer_group").isin(*groups)), allowMissingColumns=True
        )
    )
    sum_exprs = (
        null_to_zero(F.sum(name)).alias(name)
        for name in (*metric_cols, "seconds", "pending_records")
    )
    return (
        combined_df.groupBy("consumer_group")
        .agg(*sum_exprs)
        .selectExpr(
            "consumer_group",
            "records_read",
            "unreadable",
            "records_read - unreadable - processed AS duplicates_skipped",
            "processed",
            "CAST(revenue_seen AS DOUBLE) AS revenue_seen",
            "pending_records AS final_lag",
            "try_divide(records_read, seconds) AS records_per_second",
        )
    )


def _sum_per_batch(samples: DataFrame, metric_cols: Sequence[str]) -> DataFrame:
    key_cols = ["consumer_group", "run", "batch_id", "sampled_at", "seconds"]
    return sum_per_key(samples.select(*key_cols, *metric_cols), key_cols)


def build_lag_sample(
    lag: DataFrame,
    previous_samples: DataFrame,
    max_lag: int,
    failed_groups: Sequence[str],
) -> DataFrame:
    """Build the next lag sample for each group in `lag`, following its latest row in `previous_samples`.

    Offsets are summed across partitions, and throughput is based on the committed offset delta since that
    sample. `alarm` is the first that applies: `failed` for `failed_groups`, `past_end` if a committed offset
    exceeds the log end offset, `stalled` if the previous sample had a backlog and the offsets are unchanged,
    and `lagging` if more than `max_lag` records are pending.
    """
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("end_offset", "committed_offset", "pending_records")
    )
    current_lag = lag.groupBy("consumer_group").agg(
        *sum_exprs, bool_or(col("offset_lag") < 0).alias("past_end")
    )
    latest_samples = previous_samples.groupBy("consumer_group").agg(
        max_by(struct("*"), "sample_no").alias("last")
    )
    sampled_at = localtimestamp()
    offset_delta = col("committed_offset") - col("last.committed_offset")
    elapsed_seconds = (
        timestamp_diff("MICROSECOND", col("last.sampled_at"), sampled_at) / 1e6
    )
    alarm = (
        when(col("consumer_group").isin(list(failed_groups)), "failed")
        .when(col("past_end"), "past_end")
        .when((col("last.pending_records") > 0) & (offset_delta == 0), "stalled")
        .when(col("pending_records") > max_lag, "lagging")
    )
    return current_lag.join(latest_samples, "consumer_group", "left").select(
        "consumer_group",
        null_to_zero(col("last.sample_no") + 1).alias("sample_no"),
        sampled_at.alias("sampled_at"),
        "end_offset",
        "committed_offset",
        "pending_records",
        safe_divide(greatest(offset_delta, lit(0)), elapsed_seconds).alias(
            "offsets_per_second"
        ),
        alarm.alias("alarm"),
    )


def build_recovery_report(
    log: DataFrame, audit_entries: DataFrame, group: str, start: Offsets
) -> DataFrame:
    """Report a restarted consumer's initial backlog and reconcile its audit entries with the log, per partition."""
    log_counts = log.groupBy("log_partition").agg(
        count_if(is_unread(start)).alias("backlog_before"),
        count("*").alias("records_in_log"),
    )
    payload_size = F.max(octet_length("payload")).alias("size")
    delivery_counts = audit_entries.groupBy(*POSITION_COLUMNS).agg(
        count("*").alias("copies"), payload_size
    )
    audit_totals = delivery_counts.groupBy("log_partition").agg(
        count("*").alias("records_audited"),
        F.sum("size").alias("payload_bytes"),
        F.sum("copies").alias("entries_written"),
    )
    reconciliation = log_counts.join(audit_totals, "log_partition", "left")
    return (
        reconciliation.join(
            build_offsets_table(log.sparkSession, group, start), "log_partition", "left"
        )
        .fillna(0)
        .selectExpr(
            "log_partition",
            "committed_offset AS committed_before",
            *reconciliation.columns[1:],
            "entries_written - records_audited AS redelivered",
            "records_in_log - records_audited AS final_lag",
        )
    )
