"""Consumer groups resume, reset, recover and report progress independently of each other."""

import shutil
import time
from datetime import datetime
from pathlib import Path

import pytest

from tests.expected import assert_matches_sql, assert_same_rows
from tests.shop import (
    append_files,
    generate_dirty_tables,
    make_log_record,
    write_tables,
)
from tillworks.errors import SourceError, ValidationError
from tillworks.jobs import consumer_groups, event_log, reconciliation
from tillworks.sinks.batch_tables import RunningTotalsTable
from tillworks.sinks.files import Outputs
from tillworks.sources.csv_files import read_csv
from tillworks.streaming.totals import CustomerRollup


def make_sale_record(partition, offset, event_id, total_amount=6000.0):
    return make_log_record(
        partition,
        offset,
        event_id=event_id,
        customer_id="C1",
        total_amount=total_amount,
    )


def make_committed_offset(group, partition, offset):
    return {
        "consumer_group": group,
        "log_partition": partition,
        "committed_offset": offset,
    }


def snapshot_files(folder):
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def test_groups_resume_commit_offsets_and_reset(spark, tmp_path, output):
    source_dir = tmp_path / "source"
    log = [
        make_sale_record(0, 0, "a"),
        make_sale_record(0, 4, "b"),
        make_sale_record(0, 5, "a"),
        make_log_record(1, 0, "made-up garbage"),
    ]
    source = append_files(
        source_dir,
        sale_log=log,
        group_offsets=[
            make_committed_offset("revenue", 0, 1),
            make_committed_offset("alerts", 0, 3),
        ],
    )
    source_snapshot = snapshot_files(source_dir)

    assert_same_rows(
        consumer_groups.run_consumer_groups(spark, source, output).collect(),
        [
            ("revenue", 3, 1, 1, 1, 6000.0, 0),
            ("audit", 4, 1, 1, 2, 12000.0, 0),
            ("alerts", 3, 1, 1, 1, 6000.0, 0),
        ],
    )
    assert snapshot_files(source_dir) == source_snapshot
    epoch_dir = f"{output}/groups/epoch=0"
    assert spark.read.parquet(f"{epoch_dir}/revenue/totals").first().event_count == 2
    assert spark.read.parquet(f"{epoch_dir}/audit/entries").count() == 2
    assert [
        row.event_id for row in read_csv(spark, f"{epoch_dir}/alerts/alerts").collect()
    ] == ["b"]
    offsets_df = spark.read.parquet(f"{output}/group_offsets.parquet").where(
        "consumer_group = 'audit'"
    )
    assert_same_rows(
        offsets_df.drop("log_generation").collect(), [("audit", 0, 6), ("audit", 1, 1)]
    )

    def run_and_get_counts(**options):
        summary = consumer_groups.run_consumer_groups(
            spark, source, output, **options
        ).collect()
        return [(row.records_read, row.processed, row.final_lag) for row in summary]

    assert run_and_get_counts() == [(0, 0, 0)] * 3
    append_files(
        source_dir, sale_log=[make_sale_record(0, 6, "b"), make_sale_record(2, 0, "c")]
    )
    assert run_and_get_counts() == [(2, 1, 0)] * 3
    assert run_and_get_counts(reset=True) == [(6, 3, 0)] * 3


def test_late_duplicate_with_lower_log_position_is_processed(spark, tmp_path, output):
    source = append_files(tmp_path, sale_log=[make_sale_record(1, 0, "a")])
    consumer_groups.run_consumer_groups(spark, source, output)
    append_files(
        tmp_path,
        sale_log=[
            make_sale_record(0, 0, "a", 10.0),
            make_sale_record(1, 1, "b", 500.0),
        ],
    )
    append_files(tmp_path, sale_log=[make_sale_record(0, 1, "b", 1.0)])

    summary_df = consumer_groups.run_consumer_groups(
        spark, source, output, files_per_batch=1
    )

    assert_same_rows(
        summary_df.drop("consumer_group").collect(), [(3, 0, 1, 2, 11.0, 0)] * 3
    )


def get_lag_history(samples_df, group):
    group_samples = (
        samples_df.where(samples_df.consumer_group == group)
        .orderBy("sample_no")
        .collect()
    )
    return [(row.pending_records, row.alarm) for row in group_samples]


def test_monitor_distinguishes_advancing_and_stalled_groups(spark, tmp_path, output):
    def write_offsets(moving_offset):
        offsets_by_group = {"audit": 3, "idle": 2, "lost": 99, "moving": moving_offset}
        offsets = [
            make_committed_offset(group, 0, offset)
            for group, offset in offsets_by_group.items()
        ]
        return write_tables(tmp_path, group_offsets=offsets)

    append_files(
        tmp_path,
        sale_log=[make_sale_record(0, offset, str(offset)) for offset in range(4)],
    )
    consumer_groups.stream_progress_monitor(
        spark, write_offsets(2), output, max_lag=2, interval_seconds=600
    )
    samples_df = consumer_groups.stream_progress_monitor(
        spark, write_offsets(3), output, max_lag=2, interval_seconds=600
    )

    assert get_lag_history(samples_df, "revenue") == [
        (4, "lagging"),
        (0, None),
        (0, None),
        (0, None),
    ]
    assert get_lag_history(samples_df, "audit")[:2] == [(1, None), (0, None)]
    assert get_lag_history(samples_df, "idle") == [(2, None), (2, "stalled")]
    assert get_lag_history(samples_df, "moving") == [(2, None), (1, None)]
    assert get_lag_history(samples_df, "lost") == [(0, "past_end")] * 2
    assert samples_df.where("offsets_per_second > 0").count() == 4


def test_monitor_records_lag_and_alarms_when_group_stalls_then_fails(
    spark, tmp_path, output, monkeypatch
):
    append_files(tmp_path, sale_log=[make_sale_record(0, 0, "a")])
    source = append_files(
        tmp_path, sale_log=[make_sale_record(0, 1, "b"), make_sale_record(0, 2, "c")]
    )
    original_apply = CustomerRollup.apply

    def read_revenue_lag():
        return get_lag_history(spark.read.parquet(f"{output}/lag_samples"), "revenue")

    def stall_then_fail(rollup, batch):
        if batch.id == 0:
            return original_apply(rollup, batch)
        deadline = time.monotonic() + 120
        while (2, "stalled") not in read_revenue_lag() and time.monotonic() < deadline:
            time.sleep(1)
        raise OSError("made-up outage")

    monkeypatch.setattr(CustomerRollup, "apply", stall_then_fail)
    with pytest.raises(OSError, match="outage"):
        consumer_groups.stream_progress_monitor(
            spark, source, output, interval_seconds=0.5, files_per_batch=1
        )
    assert (2, "stalled") in read_revenue_lag() and read_revenue_lag()[-1] == (
        2,
        "failed",
    )


@pytest.mark.parametrize(
    "group, target, again",
    [
        ("revenue", {"to_time": datetime(2025, 1, 2)}, 3),
        ("audit", {"to_offsets": [2]}, 2),
        ("alerts", {"reset": True}, 4),
    ],
)
def test_rewound_group_reprocesses_without_double_counting(
    spark, tmp_path, output, group, target, again
):
    timestamps = [f"2025-01-0{day}T00:00:00" for day in (1, 3, 1, 2)]
    log = [
        make_log_record(0, n, event_id=str(n), event_time=ts, total_amount=6000.0)
        for n, ts in enumerate(timestamps)
    ]
    source = append_files(tmp_path / "source", sale_log=log)
    consumer_groups.run_consumer_groups(spark, source, output)
    output_snapshot = snapshot_files(f"{output}/groups/epoch=0")

    def rewind_and_get_changes():
        offsets_df = consumer_groups.rewind_consumer_group(
            spark, source, output, group=group, **target
        )
        return offsets_df.where("offset_after != offset_before").collect()

    assert_same_rows(
        rewind_and_get_changes(),
        [(group, 0, 4, 4 - again, again, again, 6000.0 * again)],
    )
    assert (
        rewind_and_get_changes() == []
        and snapshot_files(f"{output}/groups/epoch=0") == output_snapshot
    )
    summary_df = consumer_groups.run_consumer_groups(spark, source, output).where(
        "records_read > 0"
    )
    assert_same_rows(
        summary_df.select("consumer_group", "processed").collect(), [(group, again)]
    )
    event_counters = {
        "revenue": lambda group_dir: spark.read.parquet(f"{group_dir}/totals")
        .first()
        .event_count,
        "audit": lambda group_dir: spark.read.parquet(f"{group_dir}/entries").count(),
        "alerts": lambda group_dir: read_csv(spark, f"{group_dir}/alerts").count(),
    }
    assert event_counters[group](f"{output}/groups/epoch=1/{group}") == 4


def test_corrupt_rollup_is_detected_and_repaired_after_interrupted_repair(
    spark, tmp_path, output, monkeypatch
):
    def repair(**options):
        return consumer_groups.repair_stored_rollup(spark, source, output, **options)

    source = append_files(
        tmp_path,
        sale_log=[make_sale_record(0, 0, "a", 1.0), make_sale_record(0, 1, "b", 3.0)],
    )
    with pytest.raises(SourceError, match="no stored rollup"):
        repair()
    consumer_groups.run_consumer_groups(spark, source, output)
    (part_file,) = Path(output, "groups/epoch=0/revenue/totals").glob(
        "part=*/*.parquet"
    )
    shutil.copy(part_file, part_file.with_name("restored-twice.parquet"))

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(CustomerRollup, "result", lambda rollup: 1 / 0)
        repair()
    with pytest.raises(ValidationError, match="differs from the log"):
        repair(check_only=True)
    assert ("C1", "txn_count", 4.0, 2.0, "updated") in map(tuple, repair().collect())
    report = spark.read.json(f"{output}/rollup_check.json").first()
    assert (report.max_revenue_total_diff, report.result) == (4.0, "FAIL")

    append_files(
        tmp_path,
        sale_log=[make_sale_record(0, 2, "a"), make_sale_record(0, 3, "c", 5.0)],
    )
    summary_df = consumer_groups.run_consumer_groups(spark, source, output)
    assert_same_rows(
        summary_df.drop("consumer_group").collect(), [(2, 0, 1, 1, 5.0, 0)] * 3
    )
    assert repair(check_only=True).isEmpty()


def test_replay_writes_validation_report(spark, tmp_path, output):
    append_files(tmp_path, sale_log=[make_sale_record(1, n, str(n)) for n in range(9)])
    consumer_groups.replay_full_history(
        spark,
        append_files(
            tmp_path,
            sale_log=[make_sale_record(0, 0, "3"), make_sale_record(0, 1, None)],
        ),
        output,
    )
    assert spark.read.json(f"{output}/replay_report.json").first() == (10, 1, "PASS")


def test_crash_recovery_writes_records_exactly_once_across_batches(
    spark, tmp_path, output
):
    tables = generate_dirty_tables()
    append_files(
        tmp_path,
        sale_log=tables["sale_log"][:250],
        group_offsets=tables["group_offsets"],
    )
    source = append_files(tmp_path, sale_log=tables["sale_log"][250:])

    report_df = consumer_groups.audit_crash_recovery(
        spark, source, output, stop_after=260, files_per_batch=1
    )

    assert_matches_sql(report_df, "audit_crash_recovery", source)
    assert (
        spark.read.json(f"{output}/recovery_report.json").first().recovery_seconds > 0
    )
    entries_df = spark.read.parquet(f"{output}/recovery_drill/entries").drop("batch")
    assert_same_rows(
        entries_df.collect(), [tuple(row.values()) for row in tables["sale_log"]]
    )


def test_incremental_refresh_recovers_from_failure_without_double_counting(
    spark, tmp_path, output, monkeypatch
):
    def refresh():
        rollup_df = consumer_groups.incremental_revenue_refresh(spark, source, output)
        return tuple(
            rollup_df.select(
                "txn_count", "revenue_total", "new_events", "change_type"
            ).first()
        )

    source = append_files(
        tmp_path,
        sale_log=[make_sale_record(1, 0, "a", 1.0), make_sale_record(1, 1, "b", 2.0)],
    )
    assert refresh() == (2, 3.0, 2, "inserted")
    assert refresh() == (2, 3.0, 0, "unchanged")

    append_files(
        tmp_path,
        sale_log=[
            make_sale_record(1, 2, "a", 100.0),
            make_sale_record(0, 0, "b", 20.0),
            make_sale_record(1, 3, None, 4.0),
        ],
    )
    original_write = Outputs.parquet

    def fail_on_offsets(output_folder, name, df):
        if name == "offsets":
            raise OSError("made-up outage")
        return original_write(output_folder, name, df)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(Outputs, "parquet", fail_on_offsets)
        refresh()
    assert refresh() == (3, 25.0, 2, "updated")

    append_files(tmp_path, sale_log=[make_sale_record(1, 4, "c", 5.0)])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            RunningTotalsTable,
            "_fold",
            lambda table, before=None: 1 / (table.next_batch_id() - 5),
        )
        refresh()
    assert refresh() == (4, 30.0, 0, "unchanged")


def test_event_flow_checks_pass_on_clean_sales_after_rerun_or_resume(
    spark, tmp_path, output
):
    orders = [
        {
            "order_id": f"O{n}",
            "customer_id": f"C{n % 3}",
            "product_id": "P",
            "total_amount": 0.1 * n,
        }
        for n in range(9)
    ]
    customers = [{"customer_id": f"C{n}"} for n in range(3)]
    source = append_files(
        tmp_path,
        shop_orders=orders,
        shop_customers=customers,
        shop_products=[{"product_id": "P"}],
    )

    for options in ({}, {"resume": True}, {}):
        checks_df = reconciliation.event_flow_end_to_end(
            spark, source, output, **options
        )
        assert [row.held for row in checks_df.collect()] == [True] * 4
    assert (
        spark.read.parquet(
            f"{output}/groups/epoch=0/audit/generation=1/entries"
        ).count()
        == 9
    )

    def reconcile_stored_rollup():
        return (
            reconciliation.reconcile_batch_stream(
                spark, f"{output},{source}", output, stored=True
            )
            .first()
            .result
        )

    assert reconcile_stored_rollup() == "PASS"
    part_file = next(
        Path(output, "groups/epoch=0/revenue/generation=1/totals").glob(
            "part=*/*.parquet"
        )
    )
    shutil.copy(part_file, part_file.with_name("restored-twice.parquet"))
    assert reconcile_stored_rollup() == "FAIL"

    assert event_log.read_log_from_offsets(spark, output, group="audit").isEmpty()
    event_log.produce_sale_events(spark, source, output, file_format="parquet")
    assert event_log.read_log_from_offsets(spark, output, group="audit").count() == 9
