"""Streams give the same results under any batching, order of files, and stops."""

import random
import shutil
import threading
from datetime import date, datetime
from pathlib import Path

import pytest

from tests import shop
from tests.expected import assert_matches_sql, assert_same_rows
from tests.shop import append_files, make_log_record
from tillworks import storage
from tillworks.cli import JOBS
from tillworks.jobs import consumer_groups, streams
from tillworks.plans.events import event_sums
from tillworks.sinks import batch_tables
from tillworks.sources.csv_files import read_csv
from tillworks.sources.event_log import EventLog
from tillworks.streaming.totals import TotalsConsumer

STREAM_JOBS = [name for name, job in JOBS.items() if job.__module__ == streams.__name__]


class Stopped(Exception):
    pass


@pytest.fixture(scope="module")
def stops():
    """Makes a job fail right after each of its writes for batch 1 below a folder named `unreliable`."""
    write = batch_tables.BatchFolders.write
    stopped_after = set()
    lock = threading.Lock()

    def write_and_stop(table, df, batch_id):
        stored = write(table, df, batch_id)
        with lock:
            if (
                batch_id == 1
                and "/unreliable/" in table.path
                and table.path not in stopped_after
            ):
                stopped_after.add(table.path)
                raise Stopped(table.path)
        return stored

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(batch_tables.BatchFolders, "write", write_and_stop)
        yield


def run_until_done(job, *arguments, **options):
    for restarts in range(8):
        try:
            return job(*arguments, **options), restarts
        except Stopped:
            continue
    raise AssertionError("The job never got past its stops.")


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_shuffled_files_stops_and_reruns_change_nothing(spark, tmp_path, stops, job):
    tables = shop.generate_dirty_tables()
    arriving = {name: tables.pop(name) for name in ("sale_log", "charge_requests")}
    arriving = {
        name: random.Random(3).sample(rows, len(rows))
        for name, rows in arriving.items()
    }
    source = shop.write_tables(tmp_path, **tables)
    output = str(tmp_path / "unreliable")
    for part in (0, 1):
        append_files(
            tmp_path, **{name: rows[part::3] for name, rows in arriving.items()}
        )

    result, restarts = run_until_done(
        JOBS[job], spark, source, output, files_per_batch=1
    )
    assert restarts > 0
    assert_matches_sql(result, job, source)

    append_files(tmp_path, **{name: rows[2::3] for name, rows in arriving.items()})
    assert_matches_sql(JOBS[job](spark, source, output), job, source)
    assert_matches_sql(JOBS[job](spark, source, output), job, source)


def make_sale_record(
    partition,
    offset,
    event_id,
    time="2024-01-01T10:00:00",
    customer_id="C1",
    total_amount=10.0,
):
    fields = {
        "event_id": event_id,
        "order_id": event_id,
        "event_time": time,
        "total_amount": total_amount,
    }
    return make_log_record(partition, offset, customer_id=customer_id, **fields)


def test_rollup_sets_unreadable_records_aside_and_exports_csv(spark, tmp_path, output):
    # The cut-off payload is corrupted on purpose.
    log = [
        make_sale_record(0, 0, "b", customer_id="C2"),
        make_log_record(0, 1, '{"event_id": "c"'),
        make_sale_record(0, 2, "a"),
    ]
    rollup = streams.stream_customer_revenue(
        spark, append_files(tmp_path, sale_log=log), output
    )

    quarantine = spark.read.parquet(
        f"{output}/consumers/customer_revenue/quarantine"
    ).drop("batch")
    assert_same_rows(quarantine.collect(), [(0, 1, '{"event_id": "c"')])
    exported = read_csv(spark, f"{output}/stream_customer_revenue.csv", rollup.schema)
    assert exported.collect() == rollup.orderBy("customer_id").collect()


def test_the_payment_ranking_is_exported_as_csv(spark, odd_shop, output):
    ranking = streams.late_consumer_payment_analytics(spark, odd_shop, output)
    assert (
        read_csv(spark, f"{output}/payment_analytics.csv", ranking.schema).collect()
        == ranking.collect()
        != []
    )


def test_only_a_lower_delivery_withdraws_an_alert(spark, tmp_path, output):
    source = append_files(
        tmp_path,
        sale_log=[
            make_sale_record(1, 0, "a", total_amount=60.0),
            make_sale_record(1, 1, "b", total_amount=50.0),
        ],
    )
    assert (
        streams.stream_high_value_alerts(spark, source, output, threshold=50).count()
        == 2
    )

    append_files(
        tmp_path,
        sale_log=[
            make_sale_record(0, 0, "a", total_amount=1.0),
            make_sale_record(1, 2, "b", total_amount=1.0),
        ],
    )
    alerts = streams.stream_high_value_alerts(spark, source, output, threshold=50)
    assert [row.event_id for row in alerts.collect()] == ["b"]
    home = f"{output}/consumers/high_value/threshold=50"
    assert read_csv(spark, f"{home}/alerts").count() == 2
    assert [row[:3] for row in read_csv(spark, f"{home}/withdrawals").collect()] == [
        ("1", "0", "a")
    ]


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_the_stored_alerts_and_audit_entries_do_not_depend_on_batch_size(
    spark, tmp_path, output, files_per_batch
):
    append_files(
        tmp_path,
        sale_log=[
            make_sale_record(1, 0, "a", total_amount=6000.0),
            make_sale_record(1, 1, "b", total_amount=9000.0),
        ],
    )
    source = append_files(
        tmp_path,
        sale_log=[
            make_sale_record(0, 0, "a", total_amount=7000.0),
            make_sale_record(0, 1, "b", total_amount=1.0),
        ],
    )
    for job in (streams.stream_high_value_alerts, streams.stream_audit_trail):
        job(spark, source, output, files_per_batch=files_per_batch)

    alerts = read_csv(spark, f"{output}/consumers/high_value/threshold=5000/alerts")
    assert_same_rows(
        alerts.select("event_id", "total_amount").collect(), [("a", "7000.0")]
    )
    entries = spark.read.parquet(f"{output}/consumers/audit_trail/entries")
    assert_same_rows(
        entries.select("event_id", "log_partition").collect(), [("a", 0), ("b", 0)]
    )
    assert not list(Path(output).rglob("withdrawals"))


def test_a_withdrawal_leaves_the_category_that_its_event_entered(
    spark, tmp_path, output
):
    def toy_sale(partition, amount):
        return make_log_record(
            partition,
            0,
            event_id="a",
            event_time="2024-01-01T10:00:00",
            product_id="P",
            total_amount=amount,
        )

    source = append_files(
        tmp_path, sale_log=[toy_sale(1, 5.0)], shop_products=[], shop_customers=[]
    )
    streams.stream_category_revenue(spark, source, output)
    append_files(
        tmp_path,
        sale_log=[toy_sale(0, 7.0)],
        shop_products=[{"product_id": "P", "category": "Toys"}],
    )

    cells = streams.stream_category_revenue(spark, source, output)
    assert_same_rows(cells.select("category", "revenue").collect(), [("Toys", 7.0)])


def test_another_threshold_starts_over_instead_of_mixing_rules(spark, tmp_path, output):
    source = append_files(
        tmp_path,
        sale_log=[
            make_sale_record(0, 0, "a", total_amount=60.0),
            make_sale_record(0, 1, "b", total_amount=40.0),
        ],
    )
    assert (
        streams.stream_high_value_alerts(spark, source, output, threshold=50).count()
        == 1
    )
    assert (
        streams.stream_high_value_alerts(spark, source, output, threshold=30).count()
        == 2
    )


def test_a_withdrawn_event_takes_back_a_promotion(spark, tmp_path, output):
    source = append_files(
        tmp_path,
        sale_log=[make_sale_record(1, offset, f"e{offset}") for offset in range(5)],
    )
    assert_same_rows(
        streams.stream_vip_promotions(spark, source, output).collect(),
        [("C1", 1, 4, "e4", 50.0)],
    )

    append_files(tmp_path, sale_log=[make_sale_record(0, 0, "e2", customer_id="C2")])
    assert streams.stream_vip_promotions(spark, source, output).isEmpty()


def test_a_late_sale_joins_two_sessions(spark, tmp_path, output):
    an_hour_apart = [
        make_sale_record(0, 0, "a", "2024-01-01T23:45:00"),
        make_sale_record(0, 1, "b", "2024-01-02T00:45:00"),
    ]
    source = append_files(tmp_path, sale_log=an_hour_apart)
    assert streams.stream_purchase_sessions(spark, source, output).count() == 2

    append_files(
        tmp_path, sale_log=[make_sale_record(0, 2, "c", "2024-01-02T00:15:00")]
    )
    joined = ("C1", datetime(2024, 1, 1, 23, 45), datetime(2024, 1, 2, 0, 45), 3, 30.0)
    assert_same_rows(
        streams.stream_purchase_sessions(spark, source, output).collect(), [joined]
    )


def test_daily_close_diverts_events_after_the_grace_day(spark, tmp_path, output):
    append_files(
        tmp_path,
        sale_log=[
            make_sale_record(0, 0, "next day", "2024-01-02T23:59:59"),
            make_sale_record(0, 1, "in grace"),
        ],
    )
    append_files(
        tmp_path, sale_log=[make_sale_record(0, 2, "closes", "2024-01-03T00:00:00")]
    )
    source = append_files(
        tmp_path,
        sale_log=[
            make_sale_record(0, 3, "late"),
            make_sale_record(1, 9, "other partition"),
        ],
    )
    days = streams.stream_daily_close(spark, source, output, files_per_batch=1)

    assert_same_rows(
        days.where("event_day = '2024-01-01'").collect(),
        [(date(2024, 1, 1), 2, 20.0, 1, 10.0)],
    )
    late = spark.read.parquet(
        f"{output}/consumers/daily_close/grace_days=1/late_events"
    )
    assert [row.event_id for row in late.collect()] == ["late"]


def test_a_long_run_compacts_its_tables_as_it_goes(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(batch_tables, "COMPACT_EVERY", 2)
    log = shop.generate_dirty_tables()["sale_log"]
    for part in range(6):
        source = append_files(tmp_path, sale_log=log[part::6])

    leaders = streams.stream_top_customers(spark, source, output, files_per_batch=1)

    assert_matches_sql(leaders, "stream_top_customers", source)
    home = f"{output}/consumers/top_customers/count=25"
    assert storage.list_child_numbers(spark, f"{home}/leaders/_folds", "batch=") == [
        0,
        1,
        3,
        5,
    ]
    assert not list(Path(home).glob("*/_superseded/*/*"))


# Per job, the table that holds its result.
RESULT_TABLES = {
    streams.stream_order_upsert: "orders",
    streams.stream_purchase_sessions: "sessions",
    streams.stream_vip_promotions: "promotions",
    streams.stream_charge_ledger: "ledger",
    streams.stream_top_customers: "leaders",
    streams.stream_sale_charge_match: "matches",
    consumer_groups.incremental_revenue_refresh: "sums",
}


@pytest.mark.parametrize("job", RESULT_TABLES)
def test_a_small_file_neither_reads_nor_rewrites_the_parts_that_it_does_not_touch(
    spark, tmp_path, job
):
    def add_sales(numbers):
        log, charges = [], []
        for n in numbers:
            time = datetime(2024, n % 12 + 1, 5)
            customer = {"customer_id": f"C{n % 100}"}
            paid = {
                "event_time": time.isoformat(),
                "total_amount": 1.0,
                "payment_method": "Debit Card",
            }
            log.append(
                make_log_record(
                    0, n, event_id=str(n), order_id=str(n), **paid, **customer
                )
            )
            charges.append(
                {"request_id": n, "received_at": time, "amount_cents": 100, **customer}
            )
        return append_files(tmp_path, sale_log=log, charge_requests=charges)

    def part_files(folder):
        found = (file.relative_to(folder) for file in folder.rglob("part=*/*.parquet"))
        return {file for file in found if "_superseded" not in file.parts}

    position = {
        "consumer_group": "revenue",
        "log_partition": 0,
        "committed_offset": 600,
    }
    shop.write_tables(tmp_path, group_offsets=[position])
    source = add_sales(range(600))
    plain = tmp_path / "plain"
    blocked = tmp_path / "blocked"
    job(spark, source, str(plain))
    shutil.copytree(plain, blocked)
    before, _ = part_files(plain), add_sales([600])

    result = job(spark, source, str(plain))
    assert_matches_sql(result, job.__name__, source)
    (table,) = plain.rglob(RESULT_TABLES[job])
    stored = spark.read.parquet(str(table))
    shared = [
        name
        for name in result.columns
        if dict(stored.dtypes).get(name) == dict(result.dtypes)[name]
    ]
    assert_same_rows(stored.select(shared).collect(), result.select(shared).collect())
    untouched = before & part_files(plain)
    assert len(untouched) >= 0.8 * len(before)

    # The same run succeeds on a copy in which those files are corrupted on purpose, all but their footers.
    for file in untouched:
        content = (blocked / file).read_bytes()
        footer = int.from_bytes(content[-8:-4], "little") + 8
        (blocked / file).write_bytes(
            content[:4] + bytes(len(content) - 4 - footer) + content[-footer:]
        )
        (blocked / file).with_name(f".{file.name}.crc").unlink()
    job(spark, source, str(blocked))


def test_a_swap_of_parts_that_a_stop_cut_short_is_completed(
    spark, tmp_path, output, monkeypatch
):
    source = append_files(
        tmp_path, sale_log=[make_sale_record(0, n, f"order {n}") for n in range(40)]
    )
    streams.stream_order_upsert(spark, source, output)
    append_files(
        tmp_path,
        sale_log=[
            make_sale_record(0, 40 + n, f"order {n}", total_amount=2.0)
            for n in range(40)
        ],
    )
    move = storage.move

    def stop_before_one_part(session, origin, destination):
        if destination.endswith("/orders/part=3"):
            raise Stopped(destination)
        move(session, origin, destination)

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(storage, "move", stop_before_one_part)
        streams.stream_order_upsert(spark, source, output)
    assert_matches_sql(
        streams.stream_order_upsert(spark, source, output),
        "stream_order_upsert",
        source,
    )


def test_a_new_consumer_needs_only_its_fields_keys_and_sums(spark, tmp_path, output):
    class RevenueByState(TotalsConsumer):
        fields = ("state", "total_amount")
        keys = ("state",)

        def increments(self, changes):
            return changes.groupBy("state").agg(*event_sums(changes.weight))

    append_files(
        tmp_path,
        sale_log=[make_log_record(1, 0, event_id="a", state="North", total_amount=1.0)],
    )
    source = append_files(
        tmp_path,
        sale_log=[make_log_record(0, 0, event_id="a", state="South", total_amount=2.0)],
    )

    states = RevenueByState(EventLog.open(spark, source), output).catch_up(
        files_per_batch=1
    )
    assert_same_rows(states.collect(), [("South", 1, 2.0)])


def test_a_consumer_can_start_before_the_log_has_a_file(spark, tmp_path, output):
    Path(tmp_path, "sale_log.parquet").mkdir()
    assert streams.stream_daily_close(spark, str(tmp_path), output).isEmpty()

    source = append_files(tmp_path, sale_log=[make_sale_record(0, 0, "a")])
    assert_matches_sql(
        streams.stream_daily_close(spark, source, output), "stream_daily_close", source
    )
