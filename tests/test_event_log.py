"""Tests for event log storage guarantees and strict payload parsing."""

import json
import zlib
from datetime import datetime
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, replace

from tests.expected import assert_matches_sql, assert_same_rows
from tests.shop import append_files, make_log_record, write_tables
from tillworks.errors import JobError
from tillworks.jobs import consumer_groups, event_log, streams
from tillworks.plans import events, offsets, producer
from tillworks.sources.event_log import EventLog
from tillworks.sources.schemas import ORDERS
from tillworks.sources.tables import read_orders


@pytest.fixture(scope="module")
def produced(spark, odd_shop, tmp_path_factory):
    log_dir = str(tmp_path_factory.mktemp("produced"))
    return log_dir, event_log.produce_sale_events(spark, odd_shop, log_dir)


def test_log_files_store_each_partition_in_offset_order(produced):
    log_dir, events_df = produced
    files = sorted(Path(log_dir, "sale_log.json").rglob("part-*"))
    total = 0
    for partition, partition_files in groupby(
        files, lambda file: int(file.parent.name.split("=")[1])
    ):
        records = [
            json.loads(line)
            for file in partition_files
            for line in file.read_bytes().splitlines()
        ]
        assert [record["offset"] for record in records] == list(range(len(records)))
        assert {zlib.crc32(record["key"].encode()) % 4 for record in records} == {
            partition
        }
        assert all(set(ORDERS.columns) <= set(record["value"]) for record in records)
        total += len(records)
    assert total == events_df.count()


def test_stored_log_matches_returned_events(spark, produced):
    log_dir, events_df = produced
    fields = [
        name
        for name in events_df.columns
        if name not in ("log_partition", "log_offset", "msg_key")
    ]
    stored_df = events.with_payload_fields(
        EventLog.open(spark, log_dir).read(), fields
    ).select(*events_df.columns)

    assert_same_rows(stored_df.collect(), events_df.collect())
    summary = spark.read.json(f"{log_dir}/producer_summary.json").first()
    assert (
        summary.event_count
        == sum(partition.events for partition in summary.partitions)
        == events_df.count()
    )
    assert summary.elapsed_seconds > 0


def test_produced_log_can_be_streamed(spark, odd_shop, produced):
    rollup = streams.stream_customer_revenue(spark, produced[0])
    orders = read_orders(spark, odd_shop).select("order_id").distinct()
    assert rollup.agg(F.sum("txn_count")).first()[0] == orders.count()


def test_rerunning_producer_overwrites_log(spark, odd_shop, empty_shop, output):
    event_log.produce_sale_events(spark, odd_shop, output, file_format="parquet")
    event_log.produce_sale_events(spark, empty_shop, output, file_format="parquet")
    assert EventLog.open(spark, output).read().isEmpty()


def test_append_preserves_existing_records_and_is_idempotent(spark, odd_shop, output):
    original_df = EventLog.open(spark, odd_shop).read()
    appended_count = event_log.append_new_sales(spark, odd_shop, output).count()

    assert appended_count > 0
    assert event_log.append_new_sales(spark, odd_shop, output).isEmpty()
    extended_df = EventLog.open(spark, output).read()
    assert original_df.exceptAll(extended_df).isEmpty()
    assert (
        extended_df.select(*events.POSITION_COLUMNS).distinct().count()
        == original_df.count() + appended_count
    )


def test_repartition_stores_each_payload_at_new_partition_and_offset(
    spark, odd_shop, output
):
    mapping = event_log.repartition_log(spark, odd_shop, output, partitions=7).collect()

    logs = (
        EventLog.open(spark, source).read().collect() for source in (odd_shop, output)
    )
    old, new = ({row[:2]: row.payload for row in log} for log in logs)
    assert len(old) == len(new) == len(mapping)
    assert all(
        new[row.new_partition, row.new_offset] == old[row.old_partition, row.old_offset]
        for row in mapping
    )


def test_archive_is_idempotent_and_preserves_history_after_failure(
    spark, tmp_path, output, monkeypatch
):
    def append_and_commit(new_offsets, committed_offset):
        log = [
            make_log_record(
                0, n, event_id=str(n), event_time=f"2024-0{n % 2 + 1}-01T00:00:00"
            )
            for n in new_offsets
        ]
        group_offset = {
            "consumer_group": "only",
            "log_partition": 0,
            "committed_offset": committed_offset,
        }
        return write_tables(
            Path(append_files(tmp_path, sale_log=log)), group_offsets=[group_offset]
        )

    def archive_and_list_versions(source):
        assert_matches_sql(
            event_log.archive_consumed_log(spark, source, output),
            "archive_consumed_log",
            source,
        )
        return sorted(
            path.name for path in Path(output, "tiered_log").glob("version=*")
        )

    assert (
        archive_and_list_versions(append_and_commit(range(6), 3))
        == archive_and_list_versions(str(tmp_path))
        == ["version=0"]
    )
    source = append_and_commit(range(6, 9), 7)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(offsets, "end_offsets", lambda log: 1 / 0)
        archive_and_list_versions(source)
    assert archive_and_list_versions(source) == ["version=0", "version=1"]

    assert Path(
        output, "tiered_log/version=1/archive.parquet/event_month=2024-02"
    ).exists()
    assert_same_rows(
        *(
            EventLog.open(spark, log_dir).read().collect()
            for log_dir in (output, source)
        )
    )
    assert_matches_sql(
        consumer_groups.replay_full_history(spark, output),
        "replay_full_history",
        source,
    )


def test_external_log_is_read_only(spark, tmp_path):
    source = write_tables(tmp_path, sale_log=[make_log_record(0, 0, event_id="a")])
    log = EventLog.open(spark, source)
    with pytest.raises(JobError, match="another"):
        log.append(log.read())
    with pytest.raises(JobError, match="another"):
        event_log.repartition_log(spark, source, source)


def test_replay_starts_at_default_cutoff_or_explicit_start_time(
    spark, tmp_path, output
):
    log = [
        make_log_record(
            0, 10 - day, event_id=str(day), event_time=f"2024-01-{day:02}T00:00:00"
        )
        for day in range(1, 11)
    ]
    source = write_tables(tmp_path, sale_log=log)

    assert {
        row.event_id for row in event_log.replay_from_cutoff(spark, source).collect()
    } == {"9", "10"}
    assert (
        event_log.replay_from_cutoff(
            spark, source, output, start_time=datetime(2024, 1, 3)
        ).count()
        == 8
    )
    report = spark.read.json(f"{output}/partial_replay_report.json").first()
    assert (report.replay_from[:19], report.replayed_events, report.total_events) == (
        "2024-01-03T00:00:00",
        8,
        10,
    )


# Synthetic payloads, most of them deliberately malformed, mapped to their expected parse results.
PAYLOADS = {
    '{"event_id": "a", "total_amount": 1.5}': (True, "a", 1.5),
    ' {"event_id": "\\u00e9\\n", "total_amount": -2e2, "more": {"x": [1, "}"]}}\n': (
        True,
        "é\n",
        -200.0,
    ),
    "{}": (True, None, None),
    '{"event_id": NaN, "total_amount": NaN}': (True, None, None),
    '{"event_id": "NaN", "total_amount": "abc"}': (True, "NaN", None),
    '{"total_amount": [1], "event_id": "a"}': (True, "a", None),
    '{"total_amount": true, "event_id": "a"}': (True, "a", None),
    '{"total_amount": "", "event_id": "a"}': (True, "a", None),
    '{"total_amount": 1e999, "event_id": "a"}': (True, "a", None),
    '{"Event_ID": "a", "corrupt": "x", "closed": false}': (True, None, None),
    '{"total_amount": "12d", "event_id": "a"}': (True, "a", None),
    '{"total_amount": "6000", "event_id": 7}': (True, "7", None),
    '{"event_id": "\\"NaN\\"", "total_amount": 0.1}': (True, '"NaN"', 0.1),
    '{"event_id": NaN, "total_amount": 3}': (True, None, 3.0),
    '{"event_id": null, "total_amount": {}, "_seal": []}': (True, None, None),
    '{"event_id":"e"}],"closed":true} junk': (False, None, None),
    '{"event_id":"e"},{"_seal":0}]} junk': (False, None, None),
    '{"event_id":"c","total_amount":5}],"x":[{"y":1}': (False, None, None),
    '{"event_id":"c"}],"objects":[{"event_id":"d"}': (False, None, None),
    '{"event_id": "a", "total_amount": 1.5': (False, None, None),
    '{"event_id": "a", "note": "cut': (False, None, None),
    '{"event_id": "a", "note": {"x": 1}': (False, None, None),
    '{"event_id": "a"} trailing': (False, None, None),
    '{"event_id": "a"},{"event_id": "b"}': (False, None, None),
    '{"event_id": "a",}': (False, None, None),
    "{'event_id': 'a'}": (False, None, None),
    '[{"event_id": "a"}]': (False, None, None),
    "null": (False, None, None),
    "12": (False, None, None),
    "": (False, None, None),
}


def test_only_complete_json_objects_are_parsed(spark):
    payloads_df = spark.createDataFrame(
        [(payload,) for payload in PAYLOADS], "payload string"
    )
    parsed_rows = events.with_payload_fields(
        payloads_df, ["event_id", "total_amount"]
    ).collect()
    assert {row.payload: row[1:] for row in parsed_rows} == PAYLOADS


def test_typed_records_round_trip_through_json(spark, odd_shop):
    typed_df = events.parse_typed_records(EventLog.open(spark, odd_shop).read())
    iso_timestamp = replace(col("event_time").cast("string"), lit(" "), lit("T"))
    serialized_df = producer.serialize_events(
        typed_df.withColumns({"msg_key": lit(""), "event_time": iso_timestamp})
    )
    assert_same_rows(
        events.parse_typed_records(serialized_df).collect(), typed_df.collect()
    )
