"""Tests that jobs keep shuffle volume and output size within bounds."""

import gzip
import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.expected import assert_matches_sql, assert_same_rows
from tests.shop import make_log_record, write_tables
from tests.usage import usage_of
from tillworks.jobs import event_log, reconciliation, revenue, streams
from tillworks.operators.ordering import number_wide_rows


def incompressible_text(seed):
    """Return 20,000 random characters that shuffle compression cannot shrink."""
    return random.Random(seed).randbytes(10_000).hex()


def test_audit_trail_does_not_shuffle_payloads(spark, tmp_path, settings):
    log = [
        make_log_record(0, n, event_id=str(n % 95), review_text=incompressible_text(n))
        for n in range(100)
    ]
    source = write_tables(tmp_path / "a shop + 100%", sale_log=log)

    with usage_of(spark) as usage:
        entries = streams.stream_audit_trail(spark, source)

    assert sorted(entries.collect()) == [
        (0, n, str(n), log[n]["payload"]) for n in range(95)
    ]
    assert 0 < usage.shuffled_bytes < 200_000


def test_subtotals_do_not_shuffle_a_row_per_customer_and_grouping_set(
    spark, tmp_path, settings
):
    orders = [
        {"order_id": f"O{n}", "customer_id": f"C{n}", "total_amount": 1.5}
        for n in range(1_000)
    ]
    source = write_tables(
        tmp_path, shop_orders=orders, shop_products=[{"product_id": "P1"}]
    )

    with usage_of(spark) as usage:
        subtotals = revenue.revenue_subtotals(spark, source).collect()

    assert [row[3:] for row in subtotals] == [(1_000, 1_500.0, 1_000)] * 8
    assert 0 < usage.shuffled_rows < 3 * len(orders)


def test_event_flow_shuffles_full_order_rows_at_most_twice(
    spark, tmp_path, output, settings
):
    sale = {"customer_id": "C1", "product_id": "P1", "order_date": "2024-01-01"}
    orders = [
        {**sale, "order_id": f"O{n}", "review_text": incompressible_text(n)}
        for n in range(100)
    ]
    source = write_tables(
        tmp_path, shop_orders=orders, shop_customers=[sale], shop_products=[sale]
    )

    with usage_of(spark) as usage:
        checks = reconciliation.event_flow_end_to_end(spark, source, output)

    assert [row.held for row in checks.collect()] == [True] * 4
    assert (
        0
        < usage.shuffled_bytes
        < 2.5 * sum(len(order["review_text"]) for order in orders)
    )
    files = Path(output, "sale_log.parquet").rglob("part-*")
    assert {
        pq.read_metadata(file).row_group(0).column(2).compression for file in files
    } == {"ZSTD"}


def test_number_wide_rows_scales_range_partitions_with_row_count(spark):
    df = spark.range(900_000).selectExpr("0 AS group", "id")
    numbered = number_wide_rows(df, df, "group", ["id"], "number").selectExpr(
        "*", "spark_partition_id() AS task"
    )
    assert numbered.selectExpr(
        "count(DISTINCT task)", "count_if(number != id)"
    ).first() == (6, 0)


def test_large_json_log_is_gzipped_with_identical_content(spark, odd_shop, tmp_path):
    plain_dir = tmp_path / "plain"
    gzip_dir = tmp_path / "packed"
    event_log.produce_sale_events(spark, odd_shop, str(plain_dir))
    result = event_log.produce_sale_events(
        spark, odd_shop, str(gzip_dir), most_plain_events=10
    )

    def read_log_bytes(directory, decompress):
        return b"".join(
            decompress(file.read_bytes())
            for file in sorted((directory / "sale_log.json").rglob("part-*"))
        )

    assert read_log_bytes(gzip_dir, gzip.decompress) == read_log_bytes(plain_dir, bytes)
    assert_matches_sql(result, "produce_sale_events", odd_shop)
    assert_same_rows(
        *(
            streams.stream_audit_trail(spark, str(directory)).collect()
            for directory in (gzip_dir, plain_dir)
        )
    )
