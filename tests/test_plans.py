"""Test that physical plans scale to large inputs."""

import re

import pyarrow.parquet as pq
from pyspark.sql.functions import col, expr, when

from tillworks.jobs import event_log
from tillworks.operators.ordering import number_rows
from tillworks.plans import (
    baseline,
    events,
    offsets,
    producer,
    rollups,
    services,
    working_dataset,
)
from tillworks.sources.event_log import EventLog
from tillworks.sources.group_offsets import read_group_offsets
from tillworks.sources.literals import create_literal_df
from tillworks.sources.tables import read_shop_tables

# Simulate cluster-scale planning: disable automatic broadcasts and treat partitions of a few kilobytes as skewed.
SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


def test_rollup_prunes_columns_and_avoids_python_udfs(
    spark, small_shop, capsys, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(
        rollups.customer_rollup(*read_shop_tables(spark, small_shop)), capsys
    )

    assert (
        "struct<customer_id:string,product_id:string,quantity:bigint,total_amount:double,rating:double>"
        in plan
    )
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "partial_count" in plan and "Python" not in plan


def test_large_dimension_joins_split_skewed_partitions(
    spark, samples, capsys, settings
):
    orders, customers, products = read_shop_tables(spark, str(samples / "sf0.01"))
    first_row = orders.first()
    is_hot = col("file_row") % 3 == 0
    hot_keys = {
        key: when(is_hot, first_row[key]).otherwise(col(key))
        for key in ("customer_id", "product_id")
    }
    orders = orders.repartition(4, "file_row").withColumns(hot_keys)
    settings(SMALL_CLUSTER_CONF)

    for build_query, expected_skew_joins in (
        (rollups.customer_rollup, 1),
        (baseline.customer_accounts, 1),
        (working_dataset.usable_sales, 2),
    ):
        plan = get_final_plan(build_query(orders, customers, products), capsys)
        assert (
            plan.count("SortMergeJoin(skew=true)") == expected_skew_joins
            and "Broadcast" not in plan
        )


def test_number_rows_avoids_second_shuffle(spark, samples, capsys, settings):
    orders, _, _ = read_shop_tables(spark, str(samples / "sf0.01"))
    settings({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    plan = get_final_plan(
        number_rows(orders, ["order_status"], ["order_id"], "number"), capsys
    )
    assert "BroadcastHashJoin" in plan and "ShuffleQueryStage" not in plan


def test_start_offset_filters_are_pushed_down(spark, small_shop, capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(event_log.read_log_from_offsets(spark, small_shop), capsys)
    assert (
        re.search(r"PushedFilters: .*GreaterThanOrEqual\(log_offset", plan)
        and "Exchange" not in plan
    )


def test_payload_is_parsed_once_and_never_shuffled(spark, small_shop, capsys):
    events_df = events.filter_timestamped_events(
        events.parse_sale_events(
            EventLog.open(spark, small_shop).read(), ["event_time"]
        )
    )
    plan = get_final_plan(events_df, capsys)

    fallback_parses = plan.count("THEN transform(array(from_json")
    assert (
        plan.count("from_json") - fallback_parses == 1 and plan.count("Exchange") == 1
    )
    assert "payload" not in plan.partition("partial_")[0]


def test_producer_shuffles_wide_rows_once_without_materializing(
    spark, small_shop, capsys
):
    events_df = producer.build_enriched_events(*read_shop_tables(spark, small_shop), 4)
    plan = get_final_plan(events_df, capsys)

    assert all(small_shop in file for file in events_df.inputFiles())
    assert (
        plan.partition("BroadcastHashJoin")[0].count("Exchange") == 1
        and "SortMergeJoin" not in plan
    )


def test_duplicate_orders_get_contiguous_offsets_across_range_partitions(
    spark, samples, settings
):
    orders, customers, products = read_shop_tables(spark, str(samples / "sf0.01"))
    duplicates = (
        orders.where("file_row = 7")
        .limit(1)
        .withColumn("copy", expr("explode(sequence(1, 9000))"))
        .drop("copy")
    )
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )

    events_df = producer.build_enriched_events(
        orders.union(duplicates), customers, products, 1
    )

    assert sorted(
        offset for (offset,) in events_df.select("log_offset").collect()
    ) == list(range(orders.count() + 9000))
    row_counts = (
        pq.read_metadata(file.removeprefix("file://")).num_rows
        for file in events_df.inputFiles()
    )
    assert max(row_counts) < 2_000


def test_consumer_lag_aggregates_log_before_joining(spark, small_shop, capsys):
    log = EventLog.open(spark, small_shop)
    plan = get_final_plan(
        offsets.compute_consumer_lag(log.read(), read_group_offsets(log, small_shop)),
        capsys,
    )
    assert "Join" not in plan.partition("partial_count")[2]


def test_listing_row_limit_bounds_materialized_rows(spark, samples):
    orders, _, _ = read_shop_tables(spark, str(samples / "sf0.01"))
    for limit in (1_000, 1_001):
        request = create_literal_df(
            spark,
            [(1, None, limit)],
            "request_id bigint, customer_id string, row_limit bigint",
        )
        listing = services.transaction_listings(request, orders)
        row_counts = (
            pq.read_metadata(file.removeprefix("file://")).num_rows
            for file in listing.inputFiles()
        )
        assert listing.count() == limit and sum(row_counts) < limit + 10
