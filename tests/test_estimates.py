"""Sketch estimates stay within their error bounds, and predicted partition sizes match an actual repartition."""

from bisect import bisect_left, bisect_right
from math import ceil

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.expected import connect_duckdb
from tillworks.jobs import customers, event_log, partitioning, quality, revenue
from tillworks.plans.sales import get_matched_sales
from tillworks.sources.tables import read_shop_tables

pytestmark = pytest.mark.parametrize("shop", ["large", "odd", "empty"])


def is_within_tolerance(estimate, expected):
    return abs(estimate - expected) <= max(2, 0.05 * expected)


def test_column_cardinality(spark, shops, shop):
    source = shops[shop]
    estimates = quality.approx_column_cardinality(spark, source).collect()
    conn = connect_duckdb(source)
    assert len(estimates) == 48
    for table, column, non_missing_count, estimate in estimates:
        values = [
            value for (value,) in conn.sql(f"SELECT {column} FROM {table}").fetchall()
        ]
        non_missing = [
            value for value in values if value is not None and value == value
        ]
        assert non_missing_count == len(non_missing) and is_within_tolerance(
            estimate, len(set(non_missing))
        )


def test_active_customers(spark, shops, shop):
    source = shops[shop]
    exact = connect_duckdb(source).sql(r"""
        SELECT month, region, count(*), count(DISTINCT customer_id)
        FROM (SELECT try_cast(regexp_extract(order_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS day,
                     date_trunc('month', day)::DATE AS month,
                     coalesce(nullif(state, ''), 'Unknown') AS region, customer_id
              FROM shop_orders)
        WHERE month IS NOT NULL AND customer_id <> ''
        GROUP BY CUBE (month, region) HAVING count(*) > 0
        """)
    expected = {row[:2]: row[2:] for row in exact.fetchall()}
    estimates = {
        row[:2]: row[2:]
        for row in customers.approx_active_customers(spark, source).collect()
    }
    assert estimates.keys() == expected.keys()
    for group_key, (order_count, customer_count) in expected.items():
        assert estimates[group_key][0] == order_count and is_within_tolerance(
            estimates[group_key][1], customer_count
        )


def test_amount_quantiles(spark, shops, shop):
    source = shops[shop]
    exact = connect_duckdb(source).sql("""
        SELECT mechanism, list(total_amount ORDER BY total_amount)
        FROM (SELECT *, coalesce(nullif(payment_mode, ''), 'Unknown') AS mechanism FROM shop_orders)
        WHERE NOT isnan(total_amount)
        GROUP BY ROLLUP (mechanism) HAVING count(*) > 0
        """)
    amounts_by_mode = dict(exact.fetchall())
    estimates = revenue.approx_amount_quantiles(spark, source).collect()
    assert len(estimates) == 4 * len(amounts_by_mode)
    for payment_mode, percentile, count, estimate in estimates:
        amounts = amounts_by_mode[payment_mode]
        assert count == len(amounts) and amounts[0] <= estimate <= amounts[-1]
        assert bisect_left(amounts, estimate) <= (percentile / 100 + 0.005) * count + 1
        assert bisect_right(amounts, estimate) >= (percentile / 100 - 0.005) * count - 1


def test_hot_keys(spark, shops, shop):
    source = shops[shop]
    counts = dict(
        connect_duckdb(source)
        .sql("SELECT msg_key, count(*) FROM sale_log GROUP BY 1")
        .fetchall()
    )
    total = sum(counts.values())
    hot_keys = event_log.approx_hot_keys(spark, source).collect()
    assert {key for key, count in counts.items() if count >= 0.01 * total} <= {
        row.msg_key for row in hot_keys
    }
    for key, estimate, total_records in hot_keys:
        assert total_records == total and counts[key] >= 0.005 * total
        assert abs(estimate - counts[key]) <= ceil(0.0025 * total)


def test_partition_balance_matches_actual_repartition(spark, shops, shop):
    source = shops[shop]
    balance = partitioning.partition_balance(spark, source).collect()
    sales_df = get_matched_sales(*read_shop_tables(spark, source))
    assert len(balance) == 2 + 4 + 8
    for num_partitions in (2, 4, 8):
        sizes = dict(
            sales_df.repartition(num_partitions, "customer_id")
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
        mean_size = sum(sizes.values()) / num_partitions
        expected = [
            (num_partitions, i, round(mean_size, 2), sizes.get(i, 0))
            for i in range(num_partitions)
        ]
        ratios = [round(row[3] / mean_size, 4) if mean_size else 0 for row in expected]
        predicted = sorted(
            row for row in balance if row.partition_count == num_partitions
        )
        assert [row[:4] for row in predicted] == expected and [
            row.ratio_to_even for row in predicted
        ] == ratios
