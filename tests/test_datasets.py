"""Output tables are complete, safe to rebuild, and never left partially written."""

from math import inf, nan
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error

from tests.expected import assert_matches_sql, assert_same_rows
from tests.shop import append_files
from tillworks.errors import ValidationError
from tillworks.jobs import batch_flow, datasets, quality, revenue, services
from tillworks.plans import order_files, rollups
from tillworks.sinks.batch_tables import UpsertTable
from tillworks.sinks.files import VersionedTables
from tillworks.sources.csv_files import read_csv
from tillworks.sources.tables import read_orders


def make_order_file_rows(file_name, *data_lines):
    lines = ["order_id,customer_id,order_date,amount,payment_mode", *data_lines]
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines)
    ]


@pytest.mark.parametrize("partitions", [2, 8])
def test_rollup_output_is_sorted_for_any_partition_count(
    spark, small_shop, output, partitions
):
    rollup_df = revenue.customer_revenue(
        spark, small_shop, output, partitions=partitions
    )

    assert_matches_sql(rollup_df, "customer_revenue", small_shop)
    files = sorted(Path(output, "batch_customer_revenue.csv").glob("part-*"))
    ids = [
        line.split(",")[0]
        for file in files
        for line in file.read_text().splitlines()[1:]
    ]
    assert len(files) == partitions and ids == sorted(ids)
    exported_df = read_csv(
        spark, f"{output}/batch_customer_revenue.csv", rollup_df.schema
    )
    assert sorted(exported_df.collect()) == sorted(rollup_df.collect())
    report = spark.read.json(f"{output}/validation_report.json").first()
    assert report.result == "PASS"
    assert report.joins.rows_before_join == read_orders(spark, small_shop).count()
    assert (
        report.joins.rows_after_product_join
        == rollup_df.agg(F.sum("txn_count")).first()[0]
    )


def test_rollup_with_one_cent_mismatch_is_not_written(
    spark, small_shop, output, monkeypatch
):
    original = rollups.customer_rollup
    bad_total = col("revenue_total") + 0.01
    monkeypatch.setattr(
        rollups,
        "customer_rollup",
        lambda *dfs: original(*dfs).withColumn("revenue_total", bad_total),
    )

    with pytest.raises(ValidationError, match="differs"):
        revenue.customer_revenue(spark, small_shop, output)
    assert [path.name for path in Path(output).iterdir()] == ["validation_report.json"]


def test_service_rollup_filters_by_customer_id(spark, odd_shop):
    all_customers_df = services.service_customer_revenue(spark, odd_shop)
    filtered_df = services.service_customer_revenue(spark, odd_shop, customer_id="C1")
    assert (
        filtered_df.collect() == all_customers_df.where("customer_id = 'C1'").collect()
    )


def test_every_order_is_accepted_or_quarantined(spark, odd_shop, output):
    valid_df = datasets.build_working_dataset(spark, odd_shop, output)

    quarantine_df = spark.read.parquet(f"{output}/working_dataset_quarantine.parquet")
    order_ids_df = valid_df.select("order_id").union(quarantine_df.select("order_id"))
    assert_same_rows(
        order_ids_df.collect(),
        read_orders(spark, odd_shop).select("order_id").collect(),
    )
    assert {"unknown_customer", "unknown_product", "bad_order_date"} <= {
        row.reason for row in quarantine_df.collect()
    }
    report = spark.read.json(f"{output}/working_dataset_report.json").first()
    assert (report.rows_accepted, report.rows_quarantined) == (
        valid_df.count(),
        quarantine_df.count(),
    )
    assert (
        report.repeated_ids
        == spark.read.parquet(f"{output}/repeated_ids.parquet").count()
        > 0
    )


def test_strict_mode_fails_before_writing_working_dataset(spark, odd_shop, output):
    with pytest.raises(ValidationError, match="cannot be used"):
        datasets.build_working_dataset(spark, odd_shop, output, strict=True)
    assert not Path(output, "working_dataset.parquet").exists()


def test_strict_mode_accepts_clean_files(spark, tmp_path):
    rows = [{"order_id": "O1", "customer_id": "C1", "product_id": "P1"}]
    source = append_files(
        tmp_path, shop_orders=rows, shop_customers=rows, shop_products=rows
    )
    assert datasets.build_working_dataset(spark, source, strict=True).count() == 1


def test_overwriting_month_partition_preserves_other_partitions(
    spark, tmp_path, output
):
    orders = [
        {"order_id": "O1", "order_date": "2024-01-05"},
        {"order_id": "O2", "order_date": "2024-02-05"},
    ]
    source = append_files(tmp_path, shop_orders=orders)
    datasets.write_orders_by_month(spark, source, output)
    february_dir = Path(output, "orders_by_month.parquet", "order_month=2024-02")
    files_before = set(february_dir.iterdir())

    append_files(tmp_path, shop_orders=orders)
    months_df = datasets.write_orders_by_month(
        spark, source, output, only_month="2024-01"
    )

    assert {row.order_month: row.row_count for row in months_df.collect()} == {
        "2024-01": 2,
        "2024-02": 1,
    }
    assert set(february_dir.iterdir()) == files_before


def test_each_file_is_ingested_once(spark, tmp_path, output):
    # The second data row is intentionally malformed.
    source = append_files(
        tmp_path,
        order_csv_lines=make_order_file_rows(
            "a.csv", "O1,C1,2024-01-01,5,UPI", "O2,C1"
        ),
    )
    datasets.ingest_order_csv(spark, source, output)
    append_files(
        tmp_path,
        order_csv_lines=make_order_file_rows("b.csv", "O3,C1,2024-01-01,5,UPI"),
    )

    assert datasets.ingest_order_csv(spark, source, output).count() == 3
    loads = VersionedTables(spark, f"{output}/order_loads")
    assert sorted(row.order_id for row in loads.accumulated("orders").collect()) == [
        "O1",
        "O3",
    ]
    assert_same_rows(
        loads.accumulated("quarantine").collect(),
        [("a.csv", 2, "bad_field_count", "O2,C1")],
    )


def test_repeated_or_out_of_order_merge_keeps_latest_amount(
    spark, tmp_path, output, monkeypatch
):
    def merge(file_name, amount):
        lines = make_order_file_rows(
            file_name, f"O1,C9,,{amount},", f"O2,C9,,{amount},"
        )
        source = append_files(
            tmp_path / file_name,
            shop_orders=[{"order_id": "O1", "customer_id": "C1"}],
            order_csv_lines=lines,
        )
        return datasets.merge_csv_orders(spark, source, output).collect()

    expected = [
        ("O1", "C1", 7.0, "updated", "b.csv"),
        ("O2", "C9", 7.0, "inserted", "b.csv"),
    ]
    assert_same_rows(merge("b.csv", 7), expected)
    assert_same_rows(merge("b.csv", 7), expected)
    assert_same_rows(merge("a.csv", 3), expected)

    error_expr = raise_error(lit("made-up outage")).cast("string")
    monkeypatch.setattr(
        order_files,
        "merged_orders",
        lambda df, _: df.withColumn("order_id", error_expr),
    )
    with pytest.raises(Exception, match="outage"):
        merge("c.csv", 9)
    stored_df = UpsertTable(spark, f"{output}/merged_orders", ["order_id"]).read()
    assert [row.total_amount for row in stored_df.collect()] == [7.0, 7.0]


def test_amount_audit_applies_checks_in_priority_order(spark, tmp_path, output):
    defaults = {
        "quantity": 2,
        "unit_price": 5.0,
        "order_value": 10.0,
        "shipping_cost": 3.0,
        "coupon_discount": 1.0,
    }
    overrides = [
        {},
        {"total_amount": 12.004},
        {"total_amount": inf, "quantity": None},
        {"shipping_cost": nan},
    ]
    overrides += [
        {"order_value": 9.0, "total_amount": 1.0},
        *[{"total_amount": -12.0, "file_row": 9}] * 2,
    ]
    rows = [
        {"order_id": "O", **defaults, "total_amount": 12.0, **override}
        for override in overrides
    ]
    source = append_files(tmp_path, shop_orders=rows)

    findings_df = quality.audit_order_amounts(spark, source, output).drop("order_id")

    expected = [(3, "no_amount", None, None, 1), (4, "not_checkable", 12.0, None, 1)]
    expected += [
        (5, "value_differs", 1.0, 12.0, 1),
        (9, "total_differs", -12.0, 12.0, 2),
    ]
    assert_same_rows(findings_df.collect(), expected)
    orders_df = read_orders(spark, source)
    assert_same_rows(
        spark.read.parquet(f"{output}/audited_orders.parquet").collect(),
        orders_df.head(2),
    )
    quarantine_df = spark.read.parquet(f"{output}/amount_quarantine.parquet")
    assert quarantine_df.count() == 5 and {*orders_df.columns, "finding"} <= set(
        quarantine_df.columns
    )


def test_batch_flow_reads_csv_and_writes_all_reports(spark, odd_shop, output):
    datasets.export_source_files(spark, odd_shop, output)

    totals_df = batch_flow.batch_flow_end_to_end(spark, f"{output}/export", output)

    assert_matches_sql(totals_df, "batch_flow_end_to_end", odd_shop)
    assert "shop_orders" in "".join(
        file.read_text() for file in Path(output, "source_profile.json").glob("part-*")
    )
    assert (
        spark.read.json(f"{output}/partition_strategy.json").first().chosen_key
        == "customer_id"
    )
    assert [
        row.result
        for row in spark.read.json(f"{output}/flow_validation.json").collect()
    ] == ["PASS"] * 3
    assert read_csv(spark, f"{output}/partition_sizes.csv").count() == 2 + 4 + 8
    assert len(list(Path(output, "rollups/parallel_2.parquet").glob("part-*"))) == 2


def test_batch_flow_fails_on_rollup_mismatch(spark, odd_shop, monkeypatch):
    original = rollups.rollup
    monkeypatch.setattr(
        rollups,
        "rollup",
        lambda sales_df: original(sales_df).withColumn("rating_mean", lit(9.0)),
    )
    with pytest.raises(ValidationError, match="parallel_3"):
        batch_flow.batch_flow_end_to_end(spark, odd_shop, partition_counts=[3])


def test_merge_writes_plain_parquet_and_quarantines_invalid_lines(
    spark, tmp_path, output
):
    lines = make_order_file_rows(
        "a.csv", "O1,C1,2024-01-01,7,UPI", "O2,C1,2024-01-01,abc,UPI"
    )
    datasets.merge_csv_orders(
        spark,
        append_files(tmp_path, shop_orders=[{"order_id": "O1"}], order_csv_lines=lines),
        output,
    )

    assert [
        row.total_amount
        for row in spark.read.parquet(f"{output}/merged_orders").collect()
    ] == [7.0]
    quarantine_df = spark.read.parquet(f"{output}/merge_quarantine.parquet")
    assert [row.line_text for row in quarantine_df.collect()] == [
        "O2,C1,2024-01-01,abc,UPI"
    ]
