"""Test that jobs read Parquet, CSV and JDBC sources consistently and report missing inputs."""

import csv
import random
from pathlib import Path

import pytest

from tests import shop
from tests.expected import assert_matches_sql, assert_same_rows
from tillworks.errors import SourceError
from tillworks.jobs import datasets, quality, reconciliation, revenue, services
from tillworks.sources.csv_files import read_large_csv
from tillworks.sources.database import Database
from tillworks.sources.schemas import CUSTOMERS, ORDERS, SOURCE_FILES
from tillworks.sources.tables import (
    read_orders,
    read_shop_tables,
    read_table,
    scan_table,
)


def write_text(directory, **files):
    for name, lines in files.items():
        Path(directory, f"{name}.csv").write_text("\n".join(lines) + "\n", "utf-8")
    return str(directory)


def test_csv_and_parquet_sources_give_same_results(spark, odd_shop, output):
    datasets.export_source_files(spark, odd_shop, output)
    for job in (
        revenue.customer_revenue,
        datasets.build_working_dataset,
        quality.profile_source_files,
    ):
        assert_matches_sql(job(spark, f"{output}/export"), job.__name__, odd_shop)


def test_csv_headers_map_to_schema_and_rows_are_numbered_in_file_order(spark, tmp_path):
    lines = [
        "\ufeffSales,Order_ID,Customer_ID,Order_Date,Payment Method,Review_Text",
        '"₹1,200.50",O2,C1,2024-01-02,UPI,"two',
        'lines, ""quoted"""',
        'abc,O1,,2024-01-01,"",',
    ]
    orders = read_orders(spark, write_text(tmp_path, sales=lines))

    assert orders.dtypes == [*ORDERS.columns.items(), ("file_row", "bigint")]
    assert_same_rows(
        orders.select(
            "file_row",
            "order_id",
            "customer_id",
            "total_amount",
            "payment_mode",
            "review_text",
        ).collect(),
        [
            (1, "O2", "C1", 1200.5, "UPI", 'two\nlines, "quoted"'),
            (2, "O1", None, None, "", None),
        ],
    )


def test_multiline_csv_files_are_split_and_numbered_in_order(spark, tmp_path, settings):
    rng = random.Random(4)
    table_dir = tmp_path / "customers.csv"
    cities = [
        "".join(rng.choices('ab,"\n\r é', k=rng.choice([1, 2, 5, 9, 900])))
        for _ in range(60)
    ]
    rows = [(f"C{number}", city) for number, city in enumerate(cities, 1)]
    table_dir.mkdir()
    for name, file_rows, line_ending in (
        ("a", rows[:25], "\n"),
        ("b", rows[25:], "\r\n"),
    ):
        with open(table_dir / f"{name}.csv", "w", encoding="utf-8", newline="") as file:
            writer = csv.writer(file, quoting=csv.QUOTE_ALL, lineterminator=line_ending)
            writer.writerows([("Customer_ID", "City"), (), *file_rows])
    settings({"spark.sql.files.maxPartitionBytes": "300"})

    assert spark.read.text(str(table_dir)).rdd.getNumPartitions() > 20
    customers = read_table(spark, str(tmp_path), CUSTOMERS).select(
        "customer_id", "city", "file_row"
    )
    assert_same_rows(
        customers.collect(),
        [(*row, row_number) for row_number, row in enumerate(rows, 1)],
    )


def write_reviews(directory, files):
    """Write synthetic reviews, many multiline, to CSV files of varying size and return the numbered rows."""
    rng, rows = random.Random(7), []
    for file_index in range(files):
        texts = [
            "".join(rng.choices(["good", ",", '"', "\n", "\n\n"], k=3))
            for _ in range(rng.randint(1, 60))
        ]
        file_rows = [
            (f"O{file_index}-{index}", rng.choice([text, "plain"]))
            for index, text in enumerate(texts)
        ]
        with open(
            directory / f"{file_index:02}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            csv.writer(file, lineterminator="\n").writerows(
                [("order_id", "review"), *file_rows]
            )
        rows += file_rows
    return [(*row, row_number) for row_number, row in enumerate(rows, 1)]


@pytest.mark.parametrize(
    "execution",
    [
        {},
        {"spark.sql.autoBroadcastJoinThreshold": "-1"},
        {
            "spark.sql.codegen.wholeStage": "false",
            "spark.sql.codegen.factoryMode": "NO_CODEGEN",
        },
    ],
    ids=["default", "shuffled", "interpreted"],
)
def test_csv_row_numbers_are_stable_when_task_reads_multiple_splits(
    spark, tmp_path, settings, execution
):
    expected = write_reviews(tmp_path, files=12)
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "400",
            "spark.sql.files.openCostInBytes": "0",
            **execution,
        }
    )
    assert_same_rows(read_large_csv(spark, str(tmp_path), "number").collect(), expected)


def test_csv_source_tolerates_parallelism_change_after_opening(
    spark, tmp_path, settings
):
    expected = write_reviews(tmp_path, files=3)
    settings({"spark.sql.files.openCostInBytes": "0"})
    df = read_large_csv(spark, str(tmp_path), "number")
    settings(
        {
            "spark.sql.leafNodeDefaultParallelism": str(
                spark.sparkContext.defaultParallelism + 5
            )
        }
    )
    assert_same_rows(df.collect(), expected)


def test_csv_source_raises_when_splits_change_after_opening(spark, tmp_path, settings):
    write_reviews(tmp_path, files=3)
    df = read_large_csv(spark, str(tmp_path), "number")
    settings({"spark.sql.files.maxPartitionBytes": "100"})
    with pytest.raises(Exception, match="open it again"):
        df.collect()


def test_quoted_and_unquoted_csv_records_parse_identically(spark, tmp_path):
    write_text(
        tmp_path,
        table=[
            "a,b,c",
            "1,, x ",
            '"1",, x ',
            "2",
            '"2"',
            "3,y,z,surplus",
            '"3",y,z,surplus',
            '4,"",',
        ],
    )
    df = read_large_csv(spark, f"{tmp_path}/table.csv", "number").drop("number")
    assert_same_rows(
        df.collect(),
        2 * [("1", None, " x "), ("2", None, None), ("3", "y", "z")]
        + [("4", "", None)],
    )


def test_mid_field_quote_is_literal_but_unclosed_quoted_field_raises(spark, tmp_path):
    source = write_text(
        tmp_path,
        customers=["Customer_ID,City", 'C1,5" Town', "C2,Ville"],
        sales=["Order_ID", '"O1'],
    )
    assert_same_rows(
        read_table(spark, source, CUSTOMERS).select("city").collect(),
        [('5" Town',), ("Ville",)],
    )
    with pytest.raises(SourceError, match="never closed"):
        read_orders(spark, source)


def test_rejects_mismatched_csv_headers_within_table(spark, tmp_path):
    Path(tmp_path, "customers.csv").mkdir()
    write_text(
        tmp_path / "customers.csv",
        a=["Customer_ID,City", "C1,Town"],
        b=["City,Customer_ID", "Town,C2"],
    )
    with pytest.raises(Exception, match="share one header"):
        read_table(spark, str(tmp_path), CUSTOMERS).collect()


def test_empty_table_directory_error_includes_table_name(spark, tmp_path):
    Path(tmp_path, "sales.parquet").mkdir()
    with pytest.raises(SourceError, match="Cannot read shop_orders"):
        read_orders(spark, str(tmp_path))


def test_error_lists_missing_tables_and_columns(spark, tmp_path):
    source = write_text(
        tmp_path, sales=["Order_ID,Customer_ID,Order_Date,Payment_Mode"]
    )
    with pytest.raises(
        SourceError, match=r"total_amount.*shop_customers.*shop_products"
    ):
        read_shop_tables(spark, source)


def test_source_directories_are_searched_in_order(spark, tmp_path, odd_shop):
    source = write_text(tmp_path, customers=["Customer_ID", "only"]) + "," + odd_shop
    assert read_table(spark, source, CUSTOMERS).count() == 1
    assert not read_orders(spark, source).isEmpty()


def test_raw_order_csv_ingestion_matches_reference_sql_when_split(
    spark, tmp_path, odd_shop, settings
):
    csv_dir = tmp_path / "order_csv"
    csv_dir.mkdir()
    write_text(
        csv_dir,
        **{
            name.removesuffix(".csv"): lines for name, lines in shop.ORDER_FILES.items()
        },
    )
    settings({"spark.sql.files.maxPartitionBytes": "100"})
    assert_matches_sql(
        datasets.ingest_order_csv(spark, str(tmp_path)), "ingest_order_csv", odd_shop
    )


def test_rollup_reconciliation_ignores_header_case(spark, tmp_path):
    measures = "txn_count,revenue_total,revenue_mean,quantity_total,rating_mean"
    source = write_text(
        tmp_path,
        baseline_customer_revenue=[f"Customer_ID,{measures}", "7,2,30.5,15.25,3,"],
        stream_customer_revenue=[f"CUSTOMER_ID,{measures}", "7.0,2,30.5,15.25,3.0,"],
    )
    with pytest.raises(SourceError, match="service_customer_revenue.csv"):
        reconciliation.reconcile_three_way(spark, source)

    write_text(
        tmp_path,
        service_customer_revenue=[f"customer_id,{measures}", "7,2,30.5,15.25,3,0.0"],
    )
    assert [
        row.result
        for row in reconciliation.reconcile_three_way(spark, source).collect()
    ] == ["PASS"] * 3


def test_compare_only_requires_stored_model_outputs(spark, odd_shop, output):
    with pytest.raises(SourceError, match="batch_customer_revenue.csv"):
        reconciliation.three_model_revenue_run(
            spark, odd_shop, output, compare_only=True
        )

    reconciliation.three_model_revenue_run(spark, odd_shop, output)
    report = spark.read.json(f"{output}/three_model_report.json")
    assert sorted(row.system for row in report.collect()) == [
        "batch",
        "service",
        "stream",
    ]


@pytest.fixture(scope="module")
def database_url(spark, odd_shop):
    """Load odd_shop into in-memory Derby and return its JDBC URL. Derby runs in Spark's JVM and opens no port."""
    url = "jdbc:derby:memory:shop"
    for table in SOURCE_FILES:
        # Derby cannot store NaN.
        df = read_table(spark, odd_shop, table).replace(float("nan"), None)
        df.write.jdbc(f"{url};create=true", table.short_name)
    # Copy the last table (orders) to a separate schema. Use VARCHAR, as Derby cannot group by its default text type.
    jdbc_properties = {"createTableColumnTypes": "customer_id VARCHAR(20)"}
    df.where("customer_id IS NOT NULL").write.jdbc(
        url, "archive.sales", properties=jdbc_properties
    )
    df.where("customer_id IS NULL").drop("customer_id").write.jdbc(
        url, "archive.sales", "append"
    )
    return url


def test_service_rollup_uses_partitioned_jdbc_read(spark, database_url, odd_shop):
    assert scan_table(spark, database_url, ORDERS).rdd.getNumPartitions() > 1
    rollup = services.service_customer_revenue(spark, database_url)
    assert_matches_sql(rollup, "service_customer_revenue", odd_shop)


def test_service_rollup_can_be_pushed_down_to_database(spark, database_url, odd_shop):
    rollup = services.service_customer_revenue(
        spark, database_url, schema="archive", in_database=True
    )
    assert_matches_sql(rollup, "service_customer_revenue", odd_shop)


def test_schema_split_column_and_connections_are_configurable(spark, database_url):
    orders = Database(
        spark, database_url, "archive", split_column="File_Row", connections=2
    ).read(ORDERS)
    assert orders.rdd.getNumPartitions() == 2 and orders.count() == len(
        shop.generate_dirty_tables()[ORDERS.name]
    )
    with pytest.raises(SourceError, match="no column absent"):
        services.service_customer_revenue(spark, database_url, split_column="absent")

    results = quality.database_count_check(
        spark, database_url, schema="archive"
    ).collect()
    assert {row.table_name: row.row_count for row in results if row.row_count} == {
        ORDERS.name: orders.count()
    }


def test_count_check_passes_on_expected_counts(spark, database_url):
    n_customers, n_products, n_orders = (
        len(shop.generate_dirty_tables()[table.name]) for table in SOURCE_FILES
    )
    result_df = quality.database_count_check(
        spark,
        database_url,
        expected_customers=n_customers,
        expected_products=n_products,
        expected_orders=n_orders,
    )
    assert [row.result for row in result_df.collect()] == ["PASS"] * 3


def test_count_check_reports_unreadable_database_with_credentials_redacted(
    spark, output, monkeypatch
):
    # The dummy password is also the database name, so it would appear in the error unless redacted.
    monkeypatch.setenv("TILLWORKS_DB_PASSWORD", "not-a-real-secret")
    result_df = quality.database_count_check(
        spark, "jdbc:derby:memory:not-a-real-secret", output
    )

    assert [(row.row_count, row.result) for row in result_df.collect()] == [
        (None, "FAIL")
    ] * 3
    report = "".join(file.read_text() for file in Path(output).rglob("part-*"))
    assert "***" in report and "not-a-real-secret" not in report


# Dummy hosts and credentials.
@pytest.mark.parametrize(
    "url",
    [
        "jdbc:postgresql://db.invalid/shop?password=example",
        "jdbc:mysql://someone:example@db.invalid/shop",
    ],
)
def test_rejects_credentials_in_jdbc_url(spark, url):
    with pytest.raises(SourceError, match="TILLWORKS_DB_PASSWORD") as exc_info:
        scan_table(spark, url, ORDERS)
    assert "example" not in str(exc_info.value)
