"""The CLI exposes every job and returns a nonzero exit code when validation fails."""

from datetime import date

import pytest

from tillworks import cli, storage


@pytest.fixture
def command(spark, monkeypatch):
    """Return a CLI runner on the shared Spark session, preserving scratch tables that other tests still read."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    monkeypatch.setattr(storage, "release_scratch", lambda session: None)
    return lambda *args: cli.main(args)


def test_options_are_derived_from_job_keyword_parameters():
    def parse(*args):
        return vars(cli.build_parser().parse_args(args))

    assert parse("customer_revenue", "in", "out") == {
        "job": "customer_revenue",
        "source": "in",
        "output": "out",
        "partitions": 4,
    }
    assert parse("rating_model", "in", "--cutoff", "2025-01-31")["cutoff"] == date(
        2025, 1, 31
    )
    assert parse("partition_balance", "in", "--partition-counts", "3", "5")[
        "partition_counts"
    ] == [3, 5]
    assert parse("run_consumer_groups", "in", "--reset")["reset"] is True


def test_query_result_is_written_under_job_name(spark, command, small_shop, output):
    assert command("customer_opportunities", small_shop, output, "--count", "3") == 0
    assert spark.read.parquet(f"{output}/customer_opportunities.parquet").count() == 3


@pytest.mark.parametrize(
    "job, report",
    [
        ("validate_rollup", "export_validation"),
        ("reconcile_batch_stream", "batch_stream_reconciliation"),
    ],
)
def test_failed_validation_writes_report_and_exits_nonzero(
    spark, command, odd_shop, output, job, report
):
    assert command(job, odd_shop, output) == 1
    assert "FAIL" in {
        row.result for row in spark.read.json(f"{output}/{report}.json").collect()
    }


def test_missing_source_prints_error_instead_of_raising(command, tmp_path, capsys):
    assert command("profile_source_files", str(tmp_path)) == 1
    assert "Missing source shop_orders" in capsys.readouterr().err
