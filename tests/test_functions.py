"""Test column expressions against the Python standard library and hand-computed results."""

import csv
import random
import uuid
import zlib
from datetime import date, datetime
from decimal import Decimal
from math import inf, nan

import pytest
from pyspark.sql.functions import col, transform

from tillworks.functions import csv_fields, dates, identifiers, numbers, text
from tillworks.policy import EVENT_ID_NAMESPACE

KEYS = ["", " ", "abc", "ключ", "\U0001f600", *(f"O{n}" for n in range(200))]


@pytest.fixture(scope="module")
def evaluate(spark):
    def evaluate_expression(expression, values):
        df = spark.createDataFrame([(value,) for value in values], "value string")
        return dict(df.select("value", expression(col("value"))).collect())

    return evaluate_expression


def test_event_ids_are_version_5_uuids(evaluate):
    namespace = uuid.UUID(EVENT_ID_NAMESPACE)
    assert evaluate(identifiers.sale_event_id, KEYS) == {
        key: str(uuid.uuid5(namespace, key)) for key in KEYS
    }


def test_charge_ids_use_dns_namespace(evaluate):
    expected = {
        key: "CHG-" + uuid.uuid5(uuid.NAMESPACE_DNS, key).hex[:12].upper()
        for key in KEYS
    }
    assert evaluate(identifiers.charge_id, KEYS) == expected


def test_keys_are_partitioned_by_crc32(evaluate):
    partition_by_key = evaluate(lambda key: identifiers.log_partition_of(key, 7), KEYS)
    assert partition_by_key == {key: zlib.crc32(key.encode()) % 7 for key in KEYS}


def test_fingerprints_distinguish_null_positions_and_column_boundaries(spark):
    rows = [("a", None), (None, "a"), ("a", ""), ("", "a"), (None, None), ("a", None)]
    fingerprints_df = spark.createDataFrame(rows, "x string, y string").select(
        identifiers.fingerprint("x", "y")
    )
    assert fingerprints_df.distinct().count() == len(set(rows))


def test_parse_day_accepts_only_valid_dates_in_exact_format(evaluate):
    invalid = [
        "2023-02-29",
        "2024-2-29",
        "2024-02",
        "2024-02-29 ",
        "2024-02-29\n",
        "29-02-2024",
        "0000-01-01",
        "",
        None,
    ]
    invalid += [
        "2024-2-9 x",
        " 2024-2-29",
        "+2024-2-29",
        "12024-2-29",
        "2024-02-9T",
        "2024-02-9 ",
        "२०२४-०२-२९",
    ]
    expected = {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)}
    assert evaluate(dates.parse_day, expected) == expected


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(evaluate):
    invalid = [
        "2024-03-10T24:00:00",
        "2024-03-10T23:59:60",
        "2024-03-10 02:30:00",
        "2024-03-10T02:30:00Z",
        "2024-03-10",
    ]
    expected = {
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(invalid),
    }
    assert evaluate(dates.parse_time, expected) == expected


def test_epoch_seconds_ignores_time_zone_and_dst(evaluate):
    timestamps = ["1969-12-31T23:59:59", "2024-03-10T02:30:00", "2024-11-03T01:30:00"]
    expected = {
        ts: (datetime.fromisoformat(ts) - datetime(1970, 1, 1)).total_seconds()
        for ts in timestamps
    }
    assert (
        evaluate(lambda ts: dates.epoch_seconds(dates.parse_time(ts)), timestamps)
        == expected
    )


def test_parse_currency_accepts_only_valid_amounts(evaluate):
    invalid = ["abc", "NaN", "1e3", "+1", "1.", ".5", "1 000", "5\n", "", None]
    expected = {
        "₹1,234.50": 1234.5,
        " ₹ -12 ": -12.0,
        "007": 7.0,
        **dict.fromkeys(invalid),
    }
    assert evaluate(numbers.parse_currency, expected) == expected


def test_strips_single_float_suffix_from_id(evaluate):
    expected = {
        "42.0": "42",
        "42.0.0": "42.0",
        "42.00": "42.00",
        "4200": "4200",
        "42.0\n": "42.0\n",
        None: None,
    }
    assert evaluate(text.without_float_suffix, expected) == expected


@pytest.mark.parametrize("partitions", [1, 7])
def test_sums_are_exact_under_any_partitioning(spark, partitions):
    rng = random.Random(5)
    cents = [rng.randrange(-(10**11), 10**11) for _ in range(3000)]
    values = [(amount / 100,) for amount in cents] + [(None,), (nan,)]
    amounts = spark.createDataFrame(values, "x double").repartition(partitions)
    total, count = amounts.agg(numbers.exact_sum("x"), numbers.value_count("x")).first()
    assert (total, count) == (Decimal(sum(cents)) / 100, len(cents))


def test_exact_sum_includes_large_amounts_or_raises_on_overflow(spark):
    def sum_and_count(*values):
        amounts = spark.createDataFrame([(value,) for value in values], "x double")
        return tuple(
            amounts.agg(numbers.exact_sum("x"), numbers.value_count("x")).first()
        )

    assert sum_and_count(2e18, 10.0) == (2 * 10**18 + 10, 2)
    for amount in (1e19, -inf):
        with pytest.raises(Exception, match="Cannot add up the amount"):
            sum_and_count(amount, 10.0)


def test_csv_field_splitting_matches_python_csv_reader(evaluate):
    rng = random.Random(2)
    lines = [
        "".join(rng.choices('ab,," \\', k=rng.randrange(1, 12))) for _ in range(2000)
    ]
    lines.append('"' + 'long, ""text"" ' * 20_000 + '",end')
    fields_by_line = evaluate(
        lambda line: transform(csv_fields.split_fields(line), csv_fields.unquote), lines
    )
    csv.field_size_limit(10**6)
    assert fields_by_line == {line: next(csv.reader([line])) for line in lines}
