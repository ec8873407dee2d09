"""Parse log records into sale events. These functions support both batch and streaming DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    from_json,
    get,
    isnan,
    isnotnull,
    isnull,
    lit,
    schema_of_variant,
    struct,
    transform,
    when,
    xxhash64,
)

from tillworks.functions.columns import ColumnOrName
from tillworks.functions.dates import parse_time
from tillworks.functions.numbers import (
    exact_sum_or_zero,
    finite_or_null,
    null_to_zero,
    safe_divide,
)
from tillworks.functions.text import label
from tillworks.operators.dedupe import first_per_key
from tillworks.operators.projection import with_column_computed_once

POSITION_COLUMNS = ["log_partition", "log_offset"]
NUMBER_FIELDS = ("quantity", "total_amount", "rating")
MECHANISM_FIELDS = ("payment_method", "mechanism")
ROLLUP_FIELDS = ("customer_id", *NUMBER_FIELDS)

_JSON_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "corrupt"}
# The value Spark returns when an unquoted NaN token is parsed as a string.
_BARE_NAN = '"NaN"'
_IS_FLAT_JSON_SQL = """startswith(payload, '{') AND endswith(payload, '}')
    AND NOT contains(string(substr(binary(payload), 1, octet_length(payload) - 1)), '}')"""


def with_payload_fields(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add a `readable` flag and the requested payload fields, which are all null for a malformed payload.

    A payload is readable if it is exactly one JSON object. Numeric fields are null unless they hold
    a finite JSON number. `from_json` ignores trailing content, so the fast path only handles payloads
    whose sole closing brace is the last character and whose fields have the expected types. The few
    remaining payloads fall back to strict parsing.
    """
    field_types = {
        name: "double" if name in NUMBER_FIELDS else "string" for name in fields
    }
    fields_ddl = ", ".join(f"{name} {dtype}" for name, dtype in field_types.items())
    fast_path = when(
        expr(_IS_FLAT_JSON_SQL),
        from_json("payload", f"{fields_ddl}, corrupt string", _JSON_OPTIONS),
    )
    maybe_bare_nan = lit(_BARE_NAN).isin(
        [col(f"_quick.{name}") for name in fields if name not in NUMBER_FIELDS]
    )
    needs_strict_parse = isnull("_quick") | isnotnull("_quick.corrupt") | maybe_bare_nan
    parsed = with_column_computed_once(records, "_quick", fast_path)
    payload_struct = when(
        needs_strict_parse, _parse_payload_strict(field_types)
    ).otherwise(col("_quick"))
    parsed = with_column_computed_once(parsed, "_object", payload_struct)
    return parsed.select(
        *records.columns,
        isnotnull("_object").alias("readable"),
        *map(_extract_field, fields),
    )


def _parse_payload_strict(field_types: Mapping[str, str]) -> Column:
    """Parse the payload into a struct, returning null unless it is exactly one JSON object.

    The payload is wrapped in an array between two sentinels containing its hash, so it cannot pass by closing
    or reopening the array. Values are parsed as variants to distinguish numbers, strings and unquoted NaN.
    """
    digest = xxhash64("payload").cast("string")
    sentinel = concat(lit('{"_seal":'), digest, lit("}"))
    wrapped = concat(
        lit('{"objects":['),
        sentinel,
        lit(","),
        "payload",
        lit(","),
        sentinel,
        lit("]}"),
    )
    fields_ddl = ", ".join(f"{name}: variant" for name in field_types)

    def unwrap_payload(parsed: Column) -> Column:
        before, fields, after = (get(parsed["objects"], index) for index in range(3))
        is_valid = (
            parsed["corrupt"].isNull()
            & (before["_seal"] == digest)
            & (after["_seal"] == digest)
        )
        values = (
            _cast_variant(fields[name], dtype).alias(name)
            for name, dtype in field_types.items()
        )
        return when(
            is_valid & fields.isNotNull(),
            struct(*values, parsed["corrupt"].alias("corrupt")),
        )

    schema = f"objects array<struct<{fields_ddl}, _seal: string>>, corrupt string"
    return transform(array(from_json(wrapped, schema, _JSON_OPTIONS)), unwrap_payload)[
        0
    ]


def _cast_variant(value: Column, dtype: str) -> Column:
    source_type = schema_of_variant(value)
    converted = value.try_cast(dtype)
    if dtype == "double":
        return when(source_type.rlike("^(BIGINT|DECIMAL|DOUBLE)"), converted)
    return when((source_type != "DOUBLE") | ~isnan(value.try_cast("double")), converted)


def _extract_field(name: str) -> Column:
    value = col(f"_object.{name}")
    return (finite_or_null(value) if name in NUMBER_FIELDS else value).alias(name)


def deduplicate_deliveries(records: DataFrame, **totals: Column) -> DataFrame:
    """Deduplicate by `event_id`, keeping the lowest log position. Records with a null id are all kept."""
    keyed = records.withColumn(
        "_alone", when(isnull("event_id"), struct(*POSITION_COLUMNS))
    )
    return first_per_key(
        keyed, ["event_id", "_alone"], POSITION_COLUMNS, **totals
    ).drop("_alone")


def parse_sale_events(log: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse and deduplicate events, returning their log position, `event_id` and `fields`."""
    readable = with_payload_fields(log, ["event_id", *fields]).where("readable")
    return deduplicate_deliveries(
        readable.select(*POSITION_COLUMNS, "event_id", *fields)
    )


def filter_timestamped_events(events: DataFrame) -> DataFrame:
    """Parse `event_time`, drop events without a valid timestamp and add `event_day`."""
    parsed = with_column_computed_once(
        events, "event_time", parse_time("event_time")
    ).where("event_time IS NOT NULL")
    return parsed.withColumn("event_day", col("event_time").cast("date"))


def with_mechanism(events: DataFrame) -> DataFrame:
    """Set `mechanism` to the payment method, falling back to the mechanism field and then `Unknown`."""
    return events.withColumn("mechanism", label(*MECHANISM_FIELDS))


def parse_typed_records(log: DataFrame) -> DataFrame:
    """Parse all readable records into typed rows, including duplicate deliveries."""
    fields = [
        *(
            "event_id",
            "event_type",
            "event_time",
            "order_id",
            "customer_id",
            "product_id",
        ),
        *NUMBER_FIELDS,
        *MECHANISM_FIELDS,
        *("order_status", "state", "review_text"),
    ]
    readable = with_mechanism(with_payload_fields(log, fields).where("readable"))
    return readable.withColumn("event_time", parse_time("event_time")).drop(
        "msg_key", "payload", "payment_method"
    )


def event_sums(weight: Column | int = 1) -> list[Column]:
    """Return aggregate expressions for `event_count` and exact `revenue`. A weight of -1 retracts an event."""
    weight = lit(weight)
    return [
        F.sum(weight).alias("event_count"),
        exact_sum_or_zero(weight * col("total_amount")).alias("revenue"),
    ]


def rollup_sums(weight: Column | int = 1) -> list[Column]:
    """Return aggregate expressions for the customer rollup that are additive across batches."""
    weight = lit(weight)
    return [
        *event_sums(weight),
        exact_sum_or_zero(weight * col("quantity")).alias("quantity_total"),
        exact_sum_or_zero(weight * col("rating")).alias("rating_sum"),
        null_to_zero(F.sum(when(isnotnull("rating"), weight))).alias("rating_count"),
    ]


def compute_customer_sums(log: DataFrame) -> DataFrame:
    """Compute `rollup_sums` per customer over all events in the log."""
    return (
        parse_sale_events(log, ROLLUP_FIELDS).groupBy("customer_id").agg(*rollup_sums())
    )


def rollup_from_sums(sums: DataFrame, *extra_cols: ColumnOrName) -> DataFrame:
    """Build the per-customer event rollup. Missing amounts count as 0; missing ratings are excluded."""
    return sums.select(
        "customer_id",
        col("event_count").alias("txn_count"),
        col("revenue").cast("double").alias("revenue_total"),
        safe_divide("revenue", "event_count").alias("revenue_mean"),
        col("quantity_total").cast("double"),
        safe_divide("rating_sum", "rating_count").alias("rating_mean"),
        *extra_cols,
    )
