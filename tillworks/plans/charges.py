"""Idempotent charge ids and ledger entries for card charge requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit

from tillworks.functions.identifiers import charge_id
from tillworks.functions.numbers import null_to_zero
from tillworks.functions.text import first_non_empty, null_to_empty
from tillworks.operators.dedupe import first_per_key

_ARRIVAL_ORDER = ["received_at", "request_id"]


def _with_idempotency_key(requests: DataFrame) -> DataFrame:
    """Add the `effective_key` shared by retries: the idempotency key, falling back to customer id and amount."""
    cents = null_to_zero("amount_cents")
    fallback = concat(null_to_empty("customer_id"), lit(":"), cents.cast("string"))
    return requests.withColumns(
        {
            "effective_key": first_non_empty("idempotency_key", fallback),
            "amount_cents": cents,
        }
    )


def assign_charge_ids(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and assign each a charge id that is stable across retries."""
    deduped = (
        _with_idempotency_key(requests)
        .select("request_id", "effective_key", "amount_cents")
        .distinct()
    )
    return deduped.select(
        "request_id",
        "effective_key",
        charge_id("effective_key").alias("charge_id"),
        "amount_cents",
    )


def get_charge_attempts(requests: DataFrame) -> DataFrame:
    """Select the request columns needed to build the ledger."""
    return _with_idempotency_key(requests).select(
        "effective_key", "amount_cents", *_ARRIVAL_ORDER, "customer_id"
    )


def aggregate_attempts_per_amount(
    new_attempts: DataFrame, earlier: DataFrame | None = None
) -> DataFrame:
    """Return the earliest request and `requests` count per key and amount, merged with any `earlier` results."""
    new_counts = new_attempts.withColumn("requests", lit(1).cast("long"))
    all_counts = new_counts if earlier is None else new_counts.unionByName(earlier)
    merged = first_per_key(
        all_counts,
        ["effective_key", "amount_cents"],
        _ARRIVAL_ORDER,
        total=F.sum("requests"),
    )
    return merged.drop("requests").withColumnRenamed("total", "requests")


def build_ledger_entries(attempt_counts: DataFrame) -> DataFrame:
    """Build one charge per key from its earliest request, given the output of `aggregate_attempts_per_amount`."""
    return first_per_key(
        attempt_counts, ["effective_key"], _ARRIVAL_ORDER, attempts=F.sum("requests")
    ).selectExpr(
        "effective_key",
        "request_id AS first_request_id",
        "received_at",
        "customer_id",
        "amount_cents",
        "attempts",
        "attempts - requests AS conflicting_attempts",
    )
