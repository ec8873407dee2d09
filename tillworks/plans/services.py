"""Batch processing of service requests: each plan maps a request DataFrame to a response DataFrame."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    nullif,
    posexplode,
    struct,
    when,
)

from tillworks.functions.text import first_non_empty, is_non_empty, null_to_empty
from tillworks.operators.joins import lookup, materialize_join_side
from tillworks.operators.ranking import limit_per_group
from tillworks.plans.sales import get_customer_tiers, deduplicate_source, order_totals
from tillworks.policy import DEFAULT_LISTING_ROWS
from tillworks.sources.schemas import FILE_ROW

CUSTOMER_RECORD_COLUMNS = ("customer_name", "city", "state", "customer_tier")
TRANSACTION_RECORD_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "order_date",
    "quantity",
    "total_amount",
    "rating",
    "payment_mode",
)

# The scope of a request with no customer filter.
_GLOBAL_SCOPE = ""
_PAGE_ROWS = 128


def _join_customer_records(requested: DataFrame, records: DataFrame) -> DataFrame:
    """Left join `records` onto `requested` by customer id and add a `status` of OK or NOT_FOUND."""
    records_with_status = records.select(lit("OK").alias("status"), "*")
    return lookup(requested, records_with_status, "customer_id").fillna(
        "NOT_FOUND", ["status"]
    )


def look_up_customers(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one response per requested id, including duplicates, with its request position in `list_index`."""
    requested = requests.select(
        "request_id", posexplode("customer_ids").alias("list_index", "customer_id")
    )
    responses = _join_customer_records(
        requested,
        deduplicate_source(customers, "customer_id", *CUSTOMER_RECORD_COLUMNS).fillna(
            ""
        ),
    )
    return responses.withColumn(
        "batch_ok",
        bool_and(col("status") == "OK").over(Window.partitionBy("request_id")),
    )


def look_up_entitlements(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the tier of each distinct requested customer id."""
    requested = (
        requests.select(explode("customer_ids").alias("customer_id"))
        .where("customer_id IS NOT NULL")
        .distinct()
    )
    return _join_customer_records(
        requested, get_customer_tiers(customers).withColumn("active", lit(True))
    )


def build_revenue_reports(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Return customer, order and revenue totals for each request's customer, or global totals if it has none."""
    totals = orders.groupBy("customer_id").agg(*order_totals())
    global_totals = totals.agg(
        struct(count("*"), F.sum("order_count"), F.sum("revenue"))
    ).scalar()
    customer_totals = struct(isnotnull("order_count"), "order_count", "revenue")
    schema = "struct<customer_groups: bigint, total_records: bigint, aggregate_total: double>"
    response = when(
        is_non_empty("customer_id"), customer_totals.cast(schema)
    ).otherwise(global_totals.cast(schema))
    # A null-safe join adds no null filter, so the join and the global totals share one scan of the orders.
    responses = lookup(requests, totals, "customer_id", nulls_match=True).withColumn(
        "answer", response
    )
    return responses.select("request_id", "answer.*").fillna(0)


def transaction_listings(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the first `row_limit` orders by order id for each request.

    Each scope (one customer, or all orders) is ranked once, however many requests use it.
    Requests then join only the pages of the ranking that they need, so neither a hot scope
    nor a long listing ends up in a single task.
    """
    limit = coalesce(nullif("row_limit", lit(0)), lit(DEFAULT_LISTING_ROWS))
    requested = requests.select(
        "request_id",
        null_to_empty("customer_id").alias("scope"),
        limit.alias("row_limit"),
    )
    requested = requested.where("row_limit > 0")
    ranked = _rank_by_scope(orders, requested)
    scope_counts = ranked.groupBy("scope").agg(count("*").alias("length"))
    pages = lookup(requested, scope_counts, "scope", "inner").withColumn(
        "page",
        expr(f"explode(sequence(0L, (least(row_limit, length) - 1) div {_PAGE_ROWS}))"),
    )
    joined = pages.join(
        ranked.withColumn("page", expr(f"list_index div {_PAGE_ROWS}")),
        ["scope", "page"],
    )
    listings = joined.where("list_index < row_limit").select(
        "request_id", "list_index", *TRANSACTION_RECORD_COLUMNS
    )
    return listings.fillna("").fillna(0)


def _rank_by_scope(orders: DataFrame, requested: DataFrame) -> DataFrame:
    """Rank each requested scope's orders as `list_index`, keeping rows up to that scope's largest `row_limit`."""
    limits = materialize_join_side(
        requested.groupBy("scope").agg(F.max("row_limit").alias("row_limit"))
    )
    # `copy_no` is a tiebreaker that lets identical rows be ranked in different tasks.
    rows = orders.select(
        *TRANSACTION_RECORD_COLUMNS,
        FILE_ROW,
        monotonically_increasing_id().alias("copy_no"),
    )
    sort_cols = ["order_id", FILE_ROW, "copy_no"]
    (global_limit,) = limits.where(col("scope") == _GLOBAL_SCOPE).select(
        "row_limit"
    ).first() or (0,)
    global_rows = (
        rows.orderBy(*sort_cols)
        .limit(min(global_limit, orders.count()))
        .withColumn("scope", lit(_GLOBAL_SCOPE))
    )
    scoped = lookup(
        rows.withColumn("scope", first_non_empty("customer_id")).union(global_rows),
        limits,
        "scope",
        "inner",
    )
    ranked = limit_per_group(scoped, ["scope"], sort_cols, "row_limit", "list_index")
    return ranked.select("scope", "list_index", *TRANSACTION_RECORD_COLUMNS)
