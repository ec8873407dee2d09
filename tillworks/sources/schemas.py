"""Schema definitions for all input tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

FILE_ROW = "file_row"

# Accepted header names in sales files, in priority order. Other columns match by their own name.
COLUMN_ALIASES = {
    "total_amount": ("total_amount", "sales", "amount"),
    "payment_method": (
        "payment_method",
        "payment method",
        "paymentmode",
        "payment_mode",
    ),
}


def get_column_aliases(column: str) -> Sequence[str]:
    """Return the lowercase aliases of a column, in priority order."""
    return next(
        (aliases for aliases in COLUMN_ALIASES.values() if column in aliases), (column,)
    )


@dataclass(frozen=True)
class Table:
    """Definition of an input table.

    A table with a `key` is a source file. Its key should be unique but may contain duplicates, so
    the table has an extra `file_row` column that records the original row order.
    """

    name: str
    columns: Mapping[str, str]
    required: Sequence[str]
    key: str | None = None
    short_name: str | None = None

    @property
    def names(self) -> list[str]:
        """Candidate names for the table in a directory or database."""
        return [self.name, self.short_name] if self.short_name else [self.name]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


CUSTOMERS = Table(
    name="shop_customers",
    short_name="customers",
    key="customer_id",
    required=["customer_id"],
    columns={
        "customer_id": "string",
        "customer_name": "string",
        "gender": "string",
        "age": "bigint",
        "age_group": "string",
        "date_of_birth": "string",
        "email": "string",
        "phone": "string",
        "city": "string",
        "state": "string",
        "pincode": "bigint",
        "registration_date": "string",
        "customer_tier": "string",
        "total_orders": "bigint",
        "total_spent": "double",
    },
)

PRODUCTS = Table(
    name="shop_products",
    short_name="products",
    key="product_id",
    required=["product_id"],
    columns={
        "product_id": "string",
        "product_name": "string",
        "category": "string",
        "brand": "string",
        "original_price": "double",
        "discount_percent": "bigint",
        "discount_amount": "double",
        "selling_price": "double",
        "stock_quantity": "bigint",
        "weight_kg": "double",
        "avg_rating": "double",
        "total_reviews": "bigint",
    },
)

ORDERS = Table(
    name="shop_orders",
    short_name="sales",
    key="order_id",
    required=["order_id", "customer_id", "order_date", "total_amount", "payment_mode"],
    columns={
        "order_id": "string",
        "customer_id": "string",
        "product_id": "string",
        "order_date": "string",
        "order_time": "string",
        "delivery_date": "string",
        "quantity": "bigint",
        "unit_price": "double",
        "order_value": "double",
        "shipping_cost": "double",
        "coupon_code": "string",
        "coupon_discount": "double",
        "total_amount": "double",
        "payment_mode": "string",
        "order_status": "string",
        "rating": "double",
        "review_text": "string",
        "city": "string",
        "state": "string",
        "customer_age": "bigint",
        "customer_age_group": "string",
    },
)

SOURCE_FILES = (CUSTOMERS, PRODUCTS, ORDERS)

ORDER_CSV_LINES = Table(
    name="order_csv_lines",
    required=["file_name", "line_no", "line_text"],
    columns={"file_name": "string", "line_no": "bigint", "line_text": "string"},
)

SALE_LOG = Table(
    name="sale_log",
    required=["log_partition", "log_offset", "msg_key", "payload"],
    columns={
        "log_partition": "int",
        "log_offset": "bigint",
        "msg_key": "string",
        "payload": "string",
    },
)

GROUP_OFFSETS = Table(
    name="group_offsets",
    required=["consumer_group", "log_partition", "committed_offset"],
    columns={
        "consumer_group": "string",
        "log_partition": "int",
        "committed_offset": "bigint",
        "log_generation": "int",
    },
)
GROUP_POSITION_SCHEMA = (
    "consumer_group string, log_partition int, committed_offset bigint"
)

ROLLUP = Table(
    name="customer_revenue",
    required=["customer_id", "txn_count", "revenue_total"],
    columns={
        "export_month": "string",
        "export_system": "string",
        "customer_id": "string",
        "txn_count": "bigint",
        "revenue_total": "double",
        "revenue_mean": "double",
        "quantity_total": "bigint",
        "rating_mean": "double",
    },
)

REVENUE_EXPORTS = Table(
    name="revenue_exports",
    required=["export_month", "export_system", *ROLLUP.required],
    columns=ROLLUP.columns,
)

LOOKUP_REQUESTS = Table(
    name="lookup_requests",
    required=["request_id", "customer_ids"],
    columns={"request_id": "bigint", "customer_ids": "array<string>"},
)

LISTING_REQUESTS = Table(
    name="listing_requests",
    required=["request_id", "customer_id"],
    columns={"request_id": "bigint", "customer_id": "string", "row_limit": "bigint"},
)

CHARGE_REQUESTS = Table(
    name="charge_requests",
    required=["request_id", "received_at", "amount_cents", "customer_id"],
    columns={
        "request_id": "bigint",
        "received_at": "timestamp_ntz",
        "amount_cents": "bigint",
        "customer_id": "string",
        "currency": "string",
        "idempotency_key": "string",
    },
)
