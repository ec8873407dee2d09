"""Business rules and fixed identifiers."""

# The sale log's partition count, its only event type and the UUID namespace for its event ids.
LOG_PARTITIONS = 4
SALE_EVENT_TYPE = "sale.recorded"
EVENT_ID_NAMESPACE = "7782aac0-a222-4e39-b4c2-579a4e050aed"

# Sales of at least this many rupees raise an alert.
HIGH_VALUE_THRESHOLD = 5000.0

# Default labels for missing values.
UNKNOWN = "Unknown"
DEFAULT_TIER = "Standard"

# Dashboard labels for abbreviated payment methods, and the methods settled by card charge.
PAYMENT_LABELS = {
    "UPI": "UPI (Unified Payments Interface)",
    "COD": "COD (Cash on Delivery)",
}
CARD_MECHANISMS = ("Debit Card", "Credit Card")

# Campaign actions, and the order count needed to qualify for the VIP action.
VIP_ORDERS = 5
VIP_ACTION = "VIP loyalty + personalized repeat-purchase offer"
CROSS_SELL_ACTION = "Cross-sell complementary products"
RETENTION_ACTION = "Retention offer to encourage another purchase"

# Tolerances for floating-point comparisons.
ABSOLUTE_TOLERANCE = 1e-6
RELATIVE_TOLERANCE = 1e-12

# Allowed rounding difference between an order's amount and the amount computed from its fields.
AMOUNT_TOLERANCE = 0.005

# Minimum number of sales required for analysis.
MINIMUM_SALES = 50_000

# Default row limit for a transaction listing.
DEFAULT_LISTING_ROWS = 100
