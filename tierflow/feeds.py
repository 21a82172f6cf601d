"""The registered sources with their schemas and data quality rules."""

from tierflow.feed import FILE_FORMATS, NO_CORRUPT_RECORD, Feed
from tierflow.operators.validation import Rule, Severity

ERROR, WARNING = Severity.ERROR, Severity.WARNING

# Canonical order lifecycle statuses and the aliases that shops send for them.
ORDER_STATUSES = ("pending", "processing", "shipped", "delivered", "cancelled")
STATUS_ALIASES = {
    "new": "pending",
    "in transit": "shipped",
    "in_transit": "shipped",
    "complete": "delivered",
    "canceled": "cancelled",
}

# Partner files are stored in bronze unmodified and never parsed.
PARTNER_DROPS = "partner-drops"
PARTNER_RESTATEMENT_DAYS = 7

_UNKNOWN_STATUS = f"status NOT IN {ORDER_STATUSES}"
_BLANK_SKU = "sku IS NULL OR trim(sku) = ''"

SALES = Feed(
    name="sales",
    fields={
        "order_id": "string",
        "customer_id": "string",
        "product_id": "string",
        "quantity": "bigint",
        "unit_price": "double",
        "amount": "double",
        "status": "string",
        "order_date": "string",
        "ingested_at": "string",
    },
    key=("order_id",),
    file_formats=FILE_FORMATS,
    records_key="orders",
    stripped=("order_id", "customer_id", "product_id", "status"),
    lowered=("status",),
    times=("order_date", "ingested_at"),
    event_time="order_date",
    restatement_days=7,
    bronze_rules=(
        NO_CORRUPT_RECORD,
        Rule("no_null_order_id", ERROR, "order_id IS NULL"),
        Rule("positive_unit_price", ERROR, "unit_price IS NULL OR unit_price <= 0"),
        Rule("valid_status", WARNING, _UNKNOWN_STATUS),
    ),
    silver_rules=(
        Rule("no_null_order_date", ERROR, "order_date IS NULL"),
        Rule("positive_amount", ERROR, "amount IS NULL OR amount <= 0"),
        Rule("quantity_at_least_one", WARNING, "quantity IS NULL OR quantity < 1"),
    ),
    gold_rules=(
        Rule("non_negative_amount", ERROR, "amount IS NULL OR amount < 0"),
        Rule("valid_order_date", ERROR, "order_date IS NULL"),
        Rule("known_status", WARNING, _UNKNOWN_STATUS),
    ),
)

INVENTORY = Feed(
    name="inventory",
    fields={
        "product_id": "string",
        "sku": "string",
        "name": "string",
        "category": "string",
        "stock_qty": "bigint",
        "reorder_level": "bigint",
        "unit_cost": "double",
        "last_updated": "string",
        "ingested_at": "string",
    },
    key=("product_id", "sku"),
    file_formats=FILE_FORMATS,
    records_key="snapshots",
    stripped=("product_id", "sku", "name", "category"),
    times=("last_updated", "ingested_at"),
    event_time="last_updated",
    restatement_days=2,
    bronze_rules=(
        NO_CORRUPT_RECORD,
        Rule("no_null_product_id", ERROR, "product_id IS NULL"),
        Rule("non_negative_stock_qty", ERROR, "stock_qty < 0"),
        Rule(
            "valid_category", WARNING, "category IS NULL OR trim(category) = 'UNKNOWN'"
        ),
    ),
    silver_rules=(
        Rule("no_null_sku", ERROR, _BLANK_SKU),
        Rule("positive_unit_cost", ERROR, "unit_cost IS NULL OR unit_cost <= 0"),
        Rule(
            "reorder_level_positive",
            WARNING,
            "reorder_level IS NULL OR reorder_level < 0",
        ),
    ),
    gold_rules=(
        Rule("non_negative_unit_cost", ERROR, "unit_cost IS NULL OR unit_cost < 0"),
        Rule("non_null_sku_gold", ERROR, _BLANK_SKU),
    ),
)

_CUSTOMER_FIELDS = (
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "tier",
    "region",
    "signup_date",
    "ingested_at",
)

CUSTOMERS = Feed(
    name="customers",
    fields=dict.fromkeys(_CUSTOMER_FIELDS, "string"),
    key=("customer_id",),
    file_formats=("csv",),
    stripped=_CUSTOMER_FIELDS,
    empty_is_null=True,
    times=("signup_date", "ingested_at"),
    bronze_rules=(
        NO_CORRUPT_RECORD,
        Rule(
            "no_null_customer_id",
            ERROR,
            "customer_id IS NULL OR trim(customer_id) = ''",
        ),
    ),
)

_feed_registry = {feed.name: feed for feed in (SALES, INVENTORY, CUSTOMERS)}


def register_feed(feed: Feed) -> None:
    """Register a feed for use by all jobs, replacing any existing feed with the same name."""
    _feed_registry[feed.name] = feed


def find_feed(source: str | Feed) -> Feed:
    """Look up a registered feed by name. A ``Feed`` instance is returned unchanged."""
    if isinstance(source, Feed):
        return source
    if source not in _feed_registry:
        raise ValueError(
            f"unknown source {source!r}; choose from {sorted(_feed_registry)}"
        )
    return _feed_registry[source]
