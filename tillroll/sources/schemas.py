"""Declared schemas of the platform's tables and request feeds.

Money is ``decimal(18,2)``, times are ``timestamp_ntz`` in UTC and every id is
a ``bigint``. Tables are read under these schemas, never inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


LONG, INT, STR, BOOL = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType()

CART_ITEM = T.StructType(
    [T.StructField("product_id", LONG, True), T.StructField("quantity", INT, True)]
)

SCHEMAS: dict[str, T.StructType] = {
    "merchants": _schema(
        ("id", LONG), ("email", STR), ("business_name", STR), ("industry", STR),
        ("status", STR), ("created_at", TS),
    ),
    "stores": _schema(
        ("id", LONG), ("user_id", LONG), ("name", STR), ("address", STR), ("phone", STR),
        ("email", STR), ("manager", STR),
    ),
    "products": _schema(
        ("id", LONG), ("user_id", LONG), ("location_id", LONG), ("name", STR), ("sku", STR),
        ("stock", INT), ("price", MONEY), ("buying_price", MONEY), ("image_path", STR),
    ),
    "invoices": _schema(
        ("id", LONG), ("user_id", LONG), ("location_id", LONG), ("amount", MONEY),
        ("location", STR), ("customer_name", STR), ("customer_email", STR),
        ("customer_phone", STR), ("customer_address", STR), ("promo_code", STR),
        ("timestamp", TS),
    ),
    "invoice_lines": _schema(
        ("id", LONG), ("sale_id", LONG), ("product_id", LONG), ("quantity", INT),
        ("amount", MONEY), ("item_name", STR),
    ),
    "store_reviews": _schema(
        ("id", LONG), ("user_id", LONG), ("location_id", LONG), ("customer_name", STR),
        ("rating", INT), ("comment", STR), ("status", STR), ("created_at", TS),
    ),
    "campaigns": _schema(
        ("id", LONG), ("user_id", LONG), ("name", STR), ("segment", STR), ("channel", STR),
        ("coupon_code", STR), ("discount_type", STR), ("discount_value", MONEY),
        ("message_body", STR), ("recipients_count", INT), ("sent_at", TS),
        ("start_date", TS), ("end_date", TS), ("status", STR),
    ),
    "campaign_invitees": _schema(
        ("id", LONG), ("campaign_id", LONG), ("customer_email", STR), ("clicked", BOOL),
        ("clicked_at", TS), ("converted", BOOL), ("sale_id", LONG),
    ),
    "staff": _schema(
        ("id", LONG), ("user_id", LONG), ("name", STR), ("role", STR), ("salary", MONEY),
        ("email", STR), ("phone", STR), ("status", STR), ("created_at", TS),
    ),
    "expenses": _schema(
        ("id", LONG), ("user_id", LONG), ("category", STR), ("amount", MONEY),
        ("description", STR), ("date", TS),
    ),
    "checkout_requests": _schema(
        ("request_id", LONG), ("ts", TS), ("channel", STR), ("user_id", LONG),
        ("campaign_id", LONG), ("location_id", LONG), ("customer_name", STR),
        ("customer_email", STR), ("customer_phone", STR), ("customer_address", STR),
        ("promo_code", STR), ("items", T.ArrayType(CART_ITEM, True)), ("product_id", LONG),
        ("quantity", INT),
    ),
    "promo_visits": _schema(
        ("request_id", LONG), ("ts", TS), ("campaign_id", LONG), ("email", STR),
    ),
    "contact_messages": _schema(
        ("id", LONG), ("user_id", LONG), ("category", STR), ("subject", STR), ("message", STR),
        ("status", STR), ("created_at", TS),
    ),
    "back_office_requests": _schema(
        ("request_id", LONG), ("ts", TS), ("user_id", LONG), ("kind", STR), ("answers_json", STR),
        ("module_name", STR), ("is_active", BOOL), ("location_id", LONG), ("customer_name", STR),
        ("rating", INT), ("comment", STR), ("sale_id", LONG), ("customer_email", STR),
        ("customer_phone", STR), ("old_email", STR), ("name", STR), ("email", STR), ("phone", STR),
        ("address", STR), ("table_name", STR), ("action", STR), ("store_id", LONG),
        ("product_id", LONG), ("staff_id", LONG), ("expense_id", LONG), ("review_id", LONG),
        ("campaign_id", LONG), ("manager", STR), ("sku", STR), ("stock", INT), ("price", MONEY),
        ("buying_price", MONEY), ("role", STR), ("salary", MONEY), ("status", STR), ("category", STR),
        ("amount", MONEY), ("description", STR),
    ),
}
# Tables of an older extract lack the columns that were added since.
_SINCE_ADDED = {"invoices": ["customer_address"], "campaigns": ["start_date", "end_date", "status"]}
for _name, _columns in _SINCE_ADDED.items():
    SCHEMAS[f"legacy_{_name}"] = T.StructType([f for f in SCHEMAS[_name].fields if f.name not in _columns])

# The ten tables that hold the platform's state, parents before children.
BASE_TABLES = [
    "merchants", "stores", "products", "campaigns", "staff", "expenses",
    "invoices", "invoice_lines", "store_reviews", "campaign_invitees",
]

# Request feeds: repeated deliveries share a request_id.
FEEDS = ["checkout_requests", "promo_visits"]

ALL_TABLES = BASE_TABLES + FEEDS

# Tables that only some jobs read; a folder may lack them.
OTHER_TABLES = ["contact_messages", "back_office_requests", "legacy_invoices", "legacy_campaigns"]
