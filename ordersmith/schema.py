"""Declared schemas and constraints of the food-ordering database, as data.

The stored tables are Parquet exports of an operational database that
enforced keys, lengths, label lists and references.  Parquet enforces none of
these, so the rules live here and the integrity operators read them.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import types as T

# Money is DECIMAL(10,2) everywhere: the largest magnitude that fits.
MONEY = T.DecimalType(10, 2)
MONEY_LIMIT = Decimal("99999999.99")
# Wide decimal used for sums of money in reports.
MONEY_SUM = T.DecimalType(20, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


LONG, INT, TEXT, TS = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampNTZType()

STORED_SCHEMAS: dict[str, T.StructType] = {
    "restaurant": _schema(
        ("restaurant_id", LONG), ("name", TEXT), ("location", TEXT), ("contact_number", TEXT)
    ),
    "menu_item": _schema(
        ("item_id", LONG), ("restaurant_id", LONG), ("name", TEXT), ("category", TEXT),
        ("price", MONEY),
    ),
    "diner": _schema(
        ("customer_id", LONG), ("name", TEXT), ("email", TEXT), ("phone", TEXT),
        ("address", TEXT), ("password_hash", TEXT),
    ),
    "food_order": _schema(
        ("order_id", LONG), ("customer_id", LONG), ("order_date", TS), ("status", TEXT),
        ("total_amount", MONEY),
    ),
    "order_line": _schema(
        ("order_detail_id", LONG), ("order_id", LONG), ("item_id", LONG), ("quantity", INT),
        ("subtotal", MONEY),
    ),
    "payment": _schema(
        ("payment_id", LONG), ("order_id", LONG), ("payment_method", TEXT),
        ("payment_status", TEXT), ("amount", MONEY), ("payment_date", TS),
    ),
}

# Load order: every table comes after the tables it references.
STORED_TABLES: tuple[str, ...] = (
    "restaurant", "menu_item", "diner", "food_order", "order_line", "payment",
)

LOG_SCHEMAS: dict[str, T.StructType] = {
    "signup_request": _schema(
        ("seq", LONG), ("name", TEXT), ("email", TEXT), ("phone", TEXT), ("address", TEXT),
        ("password_hash", TEXT), ("requested_at", TS),
    ),
    "login_attempt": _schema(
        ("seq", LONG), ("email", TEXT), ("password_hash", TEXT), ("attempted_at", TS)
    ),
    "order_request": _schema(
        ("seq", LONG), ("customer_id", LONG), ("item_ids", TEXT), ("quantities", TEXT),
        ("requested_at", TS),
    ),
    "payment_request": _schema(
        ("seq", LONG), ("order_id", LONG), ("payment_method", TEXT), ("payment_status", TEXT),
        ("requested_at", TS),
    ),
    "line_change": _schema(
        ("seq", LONG), ("op", TEXT), ("order_detail_id", LONG), ("order_id", LONG),
        ("item_id", LONG), ("quantity", INT), ("changed_at", TS),
    ),
    "admin_change": _schema(
        ("seq", LONG), ("action", TEXT), ("target", TEXT), ("key_id", LONG),
        ("restaurant_id", LONG), ("name", TEXT), ("location", TEXT), ("contact_number", TEXT),
        ("category", TEXT), ("price", T.DecimalType(16, 2)), ("changed_at", TS),
    ),
}
LOG_TABLES: tuple[str, ...] = tuple(LOG_SCHEMAS)

# The id is the first column of every stored table.
PRIMARY_KEY: dict[str, str] = {t: STORED_SCHEMAS[t].fieldNames()[0] for t in STORED_TABLES}

# Tables whose rows may repeat as exact copies.  Copies always share their id,
# so collapsing on the id keeps exactly one copy.  The other tables never
# repeat an id.
COPIED_TABLES: frozenset[str] = frozenset({"food_order", "order_line"})

# Required (NOT NULL) columns besides the id.
REQUIRED: dict[str, tuple[str, ...]] = {
    "restaurant": ("name", "location"),
    "menu_item": ("restaurant_id", "name", "price"),
    "diner": ("name", "email", "password_hash"),
    "food_order": ("customer_id", "status"),
    "order_line": ("order_id", "item_id", "quantity"),
    "payment": ("order_id", "payment_status", "amount"),
}

# Declared VARCHAR lengths, in characters.
LENGTH_LIMITS: dict[str, dict[str, int]] = {
    "restaurant": {"name": 100, "location": 200, "contact_number": 20},
    "diner": {"name": 100, "email": 150, "phone": 20, "address": 300, "password_hash": 256},
    "menu_item": {"name": 100, "category": 50},
    "food_order": {"status": 50},
    "payment": {"payment_method": 50, "payment_status": 50},
    "admin_change": {"name": 100, "location": 200, "contact_number": 20, "category": 50},
}

# Label lists of the CHECK constraints, in declared order.
ORDER_STATUSES = ("pending", "confirmed", "completed", "cancelled")
PAYMENT_METHODS = ("Cash", "Card", "JazzCash", "EasyPaisa")
PAYMENT_STATUSES = ("pending", "completed", "failed")

DOMAINS: dict[str, dict[str, tuple[str, ...]]] = {
    "food_order": {"status": ORDER_STATUSES},
    "payment": {"payment_method": PAYMENT_METHODS, "payment_status": PAYMENT_STATUSES},
}

# Column defaults, applied only to columns a batch omits.
DEFAULT_STATUS = "pending"
DATE_DEFAULTS: dict[str, str] = {"food_order": "order_date", "payment": "payment_date"}
STATUS_DEFAULTS: dict[str, str] = {"food_order": "status", "payment": "payment_status"}


@dataclass(frozen=True)
class Reference:
    """A foreign key: ``child.column`` points at ``parent``'s id."""

    child: str
    column: str
    parent: str
    cascade: bool  # deleting the parent removes the child rows with it


REFERENCES: tuple[Reference, ...] = (
    Reference("menu_item", "restaurant_id", "restaurant", cascade=True),
    Reference("food_order", "customer_id", "diner", cascade=False),
    Reference("order_line", "order_id", "food_order", cascade=True),
    Reference("order_line", "item_id", "menu_item", cascade=False),
    Reference("payment", "order_id", "food_order", cascade=False),
)

# Text of the receipt of an accepted order.
ORDER_PLACED_MESSAGE = "Order placed successfully"
