"""Table definitions for the shop's operational database."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
COUNT = IntegerType()
MONEY = DecimalType(18, 2)
TIME = TimestampNTZType()

# Metadata columns that precede the table's own in a change log: sequence number and commit timestamp.
CHANGE_ID = "change_id"
COMMITTED_AT = "committed_at"

# Last-modified timestamp, set by the application. Not every table has one.
UPDATED_AT = "updated_at"

# Source system name that identifies this database in the lake.
SHOP_SYSTEM = "postgres_oltp"

# Canonical order, shipment and payment statuses. Their spelling is inconsistent in the source.
COMPLETED = "Completed"
PENDING = "Pending"
CANCELLED = "Cancelled"
DELIVERED, PACKED = "Delivered", "Packed"
SUCCESS = "Success"


@dataclass(frozen=True, eq=False)
class SourceTable:
    """A source table definition. The first column is the primary key; ``log`` names its change log, if any."""

    name: str
    columns: Mapping[str, DataType]
    log: str | None = None
    max_lengths: Mapping[str, int] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, dtype) for name, dtype in self.columns.items()]
        )

    @property
    def log_schema(self) -> StructType:
        return StructType(
            [StructField(CHANGE_ID, ID), StructField(COMMITTED_AT, TIME), *self.schema]
        )


@dataclass(frozen=True)
class ForeignKey:
    """A column of ``table`` that references the primary key of ``parent`` and has the same name."""

    table: SourceTable
    parent: SourceTable

    @property
    def column(self) -> str:
        return self.parent.key


USERS = SourceTable(
    "users",
    dict(
        user_id=ID,
        email=TEXT,
        password_hash=TEXT,
        phone_number=TEXT,
        created_at=TIME,
        updated_at=TIME,
    ),
    log="user_changes",
    max_lengths=dict(email=255, password_hash=255, phone_number=50),
)
ADDRESSES = SourceTable(
    "user_addresses",
    dict(
        address_id=ID,
        user_id=ID,
        province=TEXT,
        city=TEXT,
        postal_code=TEXT,
        full_address=TEXT,
    ),
    max_lengths=dict(province=100, city=100, postal_code=20),
)
BRANDS = SourceTable(
    "brands",
    dict(brand_id=ID, brand_name=TEXT, country_of_origin=TEXT),
    max_lengths=dict(brand_name=100, country_of_origin=100),
)
CATEGORIES = SourceTable(
    "categories",
    dict(category_id=ID, category_name=TEXT),
    max_lengths=dict(category_name=100),
)
PRODUCTS = SourceTable(
    "products",
    dict(
        product_id=ID,
        category_id=ID,
        brand_id=ID,
        product_name=TEXT,
        base_price=MONEY,
        weight_grams=COUNT,
        updated_at=TIME,
    ),
    max_lengths=dict(product_name=255),
)
ORDERS = SourceTable(
    "shop_orders",
    dict(
        order_id=TEXT,
        user_id=ID,
        address_id=ID,
        order_date=TIME,
        total_amount=MONEY,
        order_status=TEXT,
        updated_at=TIME,
    ),
    log="order_changes",
    max_lengths=dict(order_id=50, order_status=50),
)
ORDER_ITEMS = SourceTable(
    "order_items",
    dict(
        item_id=ID,
        order_id=TEXT,
        product_id=ID,
        quantity=COUNT,
        unit_price_at_purchase=MONEY,
    ),
    max_lengths=dict(order_id=50),
)
PAYMENTS = SourceTable(
    "payments",
    dict(
        payment_id=ID,
        order_id=TEXT,
        payment_method=TEXT,
        payment_status=TEXT,
        payment_date=TIME,
    ),
    max_lengths=dict(order_id=50, payment_method=50, payment_status=50),
)
SHIPPING = SourceTable(
    "shipping",
    dict(
        shipping_id=ID,
        order_id=TEXT,
        courier_name=TEXT,
        tracking_number=TEXT,
        shipping_cost=MONEY,
        shipping_status=TEXT,
    ),
    log="shipping_changes",
    max_lengths=dict(
        order_id=50, courier_name=50, tracking_number=100, shipping_status=50
    ),
)

# A later change log for orders that also captures deletes. A delete record carries only the order's key.
OPERATION, DELETION = "operation", "delete"
ORDER_JOURNAL = SourceTable(
    "order_journal",
    {CHANGE_ID: ID, COMMITTED_AT: TIME, OPERATION: TEXT, **ORDERS.columns},
)

SHOP_TABLES = (
    USERS,
    ADDRESSES,
    BRANDS,
    CATEGORIES,
    PRODUCTS,
    ORDERS,
    ORDER_ITEMS,
    PAYMENTS,
    SHIPPING,
)

FOREIGN_KEYS = (
    ForeignKey(ADDRESSES, USERS),
    ForeignKey(PRODUCTS, CATEGORIES),
    ForeignKey(PRODUCTS, BRANDS),
    ForeignKey(ORDERS, USERS),
    ForeignKey(ORDERS, ADDRESSES),
    ForeignKey(ORDER_ITEMS, ORDERS),
    ForeignKey(ORDER_ITEMS, PRODUCTS),
    ForeignKey(PAYMENTS, ORDERS),
    ForeignKey(SHIPPING, ORDERS),
)

# Free-text columns that hold low-cardinality categorical values.
LABEL_COLUMNS = {
    ORDERS.name: ("order_status",),
    SHIPPING.name: ("courier_name", "shipping_status"),
    PAYMENTS.name: ("payment_method",),
    ADDRESSES.name: ("province", "city"),
    CATEGORIES.name: ("category_name",),
}
