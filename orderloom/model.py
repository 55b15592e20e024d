"""The order data model: table definitions, domain constants and the reporting period."""

from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Sales channels, order lifecycle stages (in sequence) and product categories.
CHANNELS = ("site", "ozon", "b24")
STAGES = ("created", "paid", "prod_started", "shipped", "delivered")
CATEGORIES = ("TB", "ST", "CH", "WD", "DR", "SH")

OPEN_STATUSES = STAGES[:-1]
STATUSES = (*STAGES, "cancelled")

INTEGER = LongType()
TEXT = StringType()
MONEY = DecimalType(18, 2)
TIMESTAMP = TimestampNTZType()


@dataclass(frozen=True)
class Table:
    """A table definition. Non-nullable fields are required; timestamps are UTC."""

    name: str
    schema: StructType
    key: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def required(self) -> list[str]:
        return [column.name for column in self.schema if not column.nullable]

    @property
    def quarantine(self) -> str:
        """The name of the quarantine table for this table's rejected rows."""
        return f"{self.name}_quarantine"


SELLERS = Table(
    "sellers",
    StructType([StructField("id", INTEGER, False), StructField("name", TEXT, False)]),
    key="id",
)

# One row per order version: `id` identifies the version and `external_id` identifies the order.
ORDERS = Table(
    "orders",
    StructType(
        [
            StructField("id", INTEGER, False),
            StructField("external_id", TEXT, False),
            StructField("date", TIMESTAMP, False),
            StructField("channel", TEXT, False),
            StructField("seller_id", INTEGER, True),
            StructField("status", TEXT, False),
            StructField("updated_at", TIMESTAMP, False),
            StructField("delivered_at", TIMESTAMP, True),
        ]
    ),
    key="id",
)

# One row per line item of an order version. Amounts are line totals, and identical rows are
# separate line items, not duplicates.
ORDER_ITEMS = Table(
    "order_items",
    StructType(
        [
            StructField("order_id", INTEGER, False),
            StructField("sku", TEXT, False),
            StructField("qty", INTEGER, False),
            StructField("revenue", MONEY, False),
            StructField("cost", MONEY, False),
        ]
    ),
)

TABLES = (SELLERS, ORDERS, ORDER_ITEMS)

# Feeds have at-least-once delivery; rows with the same `msg_id` are duplicates.
_ENVELOPE_FIELDS = [
    StructField("msg_id", INTEGER, False),
    StructField("sent_at", TIMESTAMP, False),
]
ORDER_FEED = Table(
    "order_feed", StructType(_ENVELOPE_FIELDS + ORDERS.schema.fields), key="msg_id"
)
ITEM_FEED = Table(
    "item_feed", StructType(_ENVELOPE_FIELDS + ORDER_ITEMS.schema.fields), key="msg_id"
)


class OrderTables(NamedTuple):
    """The DataFrames for the three `TABLES`, in the same order."""

    sellers: DataFrame
    versions: DataFrame
    items: DataFrame


@dataclass(frozen=True)
class Period:
    """A reporting period of `days` ending at `as_of` (default: now). Naive datetimes are UTC."""

    days: int = 90
    as_of: datetime = field(
        default_factory=lambda: datetime.now(UTC).replace(microsecond=0)
    )

    def __post_init__(self) -> None:
        if self.days < 0:
            raise ValueError(f"days must not be negative, got {self.days}")
        if self.as_of.tzinfo is not None:
            object.__setattr__(
                self, "as_of", self.as_of.astimezone(UTC).replace(tzinfo=None)
            )

    @property
    def cutoff(self) -> datetime:
        """The inclusive start of the period."""
        return self.as_of - timedelta(days=self.days)

    def earlier(self, days: int) -> "Period":
        """Return a period of the same length shifted back by `days`."""
        return Period(self.days, self.as_of - timedelta(days=days))

    @property
    def previous(self) -> "Period":
        """The period of the same length that ends where this one starts."""
        return self.earlier(self.days)

    def at_month_starts(self, months: int) -> list["Period"]:
        """Return periods of this length ending on the last `months` month starts, oldest first."""
        latest_month = self.as_of.year * 12 + self.as_of.month - 1
        year_months = (
            divmod(month, 12)
            for month in range(latest_month - months + 1, latest_month + 1)
        )
        return [
            Period(self.days, datetime(year, month + 1, 1))
            for year, month in year_months
        ]
