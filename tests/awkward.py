"""Small tables of edge cases. All names and corrupted values are synthetic test data.

The data is skewed: a third of the versions share one key, a third of the lines belong to one order,
and one SKU and one file dominate. Timestamps cover period boundaries, a daylight saving time gap
and fractional seconds.
"""

import csv
import io
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_type

from orderloom.model import (
    ITEM_FEED,
    ORDER_FEED,
    ORDER_ITEMS,
    ORDERS,
    SELLERS,
    STATUSES,
)

_LINE_SCHEMA = pa.schema(
    {"file_name": pa.string(), "line_no": pa.int64(), "line": pa.string()}
)
SCHEMAS = {
    name: pa.schema(
        {column.name: to_arrow_type(column.dataType) for column in table.schema}
    )
    for name, table in {
        "sellers": SELLERS,
        "order_versions": ORDERS,
        "order_items": ORDER_ITEMS,
        "order_feed": ORDER_FEED,
        "item_feed": ITEM_FEED,
    }.items()
} | {
    "sellers_csv": _LINE_SCHEMA,
    "orders_csv": _LINE_SCHEMA,
    "order_items_csv": _LINE_SCHEMA,
}

HOT_KEY = "ORD-0000000000"
# The last two sort one way by code point and the other way in UTF-16.
NAMES = [
    "Oak",
    "Oak",
    "oak",
    "Oak ",
    "",
    "NA",
    'A, "B"',
    "Cafe\u0301",
    "Café",
    "\uff5e",
    "🪑",
]
EDGE_CASE_KEYS = [
    "",
    " ",
    "007",
    "NA",
    'a,"b"',
    "back\\",
    '\\"',
    "two\nlines",
    "cr\r\nlf",
    "#1",
    "ключ",
]
CHANNELS = ["site"] * 6 + ["ozon"] * 3 + ["b24", "b24", "", " ", "Site"]
SKUS = ["TB-1000"] * 8 + ["ST-2000", "CH-3000", "WD-4000"] * 3
SKUS += ["tb-1000", "TB", "", "SH-", "стол"]
EDGE_TIMES = [
    datetime(2025, 1, 2),
    datetime(2025, 3, 3),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 4, 1, 23, 59, 59, 999999),
    datetime(2025, 4, 2),
    datetime(2025, 5, 1),
    datetime(2025, 6, 1),
    datetime(2025, 6, 24),
    datetime(2025, 7, 1),
]
DIRTY_FIELDS = [
    *(
        "",
        " ",
        "n/a",
        "#7",
        "7.0",
        " 7 ",
        "2.5",
        "12,50",
        "9.995",
        "-0.005",
        "1e3",
        "9" * 20,
    ),
    *(
        "31.05.2025",
        "2025-02-30",
        "2025-06-01",
        "2025-06-01 10:30",
        " 2025-06-01T10:30:15.9Z ",
    ),
    *("2025-04-02T02:00:00+03:00", "2025-04-01T23:45-00:30", "2025-03-09T02:30:00"),
]


def write_table(path, name, rows):
    """Write tuples as a Parquet file with the schema of the table `name`."""
    schema = SCHEMAS[name]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder, **tables):
    """Write all eight tables to `folder`. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(f"{folder}/{name}.parquet", name, tables.get(name, []))
    return str(folder)


def make_edge_case_tables(seed=1):
    """Generate rows for all eight tables, keyed by table name."""
    rng = random.Random(seed)
    sellers = list(enumerate(NAMES, start=1))
    versions = [
        _random_version(rng, version_id)
        for version_id in (-3, 0, *range(2**33, 2**33 + 500))
    ]
    items = [
        _random_line(rng, row[0])
        for row in versions
        for _ in range(rng.choice([0, 1, 2, 3, 6]))
    ]
    _add_reentered_orders(rng, versions, items)

    placed_at = datetime(2025, 6, 2)
    versions.append((7, "BULK", placed_at, "site", 1, "paid", placed_at, None))
    items += [_random_line(rng, 7) for _ in range(len(items) // 4)] * 2
    max_amount = Decimal("9999999999999999.99")
    items += [(404, "DR-1", 1, max_amount, -max_amount)] * 12 + [_random_line(rng, 405)]
    rng.shuffle(items)

    order_feed = _make_feed(
        rng, [_random_version(rng, _random_feed_id(rng)) for _ in range(400)]
    )
    item_feed = _make_feed(
        rng, [_random_line(rng, _random_feed_id(rng)) for _ in range(500)]
    )
    return {
        "sellers": sellers,
        "order_versions": versions,
        "order_items": items,
        "order_feed": order_feed,
        "item_feed": item_feed,
        "sellers_csv": _make_delivery(rng, SELLERS, sellers + sellers[:3]),
        "orders_csv": _make_delivery(rng, ORDERS, versions[:300] + versions[5:6] * 150),
        "order_items_csv": _make_delivery(rng, ORDER_ITEMS, items[:900]),
    }


def _random_time(rng):
    if rng.random() < 0.2:
        return rng.choice(EDGE_TIMES)
    return datetime(2025, 1, 1) + timedelta(
        hours=rng.randrange(200 * 24), seconds=rng.random()
    )


def _random_version(rng, version_id):
    key = rng.choice(
        [HOT_KEY] * 3 + [f"ORD-{rng.randrange(160)}"] * 5 + [rng.choice(EDGE_CASE_KEYS)]
    )
    placed_at = _random_time(rng)
    updated_at = rng.choice(
        [placed_at + timedelta(hours=rng.randrange(-2, 200)), _random_time(rng)]
    )
    delivered_at = rng.choice(
        [
            None,
            None,
            placed_at + timedelta(days=rng.randrange(-1, 32)),
            _random_time(rng),
        ]
    )
    status = rng.choice([*STATUSES, "delivered", "delivered", "Delivered", ""])
    seller_id = rng.choice([1] * 6 + [None, 99, *range(2, 12)])
    return (
        version_id,
        key,
        placed_at,
        rng.choice(CHANNELS),
        seller_id,
        status,
        updated_at,
        delivered_at,
    )


def _random_line(rng, order_id):
    qty = rng.choice([1, 1, 2, 3, 3, 7, 0, -1])
    price = Decimal(
        rng.choice(["10.10"] * 6 + ["5.05", "5.04", "20.20", "20.21", "0", "101"])
    )
    sku = rng.choice([*SKUS, *(f"DR-{rng.randrange(60)}" for _ in range(6))])
    return order_id, sku, qty, price * qty, Decimal("5.05") * qty


def _add_reentered_orders(rng, versions, items):
    """Append repeat orders of one basket and seller, linked into long clusters by mistyped keys."""
    placed_at = datetime(2025, 5, 20)
    for i, version_id in enumerate(rng.sample(range(1000, 2000), 90)):
        placed_at += timedelta(seconds=rng.choice([0, 59.5, 3600, 3600.001, 3601]))
        key = f"RE-{i}" if i % 3 else f" re-{i - 1} "
        versions.append(
            (version_id, key, placed_at, "site", 2, "created", placed_at, None)
        )
        basket = [("ST-2000", 1), ("ST-2000", 1), ("CH-3000", 2)][rng.random() < 0.1 :]
        items += [
            (version_id, *line, Decimal("10.10"), Decimal(i % 9)) for line in basket
        ]


def _random_feed_id(rng):
    return rng.choice(
        [2**33 + 500, *(2**33 + rng.randrange(380, 620) for _ in range(2))]
    )


def _make_feed(rng, rows):
    messages = []
    for msg_id, row in enumerate(rows):
        sent_at = datetime(2025, 7, 1) + timedelta(
            days=rng.randrange(8), minutes=rng.choice([0, 30, 60, 61, 120, 719, 1439])
        )
        values = [None if rng.random() < 0.01 else value for value in row]
        messages += [(msg_id, sent_at, *values)] * rng.choice([1, 1, 1, 2, 3])
    rng.shuffle(messages)
    return messages


def _make_delivery(rng, table, rows):
    """Generate the lines of three CSV files with different layouts and one header-only file."""
    layouts = [
        table.columns,
        table.columns[::-1],
        ["note", *table.columns],
        table.columns,
    ]
    files = [
        [_format_csv_line(layout, file_number)]
        for file_number, layout in enumerate(layouts)
    ]
    for row in rows:
        file_number = rng.choice([0, 0, 0, 1, 2])
        values = dict(zip(table.columns, row, strict=True), note='see "notes", please')
        fields = [_format_csv_field(rng, values[name]) for name in layouts[file_number]]
        fields = rng.choice([fields] * 30 + [fields[:-1], [*fields, "surplus"], []])
        files[file_number].append(_format_csv_line(fields, file_number))
    return [
        (f"{table.name}_{file_number}.csv", line_no, line)
        for file_number, lines in enumerate(files)
        for line_no, line in enumerate(lines, start=1)
    ]


def _format_csv_field(rng, value):
    if rng.random() < 0.06:
        return rng.choice(DIRTY_FIELDS)
    if isinstance(value, datetime):
        return value.isoformat()
    return "" if value is None else " ".join(str(value).splitlines())


def _format_csv_line(fields, file_number):
    buffer = io.StringIO()
    quoting = csv.QUOTE_ALL if file_number == 1 else csv.QUOTE_MINIMAL
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()
